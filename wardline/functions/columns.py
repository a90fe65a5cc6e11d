"""Column expressions shared by the jobs; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "-"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(source_id: str | Column, data_source: str | Column = "data_source") -> Column:
    """Source-qualified key ``<id>-<source>``; a NULL part is left out.

    Two NULL parts give ``''``, and a NULL id gives the bare source name, so
    every ID-less row of one source shares one key.
    """
    return F.concat_ws(KEY_SEPARATOR, _col(source_id), _col(data_source))


def prefixed_provider_key(source_id: str | Column, data_source: str | Column = "data_source",
                          prefixes: dict[str, str] | None = None,
                          fallback: str = "H2-") -> Column:
    """Provider key as the provider feed spells it: a hospital prefix plus the raw ID.

    The prefix is chosen by exact, case-sensitive comparison of the source;
    anything else, NULL included, takes ``fallback``. NULL ID gives NULL.
    """
    prefixes = prefixes if prefixes is not None else {"hos-a": "H1-"}
    ds = _col(data_source)
    prefix = F.lit(fallback)
    for source, p in reversed(list(prefixes.items())):
        prefix = F.when(ds == F.lit(source), F.lit(p)).otherwise(prefix)
    return F.concat(prefix, _col(source_id))


def person_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first last`` with one blank; NULL when either part is NULL; no trimming."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def year_month(d: str | Column) -> Column:
    """Six-digit ``yyyyMM`` text of a date."""
    return F.date_format(_col(d), "yyyyMM")


def in_year(d: str | Column, year: int) -> Column:
    """Calendar-year test written as a range, so Parquet can skip row groups."""
    return (_col(d) >= F.lit(f"{year:04d}-01-01").cast("date")) & (
        _col(d) < F.lit(f"{year + 1:04d}-01-01").cast("date"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def is_not_false(flag: str | Column) -> Column:
    """TRUE for TRUE and NULL: the rows a quarantine flag does not clear."""
    return F.coalesce(_col(flag), F.lit(True))


def is_false(flag: str | Column) -> Column:
    """TRUE only for FALSE; NULL and TRUE both give FALSE."""
    return F.coalesce(~_col(flag), F.lit(False))
