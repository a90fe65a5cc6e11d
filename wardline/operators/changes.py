"""Change tracking: slowly changing dimensions of type 1 and type 2.

Everything here is a DataFrame-to-DataFrame function built from aggregates,
windows, so the result depends only on the set of change rows, never on how
they were split into loads or in which order the loads arrived. A kept change
target can therefore append each load's rows and apply these when it is read.

Skew: rows without a source ID all share their source's bare key. The
"latest row" steps are therefore written as ``max`` over a struct, an
aggregate Spark combines on the map side before the shuffle, so a hot key
costs one row per map task instead of one task holding all of its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"
HISTORY_COLUMNS = (VALID_FROM, VALID_TO, IS_CURRENT)


def _as_list(cols: str | list[str] | tuple[str, ...]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _packed(order: list[str], columns: list[str]) -> Column:
    """Struct ordered first by ``order`` and then by every column of the row.

    ``max`` of it picks the row with the greatest ``order`` (NULL is the
    smallest value) and breaks ties deterministically on the row's values.
    """
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    F.struct(*[F.col(c) for c in columns]).alias("_row"))


def latest_per_key(df: DataFrame, keys: str | list[str], order: str | list[str]) -> DataFrame:
    """Type 1: one row per key, the row with the greatest ``order`` value.

    NULL ``order`` loses to any value; among rows tied on ``order`` the kept
    row is fixed by the row's values, so reruns agree.
    """
    keys, order, columns = _as_list(keys), _as_list(order), df.columns
    return (df.groupBy(*keys).agg(F.max(_packed(order, columns)).alias("_m"))
            .select("_m._row.*"))


def one_row_per_key(df: DataFrame, keys: str | list[str]) -> DataFrame:
    """One of each key's rows, all columns from the same row (deterministic)."""
    return latest_per_key(df, keys, [])


def load_versions(df: DataFrame, keys: str | list[str], load: str, order: str) -> DataFrame:
    """Type 2 sequenced and tracked by load time.

    Each distinct ``load`` value of a key opens a version, represented by the
    row with the greatest ``order`` among that key's rows of that load.
    ``valid_from`` is the load value, ``valid_to`` the next version's
    ``valid_from`` (NULL for the last) and ``is_current`` marks the last.
    """
    keys = _as_list(keys)
    reps = latest_per_key(df, keys + [load], [order])
    w = Window.partitionBy(*keys).orderBy(F.col(load).asc_nulls_first())
    return (reps.withColumn(VALID_FROM, F.col(load))
            .withColumn(VALID_TO, F.lead(F.col(load)).over(w))
            .withColumn(IS_CURRENT, F.col(VALID_TO).isNull()))


def _merged_runs(rows: DataFrame, group: list[str], w: WindowSpec, tracked: list[str],
                 opens: Column | None = None, next_from: Column | None = None) -> DataFrame:
    """Neighbours in ``w`` with equal tracked values as one row, numbered by ``_run`` from 1.

    The result spans its rows: the first one's ``valid_from``, the last one's
    ``_last`` and ``next_from``. A row where ``opens`` holds always starts a run.
    """
    def value(c):
        return F.col(f"_last.{c}")

    differs = reduce(lambda a, b: a | b, [~F.lag(value(c)).over(w).eqNullSafe(value(c)) for c in tracked])
    start = (F.row_number().over(w) == 1) | differs
    if opens is not None:
        start = start | opens
    numbered = rows.withColumn("_start", start.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = [F.min(VALID_FROM).alias(VALID_FROM), F.max("_last").alias("_last")]
    if next_from is not None:
        spans.append(F.max_by(next_from, F.col("_last")).alias("_next"))
    return numbered.groupBy(*group, "_run").agg(*spans)


def tracked_history(df: DataFrame, keys: str | list[str], sequence: str,
                    tracked: list[str], carried: list[str]) -> DataFrame:
    """Type 2 sequenced by ``sequence``, opening a version when ``tracked`` changes.

    A key's rows are ordered by sequence (a timestamp or date); a version starts
    at the first row and at each row whose tracked values differ (NULL equal to
    NULL) from the previous row's. It carries its last row's values.
    ``valid_from`` is its first row's sequence, ``valid_to`` the next version's
    ``valid_from`` or NULL, and ``is_current`` marks the last version. Exact
    repeats never open a version. Output columns: keys, carried, tracked, then
    the history ones.

    The rows of one key need not fit one task. They are first reduced to runs of
    equal tracked values within each hour of the sequence. Only the first and the
    last run of an hour can belong to a version that goes on in another hour, so
    only these two meet in the key's own group; the runs between them are whole
    versions and stay with their hour.
    """
    keys = _as_list(keys)
    values = [c for c in carried + tracked if c not in keys]
    others = [c for c in values if c not in tracked]
    # Exact repeats are dropped first with a map-side combined aggregate, so a
    # key flooded with re-deliveries reaches the key shuffle as a few rows.
    rows = (df.select(*keys, sequence, *values).dropDuplicates()
            .withColumn("_hour", F.date_trunc("hour", F.col(sequence))))
    # Ties on sequence are ordered by the tracked values, then the rest, so
    # the version boundaries are reproducible.
    order = [sequence, *tracked, *others]
    in_hour = Window.partitionBy(*keys, "_hour")
    runs = _merged_runs(
        rows.select(*keys, "_hour", F.col(sequence).alias(VALID_FROM), F.struct(*order).alias("_last")),
        [*keys, "_hour"], in_hour.orderBy(*[F.col(f"_last.{c}").asc_nulls_first() for c in order]), tracked)
    by_run = in_hour.orderBy("_run")
    runs = runs.withColumns({"_opens": F.col("_run") > 1, "_next": F.lead(VALID_FROM).over(by_run),
                             "_between": (F.col("_run") > 1) & F.lead("_run").over(by_run).isNotNull()})
    runs = runs.withColumn("_group", F.when(F.col("_between"), F.col("_hour"))).drop("_run")
    in_key = Window.partitionBy(*keys, "_between", "_group")
    versions = _merged_runs(
        runs, [*keys, "_between", "_group"],
        in_key.orderBy(F.col("_hour").asc_nulls_first(), F.col("_opens")), tracked,
        opens=F.col("_opens"), next_from=F.col("_next"))
    following = F.lead(VALID_FROM).over(in_key.orderBy("_run"))
    return (versions.withColumn(VALID_TO, F.coalesce("_next", following))
            .withColumn(IS_CURRENT, F.col(VALID_TO).isNull())
            .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values], VALID_FROM, VALID_TO, IS_CURRENT))


def as_of(history: DataFrame, instant: Column) -> DataFrame:
    """The version of each key that was valid at ``instant``."""
    return history.where((F.col(VALID_FROM) <= instant)
                         & (F.col(VALID_TO).isNull() | (instant < F.col(VALID_TO))))
