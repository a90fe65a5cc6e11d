"""Data-quality rules stored as data: selection, flagging and measurement.

A rule is a row ``(name, constraint, tag)`` whose constraint is SQL boolean
text over conformed column names. Jobs select rules by tag, turn the text into
Columns with ``F.expr`` and combine the Columns (never the strings, since a
constraint may hold its own unbracketed ``or``).
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL_FAIL = "all_fail"
ANY_FAIL = "any_fail"


@dataclass(frozen=True)
class Rule:
    name: str
    constraint: str

    def column(self) -> Column:
        return F.expr(self.constraint)


def _as_list(tags: str | list[str] | tuple[str, ...]) -> list[str]:
    return [tags] if isinstance(tags, str) else list(tags)


def select_rules(rules: DataFrame, tags: str | list[str] | tuple[str, ...]) -> DataFrame:
    """Distinct ``(name, constraint)`` rows whose tag equals one of ``tags`` exactly."""
    return (rules.where(F.col("tag").isin(_as_list(tags)))
            .select("name", "constraint").distinct())


def rules_by_tag(rules: DataFrame, tags: str | list[str] | tuple[str, ...]) -> list[Rule]:
    """The rules a job applies, sorted by name.

    Raises ``ValueError`` when no rule matches, or when one selected name has
    two different constraints.
    """
    return _checked(select_rules(rules, tags).collect(), tags)


def rules_from_rows(rows: list, tags: str | list[str] | tuple[str, ...]) -> list[Rule]:
    """``rules_by_tag`` over rules already read (rows with name, constraint and tag)."""
    wanted = set(_as_list(tags))
    selected = {(r["name"], r["constraint"]) for r in rows if r["tag"] in wanted}
    return _checked([{"name": n, "constraint": c} for n, c in selected], tags)


def _checked(rows: list, tags: str | list[str] | tuple[str, ...]) -> list[Rule]:
    if not rows:
        raise ValueError(f"no quality rule has any of the tags {_as_list(tags)}")
    by_name: dict[str, set[str]] = {}
    for r in rows:
        by_name.setdefault(r["name"], set()).add(r["constraint"])
    conflicts = {n: sorted(c) for n, c in by_name.items() if len(c) > 1}
    if conflicts:
        raise ValueError(f"rules with conflicting constraints: {conflicts}")
    return [Rule(n, next(iter(c))) for n, c in sorted(by_name.items())]


def checked_rules_frame(rules: DataFrame, tags: str | list[str] | tuple[str, ...]) -> DataFrame:
    """``select_rules`` after the same checks as ``rules_by_tag``."""
    rules_by_tag(rules, tags)
    return select_rules(rules, tags)


def quarantine_flag(rules: list[Rule], policy: str = ALL_FAIL) -> Column:
    """The ``is_quarantined`` column for a list of rules.

    ``all_fail`` (the pipeline's policy): NOT(r1 OR r2 ...) in three-valued
    logic, so TRUE when every rule is FALSE, FALSE when any rule is TRUE and
    NULL otherwise; one passing rule clears a row.
    ``any_fail``: TRUE when any rule is FALSE or NULL; never NULL.
    """
    cols = [r.column() for r in rules]
    if policy == ALL_FAIL:
        return ~reduce(lambda a, b: a | b, cols)
    if policy == ANY_FAIL:
        return ~reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(False)) for c in cols])
    raise ValueError(f"unknown quarantine policy {policy!r}")


def rule_pass_counts(rules: list[Rule]) -> list[Column]:
    """Aggregate columns ``pass_<i>`` counting rows where rule i is TRUE, plus ``rows``."""
    return [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.coalesce(r.column(), F.lit(False))).alias(f"pass_{i}")
        for i, r in enumerate(rules)
    ]


def expectation_counts(df: DataFrame, rules: list[Rule], feed: str, *by: str) -> DataFrame:
    """Rows ``(feed, *by, rule, passed, failed)``: one aggregate pass over ``df``.

    A rule evaluating to NULL counts as failed; every row counts, so
    ``passed + failed`` is the row count, for each value of ``by``.
    """
    agg = df.groupBy(*by).agg(*rule_pass_counts(rules))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.col(f"pass_{i}").alias("passed"))
        for i, r in enumerate(rules)
    ]))
    return (agg.select(*by, F.col("rows"), stacked.alias("r"))
            .select(F.lit(feed).alias("feed"), *by, F.col("r.rule").alias("rule"),
                    F.col("r.passed").alias("passed"),
                    (F.col("rows") - F.col("r.passed")).alias("failed")))


def failed_rule_names(rules: list[Rule]) -> Column:
    """Sorted array of the names of rules that are FALSE or NULL on the row."""
    names = [F.when(~F.coalesce(r.column(), F.lit(False)), F.lit(r.name)) for r in rules]
    return F.array_sort(F.filter(F.array(*names), lambda x: x.isNotNull()))


@contextmanager
def _expected_analysis_errors():
    """Silence PySpark's error log for analysis failures the caller expects and reports."""
    loggers = [PySparkLogger.getLogger(n) for n in ("SQLQueryContextLogger", "DataFrameQueryContextLogger")]
    before = [lg.disabled for lg in loggers]
    for lg in loggers:
        lg.disabled = True
    try:
        yield
    finally:
        for lg, was in zip(loggers, before):
            lg.disabled = was


def is_row_condition(rows: DataFrame, constraint: str | None) -> bool:
    """Whether ``constraint`` is one complete SQL expression that is true or false for a single row of ``rows``.

    Aggregates, unknown columns and other types are not. Only analysis runs; no job is launched.
    """
    if constraint is None:
        return False
    with _expected_analysis_errors():
        try:
            rows.select(F.expr(constraint))
            # Parentheses refuse an alias, and the filter refuses aggregates.
            whole = F.expr(f"({constraint}\n)")
            return rows.where(whole).select(whole.alias("c")).schema["c"].dataType == T.BooleanType()
        except PySparkException:
            return False
