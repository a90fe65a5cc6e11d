"""Checks on the raw feeds, the rules table and the conformed feeds.

All counts are aggregates Spark computes in parallel; "distinct rows" is a
two-level aggregate (group by every column, then count the groups), which
treats NULL as equal to NULL and combines repeats on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators.quality import (Rule, expectation_counts, failed_rule_names, is_row_condition,
                                        quarantine_flag)
from wardline.sources import feeds


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_and_distinct_counts(df: DataFrame, groups: list[str] | None = None,
                            ignore: tuple[str, ...] = ()) -> DataFrame:
    """Per group: ``rows`` and ``distinct_rows`` (all columns but ``ignore``)."""
    groups = groups or []
    cols = [c for c in df.columns if c not in ignore]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*groups).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                                        F.count(F.lit(1)).alias("distinct_rows"))


def raw_exact_duplicates(frames: dict[str, DataFrame]) -> DataFrame:
    """Per raw feed: rows, distinct rows and repeated rows."""
    parts = [row_and_distinct_counts(df).select(F.lit(name).alias("feed"), "rows", "distinct_rows")
             for name, df in frames.items()]
    return _union(parts).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def feed_schema_check(spark: SparkSession, found: dict[str, dict[str, T.StructType]]) -> DataFrame:
    """One row per feed and column: expected type, found type and status."""
    rows = [r for name, files in found.items() for r in feeds.compare_files(name, files)]
    schema = "feed string, column_name string, expected_type string, found_type string, status string"
    return spark.createDataFrame(rows, schema)


def rules_table_check(rules: DataFrame) -> DataFrame:
    """One row per rule name: rows, distinct constraints, distinct tags and issue.

    issue is 'conflict' when a name has more than one constraint text,
    'repeated' for repeated rows, else 'ok'.
    """
    issue = (F.when(F.col("constraints") > 1, "conflict")
             .when(F.col("rows") > 1, "repeated").otherwise("ok"))
    return rules.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("constraint").alias("constraints"),
        F.count_distinct("tag").alias("tags")).withColumn("issue", issue)


def rule_feed_applicability(rules: DataFrame, feeds_and_tags: dict[str, tuple[DataFrame, tuple[str, ...]]]) -> DataFrame:
    """Each distinct rule against each conformed feed: does the feed select it, and is it valid SQL over the feed?"""
    rules = rules.select("name", "constraint", "tag").distinct()
    # Constraint texts are configuration; the analyzer that checks them runs on the driver.
    texts = [r.constraint for r in rules.select("constraint").distinct().collect()]
    checked = rules.sparkSession.createDataFrame(
        [(text, feed, list(tags), is_row_condition(rows, text))
         for feed, (rows, tags) in feeds_and_tags.items() for text in texts],
        "text string, feed string, tags array<string>, valid boolean")
    return (rules.join(checked, F.col("constraint").eqNullSafe(F.col("text")))
            .select("name", "constraint", "tag", "feed",
                    F.coalesce(F.array_contains("tags", F.col("tag")), F.lit(False)).alias("selected"), "valid"))


def _outcome(flag: Column) -> Column:
    return F.when(flag, "flagged").when(~flag, "clean").otherwise("undecided")


def rule_change_impact(feeds_and_rules: dict[str, tuple[DataFrame, list[Rule], list[Rule]]]) -> DataFrame:
    """Rows of each feed by their quarantine outcome under the current and under the proposed rules."""
    return _union([
        df.groupBy(_outcome(quarantine_flag(current)).alias("current_outcome"),
                   _outcome(quarantine_flag(proposed)).alias("proposed_outcome"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(feed).alias("feed"), "current_outcome", "proposed_outcome", "rows")
        for feed, (df, current, proposed) in feeds_and_rules.items()])


def expectation_metrics(conformed: dict[str, tuple[DataFrame, list[Rule]]]) -> DataFrame:
    """Per conformed feed and rule: rows passing (TRUE) and failing (FALSE or NULL)."""
    return _union([expectation_counts(df, rules, feed) for feed, (df, rules) in conformed.items()])


def quarantine_summary(conformed: dict[str, DataFrame]) -> DataFrame:
    """Per conformed feed and data_source: rows, flagged, undecided and clean."""
    flag = F.col("is_quarantined")
    parts = [df.groupBy("data_source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(flag).alias("flagged"),
        F.count_if(flag.isNull()).alias("undecided"), F.count_if(~flag).alias("clean"),
    ).select(F.lit(feed).alias("feed"), "data_source", "rows", "flagged", "undecided", "clean")
        for feed, df in conformed.items()]
    return _union(parts)


def rule_failure_matrix(conformed: dict[str, tuple[DataFrame, list[Rule]]]) -> DataFrame:
    """Rows per conformed feed and exact combination of failed rules."""
    parts = [df.groupBy(failed_rule_names(rules).alias("failed_rules"))
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(feed).alias("feed"), "failed_rules", "rows")
             for feed, (df, rules) in conformed.items()]
    return _union(parts)


def surrogate_key_collisions(conformed: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Keys built without a source ID, with their row and distinct-row counts.

    ``conformed`` maps feed name to (DataFrame, key column, source ID column).
    """
    parts = []
    for feed, (df, key, source_id) in conformed.items():
        rows = df.where(F.col(source_id).isNull())
        counts = row_and_distinct_counts(rows, [key], ignore=("file_processed_date",))
        parts.append(counts.select(F.lit(feed).alias("feed"), F.col(key).alias("key_value"),
                                   "rows", "distinct_rows"))
    return _union(parts)
