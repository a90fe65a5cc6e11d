"""Rule selection, the quarantine flag's three values, and rule measurements."""

import pytest

from wardline.operators.quality import (ALL_FAIL, ANY_FAIL, Rule, expectation_counts, failed_rule_names,
                                        quarantine_flag, rules_by_tag)
from wardline.plans import checks

RULES_SCHEMA = "name string, constraint string, tag string"


def rules_df(spark, rows):
    return spark.createDataFrame(rows, RULES_SCHEMA)


def test_rules_by_tag_collapses_repeats_and_keeps_text(spark):
    df = rules_df(spark, [("a", "  x is not null", "t1"), ("a", "  x is not null", "t1"),
                          ("b", "y is not null", "t2"), ("c", "z > 0", "other")])
    got = rules_by_tag(df, ["t1", "t2"])
    assert got == [Rule("a", "  x is not null"), Rule("b", "y is not null")]
    assert rules_by_tag(df, "t2") == [Rule("b", "y is not null")]


def test_rules_by_tag_matches_tags_exactly(spark):
    df = rules_df(spark, [("a", "x is not null", "T1"), ("b", "x is not null", " t1")])
    with pytest.raises(ValueError, match="no quality rule"):
        rules_by_tag(df, "t1")


def test_rules_by_tag_rejects_conflicting_constraints(spark):
    df = rules_df(spark, [("p", "paid <= amount", "t"), ("p", "paid is null or paid <= amount", "t")])
    with pytest.raises(ValueError, match="conflicting"):
        rules_by_tag(df, "t")


def test_conflict_outside_the_selected_tags_is_ignored(spark):
    df = rules_df(spark, [("p", "x > 1", "t"), ("p", "x > 2", "unused"), ("q", "x > 0", "t")])
    assert [r.name for r in rules_by_tag(df, "t")] == ["p", "q"]


def _flags(spark, rows, rules, policy):
    df = spark.createDataFrame(rows, "a int, b int")
    return [r[0] for r in df.select(quarantine_flag(rules, policy)).collect()]


def test_all_fail_flag_truth_table(spark):
    # Rule values per row: (a>0, b>0) over TRUE/FALSE/NULL combinations.
    rows = [(1, 1), (1, -1), (-1, -1), (None, -1), (None, None), (1, None)]
    rules = [Rule("ra", "a > 0"), Rule("rb", "b > 0")]
    assert _flags(spark, rows, rules, ALL_FAIL) == [False, False, True, None, None, False]


def test_any_fail_flag_is_never_null(spark):
    rows = [(1, 1), (1, -1), (-1, -1), (None, -1), (None, None), (1, None)]
    rules = [Rule("ra", "a > 0"), Rule("rb", "b > 0")]
    assert _flags(spark, rows, rules, ANY_FAIL) == [False, True, True, True, True, True]


def test_constraint_with_its_own_or_is_bracketed(spark):
    # NOT(r1 OR r2) must not become NOT a > 5 OR b > 0 OR ... through string pasting.
    rows = [(1, -1)]
    rules = [Rule("r1", "a > 5 or a < 0"), Rule("r2", "b > 0")]
    assert _flags(spark, rows, rules, ALL_FAIL) == [True]


def test_first_name_rule_rejects_text_null(spark):
    df = spark.createDataFrame([("NULL",), (" null ",), ("Ann",), (None,)], "first_name string")
    rule = Rule("fn", "first_name is not null and upper(trim(first_name)) <> 'NULL'")
    got = [r[0] for r in df.select(quarantine_flag([rule])).collect()]
    assert got == [True, True, False, True]


def test_expectation_counts_treat_null_as_failed(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (None, 6), (3, 7)], "a int, b int")
    rules = [Rule("a_pos", "a > 0"), Rule("b_big", "b > 5")]
    got = {(r.rule, r.passed, r.failed) for r in expectation_counts(df, rules, "f").collect()}
    assert got == {("a_pos", 3, 1), ("b_big", 2, 2)}


def test_failed_rule_names_sorted_by_code_point(spark):
    df = spark.createDataFrame([(None, None), (1, None), (1, 1)], "a int, b int")
    rules = [Rule("b_rule", "b is not null"), Rule("B_rule", "b is not null"), Rule("a_rule", "a is not null")]
    got = [r[0] for r in df.select(failed_rule_names(rules)).collect()]
    assert got == [["B_rule", "a_rule", "b_rule"], ["B_rule", "b_rule"], []]


def test_rules_table_check_reports_conflicts_and_repeats(spark):
    rules = rules_df(spark, [
        ("ok_rule", "a > 0", "t"), ("twice", "a is not null", "t"), ("twice", "a is not null", "t"),
        ("clash", "a > 1", "t"), ("clash", "a > 2", "t")])
    got = {r.name: (r.rows, r.constraints, r.tags, r.issue) for r in checks.rules_table_check(rules).collect()}
    assert got == {"ok_rule": (1, 1, 1, "ok"), "twice": (2, 1, 1, "repeated"), "clash": (2, 2, 1, "conflict")}


def test_rules_are_valid_where_they_are_true_or_false_for_a_row(spark):
    feed = spark.createDataFrame([], "a int, b string")
    good = ["a > 0", "  A is not null  ", "b like 'x%' or a = 1 -- why"]
    # Made-up faults: not SQL, a number, an unknown column, an aggregate, an alias, two expressions, no type.
    bad = ["a >>> (", "a + 1", "zz is not null", "count(*) > 1", "a > 0 as c", "a > 0) or (a < 0", "null", ""]
    rules = rules_df(spark, [(f"r{i}", text, "t" if i % 2 else "u") for i, text in enumerate(good + bad)])
    got = {r.constraint: (r.valid, r.selected) for r in
           checks.rule_feed_applicability(rules, {"feed": (feed, ("t",))}).collect()}
    assert got == {text: (text in good, i % 2 == 1) for i, text in enumerate(good + bad)}


def test_rule_change_impact_counts_rows_by_both_outcomes(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (None,)], "a int")
    got = checks.rule_change_impact({"feed": (df, [Rule("r", "a > 0")], [Rule("r", "a is not null")])})
    assert sorted(map(tuple, got.collect())) == [
        ("feed", "clean", "clean", 2), ("feed", "flagged", "clean", 1), ("feed", "undecided", "flagged", 1)]
