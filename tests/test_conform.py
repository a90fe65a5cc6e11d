"""Renaming, union by name, surrogate and foreign keys."""

import pytest

from wardline.functions.columns import prefixed_provider_key, surrogate_key
from wardline.operators.conform import rename_columns, union_by_name
from wardline.operators.quality import Rule
from wardline.plans import hospital


def test_rename_missing_column_raises(spark):
    df = spark.createDataFrame([("x",)], "DeptID string")
    with pytest.raises(ValueError, match="missing"):
        rename_columns(df, {"DeptID": "src_dept_id", "Name": "dept_name"})


def test_renames_do_not_chain_and_match_case_insensitively(spark):
    df = spark.createDataFrame([("1", "2")], "a string, B string")
    out = rename_columns(df, {"A": "b", "b": "c"})
    assert out.columns == ["b", "c"] and out.collect()[0] == ("1", "2")


def test_patients_union_by_name_not_position(spark):
    a = spark.createDataFrame([("MRN1", "Ann", "Lee", None, "1", "2", "F", None, "St", None, "hos-a")],
                              "PatientID string, FirstName string, LastName string, MiddleName string, "
                              "SSN string, PhoneNumber string, Gender string, DOB date, Address string, "
                              "ModifiedDate timestamp, datasource string")
    b = spark.createDataFrame([("9", "Kim", "Bo", None, None, "Female", "3", "4", "Rd", "hos-b", None)],
                              "ID string, L_Name string, F_Name string, M_Name string, DOB date, "
                              "Gender string, SSN string, PhoneNumber string, Address string, "
                              "datasource string, Updated_Date timestamp")
    out = hospital.conform({"hosa_patients": a, "hosb_patients": b}, hospital.PATIENTS,
                           [Rule("p", "src_patient_id is not null")])
    rows = {r.src_patient_id: r for r in out.collect()}
    assert rows["9"].first_name == "Bo" and rows["9"].last_name == "Kim"
    assert rows["9"].gender == "Female" and rows["MRN1"].first_name == "Ann"
    assert out.columns[-2:] == ["patient_id", "is_quarantined"]
    assert rows["9"].patient_id == "9-hos-b"


def test_union_by_name_passes_extra_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, extra string")
    b = spark.createDataFrame([(2,)], "k int")
    assert sorted(union_by_name([a, b]).collect()) == sorted([(1, "x"), (2, None)])


def test_surrogate_key_leaves_out_null_parts(spark):
    df = spark.createDataFrame([("1", "hos-a"), (None, "hos-a"), ("1", None), (None, None)],
                               "id string, data_source string")
    got = [r[0] for r in df.select(surrogate_key("id")).collect()]
    assert got == ["1-hos-a", "hos-a", "1", ""]


def test_provider_prefix_is_exact_and_case_sensitive(spark):
    df = spark.createDataFrame([("PR1", "hos-a"), ("PR1", "HOS-A"), ("PR1", " hos-a"), ("PR1", None),
                                ("PR1", "hos-b"), (None, "hos-a")], "id string, data_source string")
    got = [r[0] for r in df.select(prefixed_provider_key("id")).collect()]
    assert got == ["H1-PR1", "H2-PR1", "H2-PR1", "H2-PR1", "H2-PR1", None]


def test_gold_filter_drops_true_and_null(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "k int, is_quarantined boolean")
    assert [r.k for r in hospital.clean(df).collect()] == [2]


def test_declared_feed_schema_rejects_drift(spark, tmp_path):
    from wardline.sources import feeds

    bad = spark.createDataFrame([("1", "x")], "DeptID string, datasource string")
    bad.write.parquet(str(tmp_path / "hosa_departments.parquet"))
    with pytest.raises(ValueError, match="declared schema"):
        feeds.read_feed(spark, str(tmp_path), "hosa_departments")
    rows = feeds.compare_schema("hosa_departments", bad.schema)
    assert ("hosa_departments", "Name", "string", None, "missing") in rows
