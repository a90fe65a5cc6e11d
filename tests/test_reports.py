"""Report semantics on small hand-made tables, including the odd cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardline import jobs
from wardline.plans import reports

TX = "fk_provider_id string, fk_dept_id string, amount decimal(18,2), service_date date"
PROV = "src_provider_id string, first_name string, last_name string"
DEPT = "dept_id string, dept_name string"
D = dt.date(2024, 3, 5)


def test_repeated_dimension_rows_multiply_and_unmatched_rows_keep_null_names(spark):
    tx = spark.createDataFrame([("H1-P1", "D1-hos-a", Decimal("10.00"), D),
                                ("H1-P1", "D1-hos-a", Decimal("-2.50"), D),
                                ("H1-P9", "D1-hos-a", Decimal("7.00"), D),
                                ("H1-P1", "D9", None, D)], TX)
    prov = spark.createDataFrame([("H1-P1", "Ann", "Lee"), ("H1-P1", "Ann", "Lee")], PROV)
    dept = spark.createDataFrame([("D1-hos-a", "Cardiology")], DEPT)
    got = {(r[0], r[1]): r[2] for r in reports.charges_by_provider_dept(tx, prov, dept).collect()}
    assert got == {("Ann Lee", "Cardiology"): Decimal("15.00"), (None, "Cardiology"): Decimal("7.00"),
                   ("Ann Lee", None): None}


def test_namesakes_merge_and_missing_name_parts_give_null(spark):
    tx = spark.createDataFrame([("H1-P1", "D", Decimal("1.00"), D), ("H2-P1", "D", Decimal("2.00"), D),
                                ("H1-P2", "D", Decimal("4.00"), D)], TX)
    prov = spark.createDataFrame([("H1-P1", "Ann", "Lee"), ("H2-P1", "Ann", "Lee"),
                                  ("H1-P2", "Bo", None)], PROV)
    dept = spark.createDataFrame([("D", "X")], DEPT)
    got = {(r[0], r[1]): r[2] for r in reports.charges_by_provider_dept(tx, prov, dept).collect()}
    assert got == {("Ann Lee", "X"): Decimal("3.00"), (None, "X"): Decimal("4.00")}


def test_monthly_report_sorts_null_names_first_and_filters_the_year(spark):
    rows = [("H1-P1", "D", Decimal("1.00"), dt.date(2024, 2, 1)), ("H1-P2", "D", Decimal("1.00"), dt.date(2024, 1, 9)),
            ("H1-P3", "D", Decimal("1.00"), dt.date(2024, 1, 9)), ("H1-P1", "D", Decimal("5.00"), dt.date(2023, 12, 31)),
            ("H1-P1", "D", Decimal("1.00"), dt.date(2024, 1, 1))]
    tx = spark.createDataFrame(rows, TX)
    prov = spark.createDataFrame([("H1-P1", "Zed", "A"), ("H1-P2", "Amy", "B")], PROV)
    dept = spark.createDataFrame([("D", "X")], DEPT)
    got = [tuple(r) for r in reports.monthly_charges_by_provider_dept(tx, prov, dept, 2024).collect()]
    assert got == [(None, "X", "202401", Decimal("1.00")), ("Amy B", "X", "202401", Decimal("1.00")),
                   ("Zed A", "X", "202401", Decimal("1.00")), ("Zed A", "X", "202402", Decimal("1.00"))]


def test_ranks_share_ties(spark):
    schema = "data_source string, service_date date, fk_provider_id string, amount decimal(18,2)"
    rows = [("hos-a", D, p, Decimal(a) if a else None)
            for p, a in [("A", "5"), ("B", "5"), ("C", "4"), ("D", "3"), ("E", None)]]
    got = sorted((r.fk_provider_id, r.rank) for r in
                 reports.provider_monthly_rank(spark.createDataFrame(rows, schema), 2024).collect())
    assert got == [("A", 1), ("B", 1), ("C", 3)]


def test_approx_distinct_is_exact_for_small_groups(spark):
    schema = "fk_dept_id string, fk_patient_id string"
    rows = [("d1", f"p{i % 97}") for i in range(500)] + [(None, "x"), (None, None), ("d2", None)]
    got = {r[0]: r[1] for r in reports.approx_distinct_patients_by_dept(spark.createDataFrame(rows, schema)).collect()}
    assert got == {"d1": 97, None: 1, "d2": 0}


def test_quantiles_follow_the_ceiling_position_rule(spark):
    schema = "fk_provider_id string, amount decimal(18,2)"
    rows = [("p", Decimal(i)) for i in range(1, 201)] + [("q", Decimal("3.00"))]
    got = {r.fk_provider_id: (r.n, r.p50, r.p90, r.p99)
           for r in reports.approx_amount_quantiles_by_provider(spark.createDataFrame(rows, schema)).collect()}
    assert got["p"] == (200, Decimal("100.00"), Decimal("180.00"), Decimal("198.00"))
    assert got["q"] == (1, Decimal("3.00"), Decimal("3.00"), Decimal("3.00"))


def test_identity_clusters_match_union_find(spark):
    schema = "patient_id string, ssn string, first_name string, last_name string, dob date"
    b = dt.date(1980, 1, 1)
    rows = [("1", "123-45-6789", "Ann", "Lee", b), ("2", "123456789", "X", "Y", None),
            ("3", None, " ann ", "LEE", b), ("4", "12345", "null", "Lee", b),
            ("5", None, "NULL", "Lee", b), ("6", "999-99-9999", "Bo", "Ng", None),
            ("7", "999999999", None, None, None), ("8", None, "Cy", "Po", dt.date(1990, 1, 1))]
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in
           jobs.patient_identity_clusters_from(spark.createDataFrame(rows, schema)).collect()}
    # 1-2 share an SSN, 1-3 share name and birth date; 'null' first names link nothing.
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "4": ("4", 1), "5": ("5", 1),
                   "6": ("6", 2), "7": ("6", 2), "8": ("8", 1)}


def test_reports_run_on_the_odd_tables(spark, data_root):
    odd = str(data_root / "odd")
    assert jobs.charges_by_provider_dept(spark, odd).count() > 0
    assert jobs.patient_identity_clusters(spark, odd).where(F.col("cluster_size") < 1).count() == 0


def test_readmissions_count_later_stays_of_the_same_person(spark):
    # Made-up stays: P1 at hospital a and Q1 at hospital b are one person.
    stays = [("P1", "a", "2024-01-01", "Inpatient"), ("P1", "a", "2024-01-01", "in-patient"),
             ("Q1", "b", "2024-01-31", "INPATIENT"), ("Q1", "b", "2024-03-01", "Inpatient"),
             ("P1", "a", "2024-03-02", "Outpatient"), ("P2", "a", "2024-01-05", "Inpatient"),
             (None, "a", "2024-01-06", "Inpatient")]
    encounters = spark.createDataFrame(stays, "src_patient_id string, data_source string, day string, encounter_type string")
    encounters = encounters.selectExpr("*", "date(day) AS encounter_date", "true AS is_current")
    persons = spark.createDataFrame([("P1-a", "one"), ("Q1-b", "one")], "patient_id string, cluster_id string")
    got = sorted(map(tuple, reports.readmissions(encounters, persons).collect()))
    assert got == [("a", "202401", 2, 1, 1, 0.5), ("b", "202401", 1, 1, 0, 1.0), ("b", "202403", 1, 0, 0, 0.0)]
