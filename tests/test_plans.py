"""Physical-plan properties: built-in expressions only, filters and columns pushed to the scans."""

from wardline import jobs
from wardline.plans import reports
from wardline.sources.tables import Warehouse
from wardline.streaming.refresh import Refresh


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_udfs(spark, sf0001):
    for job in (jobs.charges_by_provider_dept, jobs.monthly_charges_by_provider_dept,
                jobs.transaction_history, jobs.approx_distinct_patients_by_dept):
        text = plan_text(job(spark, sf0001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_year_filter_reaches_the_stored_gold_scan(spark, sf0001, scratch):
    # Over raw feeds the year filter must wait for the latest version to be
    # chosen; over the published table it is a range the scan can skip on.
    refresh = Refresh(spark, sf0001, Warehouse(spark, scratch), load_time="2025-01-01 00:00:00")
    refresh.run()
    df = reports.monthly_charges_by_provider_dept(refresh.gold("gold_transactions"),
                                                  refresh.gold("gold_providers"),
                                                  refresh.gold("gold_department"), 2024)
    scans = [line for line in plan_text(df).splitlines() if "FileScan" in line and "service_date" in line]
    assert any("PushedFilters: [IsNotNull(service_date), GreaterThanOrEqual(service_date,2024-01-01)"
               in line for line in scans), scans


def test_report_scans_skip_unused_transaction_columns(spark, sf0001):
    text = plan_text(jobs.charges_by_provider_dept(spark, sf0001))
    read = [line.split("ReadSchema: ")[1] for line in text.splitlines()
            if "transactions.parquet" in line and "ReadSchema" in line]
    assert read and all("MedicaidID" not in r and "ICDCode" not in r and "PayorID" not in r for r in read)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.charges_by_provider_dept(spark, sf0001))
    scans = [line for line in text.splitlines() if "hosa_transactions" in line and "ReadSchema" in line]
    assert scans, text
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "ICDCode" not in schema and "MedicareID" not in schema


def test_clean_partition_is_pruned(spark, sf0001, scratch):
    refresh = Refresh(spark, sf0001, Warehouse(spark, scratch), load_time="2025-01-01 00:00:00")
    refresh.seed_rules()
    from wardline.plans.hospital import DEPARTMENTS
    refresh.conform_stream(DEPARTMENTS)
    df = refresh.conformed("silver_department").where("is_quarantined = false")
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(is_quarantined" in text
    assert df.count() == jobs.gold_department(spark, sf0001).count()
