"""Charge reports and referential checks over the published (gold) tables.

Every function takes DataFrames and returns a DataFrame. Amounts are summed
as decimals, so results are exact; ``sum`` of ``decimal(18,2)`` is
``decimal(28,2)``.

Plans aggregate before they join where the result allows it: the charges
reports first sum transactions per foreign-key pair (combined on the map
side, which also absorbs the provider that bills a tenth of all lines) and
only then pair the small per-key totals with the dimension rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.columns import in_year, person_name, surrogate_key, utc_date, year_month
from wardline.operators.changes import IS_CURRENT, one_row_per_key

MONEY = "decimal(28,2)"


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


# --- the two charge reports and their variants -----------------------------

def _charges_by_names(transactions: DataFrame, providers: DataFrame, departments: DataFrame,
                      group_extra: list[str]) -> DataFrame:
    """Sum of amount per provider name, department name and ``group_extra``.

    Each transaction row pairs with every provider row whose src_provider_id
    equals its fk_provider_id and every department row whose dept_id equals
    its fk_dept_id; unmatched rows keep NULL names; repeated dimension rows
    multiply the row. The per-key pre-aggregation gives the same sums.
    """
    keyed = (transactions.groupBy("fk_provider_id", "fk_dept_id", *group_extra)
             .agg(F.sum("amount").alias("_amt")))
    prov = providers.select(F.col("src_provider_id").alias("_pk"),
                            person_name("first_name", "last_name").alias("provider_name"))
    dept = departments.select(F.col("dept_id").alias("_dk"), "dept_name")
    paired = (keyed.join(prov, keyed["fk_provider_id"] == prov["_pk"], "left")
              .join(dept, keyed["fk_dept_id"] == dept["_dk"], "left"))
    return (paired.groupBy("provider_name", "dept_name", *group_extra)
            .agg(F.sum("_amt").cast(MONEY).alias("total_charged_amt")))


def charges_by_provider_dept(transactions: DataFrame, providers: DataFrame,
                             departments: DataFrame) -> DataFrame:
    """Total charged amount per provider name and department name."""
    return _charges_by_names(transactions, providers, departments, [])


def monthly_charges_by_provider_dept(transactions: DataFrame, providers: DataFrame,
                                     departments: DataFrame, year: int = 2024) -> DataFrame:
    """Per provider name, department name and service month of one year, sorted."""
    in_scope = (transactions.where(in_year("service_date", year))
                .withColumn("YYYYMM", year_month("service_date")))
    out = _charges_by_names(in_scope, providers, departments, ["YYYYMM"])
    return (out.select("provider_name", "dept_name", "YYYYMM", "total_charged_amt")
            .orderBy(F.col("provider_name").asc_nulls_first(), F.col("YYYYMM").asc_nulls_first()))


def charges_by_provider_key(transactions: DataFrame) -> DataFrame:
    """Lines and charges per (fk_provider_id, fk_dept_id), no joins."""
    return (transactions.groupBy("fk_provider_id", "fk_dept_id")
            .agg(F.count(F.lit(1)).alias("lines"), _sum("amount").alias("total_charged_amt")))


def department_charge_share(transactions: DataFrame) -> DataFrame:
    """Each department's total and its share of its hospital's total."""
    per_dept = (transactions.groupBy("data_source", "fk_dept_id")
                .agg(_sum("amount").alias("total_charged_amt")))
    # Hospital totals are a handful of rows; joining them back keeps the work
    # spread out instead of a window holding each hospital in one task.
    per_hospital = (per_dept.groupBy(F.col("data_source").alias("_ds"))
                    .agg(F.sum("total_charged_amt").alias("_hospital_amt")))
    joined = per_dept.join(per_hospital, F.col("data_source").eqNullSafe(F.col("_ds")))
    share = F.when(F.col("_hospital_amt") != 0,
                   F.col("total_charged_amt").cast("double") / F.col("_hospital_amt").cast("double"))
    return joined.select("data_source", "fk_dept_id", "total_charged_amt", share.alias("share"))


def _top_by_total(grouped: DataFrame, partition: list[str], top: int) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(F.col("total_charged_amt").desc())
    return grouped.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= top)


def provider_monthly_rank(transactions: DataFrame, year: int = 2024, top: int = 3) -> DataFrame:
    """Top providers by charged amount per hospital and service month."""
    grouped = (transactions.where(in_year("service_date", year) & F.col("fk_provider_id").isNotNull())
               .groupBy("data_source", year_month("service_date").alias("YYYYMM"), "fk_provider_id")
               .agg(_sum("amount").alias("total_charged_amt"))
               .where(F.col("total_charged_amt").isNotNull()))
    return _top_by_total(grouped, ["data_source", "YYYYMM"], top).select(
        "data_source", "YYYYMM", "fk_provider_id", "total_charged_amt", "rank")


def top_icd_codes_by_charges(transactions: DataFrame, top: int = 10) -> DataFrame:
    """The diagnosis codes with the highest charged amount per hospital."""
    grouped = (transactions.where(F.col("icd_code").isNotNull())
               .groupBy("data_source", "icd_code")
               .agg(_sum("amount").alias("total_charged_amt"))
               .where(F.col("total_charged_amt").isNotNull()))
    return _top_by_total(grouped, ["data_source"], top).select(
        "data_source", "icd_code", "total_charged_amt", "rank")


def charges_by_payor_month(transactions: DataFrame) -> DataFrame:
    return (transactions.groupBy("payor_id", "line_of_business",
                                 year_month("service_date").alias("YYYYMM"))
            .agg(F.count(F.lit(1)).alias("lines"), _sum("amount").alias("charged"),
                 _sum("paid_amount").alias("paid")))


def paid_vs_charged_by_provider(transactions: DataFrame) -> DataFrame:
    out = (transactions.groupBy("fk_provider_id")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count_if(F.col("paid_date").isNull()).alias("unpaid_lines"),
                _sum_or_zero("amount").alias("charged"),
                _sum_or_zero("paid_amount").alias("paid")))
    return out.withColumn("outstanding", (F.col("charged") - F.col("paid")).cast("decimal(29,2)"))


AGING_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"))
AGING_LAST = "181+"


def unpaid_claims_aging(transactions: DataFrame, as_of: date | str = "2025-12-31") -> DataFrame:
    """Unpaid charge lines per hospital and age bucket as of a date."""
    as_of_col = F.lit(str(as_of)).cast("date")
    rows = transactions.where((F.col("amount_type") == "C") & F.col("paid_date").isNull()
                              & (F.col("service_date") <= as_of_col))
    age = F.datediff(as_of_col, F.col("service_date"))
    bucket = F.lit(AGING_LAST)
    for limit, label in reversed(AGING_BUCKETS):
        bucket = F.when(age <= limit, F.lit(label)).otherwise(bucket)
    return (rows.groupBy("data_source", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("lines"), _sum("amount").alias("amount")))


def collection_rate_by_payor(transactions: DataFrame, year: int = 2024) -> DataFrame:
    rows = transactions.where((F.col("amount_type") == "C") & in_year("service_date", year))
    out = (rows.groupBy("payor_id")
           .agg(_sum_or_zero("amount").alias("charged"), _sum_or_zero("paid_amount").alias("paid")))
    rate = F.when(F.col("charged") != 0, F.col("paid").cast("double") / F.col("charged").cast("double"))
    return out.withColumn("rate", rate)


def claim_rollup(transactions: DataFrame) -> DataFrame:
    rows = transactions.where(F.col("src_claim_id").isNotNull())
    unpaid = F.count_if(F.col("paid_date").isNull())
    lines = F.count(F.lit(1))
    status = F.when(unpaid == 0, "paid").when(unpaid == lines, "unpaid").otherwise("partial")
    return (rows.groupBy("data_source", "src_claim_id")
            .agg(lines.alias("lines"), _sum_or_zero("amount").alias("charged"),
                 _sum_or_zero("paid_amount").alias("paid"), status.alias("status"),
                 F.max("paid_date").alias("last_paid_date")))


def payment_lag_by_payor(transactions: DataFrame) -> DataFrame:
    lag = F.datediff(F.col("paid_date"), F.col("service_date"))
    return (transactions.where(F.col("paid_date").isNotNull())
            .groupBy("payor_id", "line_of_business")
            .agg(F.count(F.lit(1)).alias("paid_lines"), F.avg(lag).cast("double").alias("avg_lag_days"),
                 F.max(lag).alias("max_lag_days")))


def patient_lifetime_charges(transactions: DataFrame) -> DataFrame:
    return (transactions.groupBy("fk_patient_id")
            .agg(F.count(F.lit(1)).alias("lines"), _sum("amount").alias("charged"),
                 _sum("paid_amount").alias("paid"), F.min("service_date").alias("first_service"),
                 F.max("service_date").alias("last_service")))


def daily_charges_running(transactions: DataFrame) -> DataFrame:
    """Daily totals per hospital with a month-to-date running total."""
    daily = (transactions.groupBy("data_source", "service_date")
             .agg(_sum_or_zero("amount").alias("daily_amt")))
    w = (Window.partitionBy("data_source", F.trunc("service_date", "month"))
         .orderBy("service_date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("month_to_date_amt", F.sum("daily_amt").over(w).cast("decimal(38,2)"))


def late_transactions(transactions: DataFrame, lag_days: int = 90) -> DataFrame:
    """Charges inserted more than ``lag_days`` after the service, per arrival month."""
    inserted = utc_date("src_insert_date")
    lag = F.datediff(inserted, F.col("service_date"))
    late = transactions.where(lag > lag_days)
    return (late.groupBy("data_source", F.date_format(inserted, "yyyyMM").alias("insert_month"))
            .agg(F.count(F.lit(1)).alias("lines"), _sum("amount").alias("amount"),
                 F.max(lag).alias("max_lag_days")))


def _approx_distinct(rows: DataFrame, groups: list[str], value: F.Column) -> DataFrame:
    """Distinct counts per group from one sketch each: exact for small groups, within 2% or so for large ones."""
    count = F.hll_sketch_estimate(F.hll_sketch_agg("_v", F.lit(14)))
    return (rows.select(*groups, value.alias("_v")).groupBy(*groups)
            .agg(F.coalesce(count, F.lit(0)).cast("bigint").alias("_count")))


def approx_distinct_patients_by_dept(transactions: DataFrame) -> DataFrame:
    out = _approx_distinct(transactions, ["fk_dept_id"], F.col("fk_patient_id"))
    return out.withColumnRenamed("_count", "patients")


def approx_distinct_claims_by_payor_month(transactions: DataFrame) -> DataFrame:
    rows = (transactions.where(F.col("src_claim_id").isNotNull())
            .withColumn("YYYYMM", year_month("service_date")))
    out = _approx_distinct(rows, ["payor_id", "YYYYMM"],
                           F.to_json(F.struct("src_claim_id", "data_source")))
    return out.withColumnRenamed("_count", "claims")


def approx_amount_quantiles_by_provider(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of amount per provider key (rank error under 1/accuracy)."""
    rows = transactions.where(F.col("amount").isNotNull() & F.col("fk_provider_id").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("fk_provider_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("fk_provider_id", "n", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


# --- encounters and patients -----------------------------------------------

def current_encounters(gold_encounters: DataFrame) -> DataFrame:
    return gold_encounters.where(F.col(IS_CURRENT))


def encounter_charge_rollup(gold_encounters: DataFrame, transactions: DataFrame) -> DataFrame:
    enc = current_encounters(gold_encounters).select("encounter_id").distinct()
    per_enc = (transactions.groupBy(surrogate_key("src_encounter_id").alias("_ek"))
               .agg(F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amt")))
    joined = enc.join(per_enc, enc["encounter_id"] == per_enc["_ek"], "left")
    return joined.select("encounter_id", F.coalesce("_lines", F.lit(0)).cast("bigint").alias("lines"),
                         F.col("_amt").cast(MONEY).alias("total_charged_amt"))


def encounters_without_patient(gold_encounters: DataFrame, gold_patient: DataFrame) -> DataFrame:
    enc = current_encounters(gold_encounters).select(
        "encounter_id", surrogate_key("src_patient_id").alias("patient_key"))
    patients = gold_patient.select(F.col("patient_id").alias("patient_key"))
    return enc.join(patients, "patient_key", "left_anti").select("encounter_id", "patient_key")


def patient_encounter_counts(gold_patient: DataFrame, gold_encounters: DataFrame) -> DataFrame:
    enc = current_encounters(gold_encounters)
    per_patient = (enc.groupBy(surrogate_key("src_patient_id").alias("_pk"))
                   .agg(F.count_distinct("encounter_id").alias("_n"),
                        F.min("encounter_date").alias("first_encounter"),
                        F.max("encounter_date").alias("last_encounter")))
    patients = gold_patient.select("patient_id").distinct()
    joined = patients.join(per_patient, patients["patient_id"] == per_patient["_pk"], "left")
    return joined.select("patient_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("encounters"),
                         "first_encounter", "last_encounter")


def encounter_type_mix_by_month(encounter_history: DataFrame) -> DataFrame:
    cur = encounter_history.where(F.col(IS_CURRENT)).withColumn(
        "YYYYMM", year_month("encounter_date"))
    per_type = (cur.groupBy("data_source", "YYYYMM", "encounter_type")
                .agg(F.count(F.lit(1)).alias("encounters")))
    totals = (per_type.groupBy(F.col("data_source").alias("_ds"), F.col("YYYYMM").alias("_ym"))
              .agg(F.sum("encounters").alias("_all")))
    cond = F.col("data_source").eqNullSafe(F.col("_ds")) & F.col("YYYYMM").eqNullSafe(F.col("_ym"))
    return per_type.join(totals, cond).select(
        "data_source", "YYYYMM", "encounter_type", "encounters",
        (F.col("encounters") / F.col("_all")).cast("double").alias("share"))


# --- providers and departments ---------------------------------------------

def namesake_providers(gold_providers: DataFrame) -> DataFrame:
    named = gold_providers.withColumn("provider_name", person_name()).where(
        F.col("provider_name").isNotNull())
    return (named.groupBy("provider_name")
            .agg(F.count_distinct("provider_id").alias("provider_ids"),
                 F.count_distinct("data_source").alias("hospitals"))
            .where(F.col("provider_ids") >= 2))


def shared_providers_by_npi(gold_providers: DataFrame) -> DataFrame:
    pairs = (gold_providers.where(F.col("npi").isNotNull())
             .select("npi", "data_source", "provider_id").distinct())
    return (pairs.groupBy("npi")
            .agg(F.count_distinct("data_source").alias("_hospitals"),
                 F.array_sort(F.collect_set("provider_id")).alias("provider_ids"))
            .where(F.col("_hospitals") >= 2).select("npi", "provider_ids"))


def provider_duplicates(gold_providers: DataFrame) -> DataFrame:
    rows = gold_providers.where(F.col("src_provider_id").isNotNull())
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("src_provider_id")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("specialization").alias("specializations"))
            .where(F.col("rows") >= 2))


def providers_deduplicated(gold_providers: DataFrame) -> DataFrame:
    return one_row_per_key(gold_providers, "provider_id").select(*gold_providers.columns)


def departments_deduplicated(gold_department: DataFrame) -> DataFrame:
    return one_row_per_key(gold_department, "dept_id").select(*gold_department.columns)


def provider_department_mismatch(transactions: DataFrame, providers_dedup: DataFrame) -> DataFrame:
    prov = providers_dedup.select(F.col("src_provider_id").alias("_pk"),
                                  F.col("dept_id").alias("provider_dept_id"))
    tx = transactions.select("transaction_id", "fk_provider_id", "fk_dept_id")
    joined = tx.join(prov, tx["fk_provider_id"] == prov["_pk"], "inner").where(
        F.col("provider_dept_id").isNotNull() & ~F.col("provider_dept_id").eqNullSafe(F.col("fk_dept_id")))
    # A source provider ID can belong to more than one provider key; report
    # the smallest mismatching department per transaction.
    return (joined.groupBy("transaction_id", "fk_provider_id", "fk_dept_id")
            .agg(F.min("provider_dept_id").alias("provider_dept_id")))


def orphan_transactions(transactions: DataFrame, gold_providers: DataFrame,
                        gold_department: DataFrame, gold_patient: DataFrame) -> DataFrame:
    def keys(df: DataFrame, col: str, alias: str) -> DataFrame:
        return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct() \
            .withColumn(alias + "_hit", F.lit(True))

    tx = transactions.select("transaction_id", "data_source", "fk_provider_id", "fk_dept_id",
                             "fk_patient_id")
    p, d, pt = (keys(gold_providers, "src_provider_id", "_p"), keys(gold_department, "dept_id", "_d"),
                keys(gold_patient, "patient_id", "_pt"))
    joined = (tx.join(p, tx["fk_provider_id"] == p["_p"], "left")
              .join(d, tx["fk_dept_id"] == d["_d"], "left")
              .join(pt, tx["fk_patient_id"] == pt["_pt"], "left"))
    out = joined.select(
        "transaction_id", "data_source", "fk_provider_id", "fk_dept_id", "fk_patient_id",
        F.col("_p_hit").isNull().alias("missing_provider"),
        F.col("_d_hit").isNull().alias("missing_department"),
        F.col("_pt_hit").isNull().alias("missing_patient"))
    return out.where(F.col("missing_provider") | F.col("missing_department") | F.col("missing_patient"))


def charges_by_npi(transactions: DataFrame, gold_providers: DataFrame) -> DataFrame:
    """Charges per national provider number, across both hospitals.

    A transaction's provider is found by exact ``fk_provider_id =
    src_provider_id``; each source provider ID maps to one NPI (the smallest
    non-null one its published rows carry), so repeated or conflicting
    provider rows never multiply a charge line. Lines whose provider is
    unknown or has no NPI form the NULL group.
    """
    npi_of = (gold_providers.where(F.col("src_provider_id").isNotNull())
              .groupBy(F.col("src_provider_id").alias("_pk")).agg(F.min("npi").alias("npi")))
    tx = transactions.select("fk_provider_id", "data_source", "amount")
    per_key = (tx.groupBy("fk_provider_id", "data_source")
               .agg(F.count(F.lit(1)).alias("_lines"), F.sum("amount").alias("_amt")))
    joined = per_key.join(npi_of, per_key["fk_provider_id"] == npi_of["_pk"], "left")
    return (joined.groupBy("npi")
            .agg(F.count_distinct("fk_provider_id").alias("provider_keys"),
                 F.count_distinct("data_source").alias("hospitals"),
                 F.sum("_lines").cast("bigint").alias("lines"),
                 F.sum("_amt").cast(MONEY).alias("total_charged_amt")))


def readmissions(encounters: DataFrame, persons: DataFrame, days: int = 30) -> DataFrame:
    """Admissions per hospital and month, and how many had another 1 to ``days`` days later, anywhere or elsewhere.

    ``persons`` maps patient_id to cluster_id. Repeated rows of one person, hospital and day are one admission.
    """
    letters = F.regexp_replace(F.lower("encounter_type"), r"[^\p{L}]", "")
    stays = (encounters.where(F.col(IS_CURRENT) & F.col("src_patient_id").isNotNull()
                              & F.col("encounter_date").isNotNull() & (letters == "inpatient"))
             .select(surrogate_key("src_patient_id").alias("patient_id"), "data_source", "encounter_date"))
    admissions = (stays.join(persons.select("patient_id", "cluster_id"), "patient_id", "left")
                  .select(F.coalesce("cluster_id", "patient_id").alias("person"), "data_source", "encounter_date")
                  .distinct().withColumn("_day", F.unix_date("encounter_date")))
    anywhere = Window.partitionBy("person").orderBy("_day").rangeBetween(1, days)
    here = Window.partitionBy("person", "data_source").orderBy("_day").rangeBetween(1, days)
    later = admissions.withColumns({"_any": F.count(F.lit(1)).over(anywhere), "_here": F.count(F.lit(1)).over(here)})
    return (later.groupBy("data_source", year_month("encounter_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("admissions"), F.count_if(F.col("_any") > 0).alias("readmitted"),
                 F.count_if(F.col("_any") > F.col("_here")).alias("elsewhere"))
            .withColumn("rate", F.col("readmitted") / F.col("admissions")))


def receivables_roll_forward(tx: DataFrame) -> DataFrame:
    """Receivables per hospital and month, from its first to its last month of service or payment, without gaps."""
    month = lambda date: F.trunc(date, "month").alias("_month")
    charge = F.col("amount_type").eqNullSafe("C")
    nothing = F.lit(None).cast("decimal(18,2)")
    booked = tx.select("data_source", month("service_date"), F.when(charge, F.col("amount")).alias("charged"),
                       F.when(~charge, F.col("amount")).alias("adjusted"), nothing.alias("paid"))
    paid = tx.select("data_source", month("paid_date"), nothing.alias("charged"), nothing.alias("adjusted"),
                     F.col("paid_amount").alias("paid"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("charged", "adjusted", "paid")]
    active = booked.unionByName(paid).where("_month IS NOT NULL").groupBy("data_source", "_month").agg(*sums)
    # One row per hospital and month from here on.
    by_month = Window.partitionBy("data_source").orderBy("_month")
    months = (active.withColumn("_next", F.lead("_month").over(by_month))
              .withColumn("_through", F.coalesce(F.add_months("_next", -1), "_month"))
              .withColumn("_each", F.explode(F.sequence("_month", "_through", F.expr("interval 1 month")))))
    quiet = F.col("_each") != F.col("_month")
    months = months.withColumns({c: F.when(quiet, F.lit(0)).otherwise(F.col(c)).cast("decimal(28,2)")
                                 for c in ("charged", "adjusted", "paid")})
    change = F.col("charged") + F.col("adjusted") - F.col("paid")
    closing = F.sum(change).over(Window.partitionBy("data_source").orderBy("_each")).cast("decimal(28,2)")
    return (months.withColumn("closing", closing)
            .select("data_source", F.date_format("_each", "yyyyMM").alias("month"),
                    (F.col("closing") - change).cast("decimal(28,2)").alias("opening"), "charged", "adjusted", "paid", "closing"))
