"""Batch jobs over a folder of raw extracts: ``job(spark, source_dir, ...) -> DataFrame``.

Each job reads the raw feeds and the rules table from ``source_dir`` and
builds what it needs (conformed feeds, change tables, gold tables) lazily, so
one Spark plan runs from the Parquet scans to the result and Catalyst prunes
every column and pushes every filter it can down to the scans. Everything the
jobs are given counts as one load.

The streaming, table-writing versions of the pipeline steps live in
``wardline.streaming``; both apply the same DataFrame functions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import is_not_false, surrogate_key
from wardline.operators import changes, identity
from wardline.operators.conform import conform_sources
from wardline.operators.quality import ANY_FAIL, checked_rules_frame, quarantine_flag, rules_from_rows
from wardline.plans import checks, hospital, patients, reports
from wardline.plans.hospital import (DEPARTMENTS, ENCOUNTERS, LOAD_TIME, PATIENTS, PROVIDERS,
                                     SPECS, TRANSACTIONS, RawSources)
from wardline.sources import feeds

DEFAULT_TRANSACTION_TAGS = TRANSACTIONS.tags


def _src(spark: SparkSession, source_dir: str | RawSources) -> RawSources:
    """The job's raw sources; steps of one job share one instance."""
    return source_dir if isinstance(source_dir, RawSources) else RawSources(spark, source_dir)


# --- conformed feeds (one load) --------------------------------------------

def silver_department(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return raw.conformed(DEPARTMENTS)


def silver_providers(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return raw.conformed(PROVIDERS)


def transactions_src(spark: SparkSession, source_dir: str | RawSources, load_time: str | None = None) -> DataFrame:
    raw = _src(spark, source_dir)
    return raw.conformed(TRANSACTIONS, load_time)


def patient_src(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return raw.conformed(PATIENTS)


def encounters_src(spark: SparkSession, source_dir: str | RawSources, load_time: str | None = None) -> DataFrame:
    raw = _src(spark, source_dir)
    return raw.conformed(ENCOUNTERS, load_time)


# --- change tables ---------------------------------------------------------

def silver_transactions(spark: SparkSession, source_dir: str | RawSources, load_time: str | None = None) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.silver_transactions(transactions_src(spark, raw, load_time))


def silver_encounters(spark: SparkSession, source_dir: str | RawSources, load_time: str | None = None) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.silver_encounters(encounters_src(spark, raw, load_time))


def silver_patients(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.silver_patients(patient_src(spark, raw))


def transactions_current(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.transactions_current(transactions_src(spark, raw))


TRANSACTION_TRACKED = ["amount", "paid_amount", "paid_date", "amount_type"]
TRANSACTION_CARRIED = ["data_source", "service_date"]


def transaction_history_from(src: DataFrame) -> DataFrame:
    """Type 2 per transaction_id by src_modified_date, tracking money and payment."""
    rows = src.where(F.col("src_transaction_id").isNotNull())
    hist = changes.tracked_history(rows, "transaction_id", "src_modified_date",
                                   TRANSACTION_TRACKED, TRANSACTION_CARRIED)
    return hist.select("transaction_id", "data_source", "service_date", *TRANSACTION_TRACKED,
                       *changes.HISTORY_COLUMNS)


def transaction_history(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return transaction_history_from(transactions_src(spark, raw))


def encounter_type_history_from(src: DataFrame) -> DataFrame:
    rows = src.where(F.col("src_encounter_id").isNotNull())
    hist = changes.tracked_history(rows, "encounter_id", "src_modified_date",
                                   ["encounter_type"], ["data_source", "encounter_date"])
    return hist.select("encounter_id", "data_source", "encounter_date", "encounter_type",
                       *changes.HISTORY_COLUMNS)


def encounter_type_history(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return encounter_type_history_from(encounters_src(spark, raw))


def patient_contact_history_from(src: DataFrame) -> DataFrame:
    rows = src.where(F.col("src_patient_id").isNotNull())
    hist = changes.tracked_history(rows, "patient_id", "modified_date",
                                   ["address", "phone_number"], ["data_source"])
    return hist.select("patient_id", "data_source", "address", "phone_number",
                       *changes.HISTORY_COLUMNS)


def patient_contact_history(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return patient_contact_history_from(patient_src(spark, raw))


DEFAULT_AS_OF = "2024-12-31 23:59:59"


def transactions_as_of(spark: SparkSession, source_dir: str | RawSources, as_of: str | datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each transaction as it stood at ``as_of`` (a UTC timestamp)."""
    raw = _src(spark, source_dir)
    if isinstance(as_of, datetime):
        as_of = as_of.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    # A trailing 'Z' pins the text to UTC whatever the session time zone.
    instant = F.lit(f"{as_of}Z").cast("timestamp")
    hist = transaction_history(spark, raw)
    return changes.as_of(hist, instant).select(
        "transaction_id", "data_source", "amount", "paid_amount", "paid_date", "amount_type",
        changes.VALID_FROM)


def transaction_version_counts(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    hist = transaction_history(spark, raw)
    return hist.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min(changes.VALID_FROM).alias("first_seen"),
        F.max(changes.VALID_FROM).alias("last_change"))


# --- gold ------------------------------------------------------------------

def gold_department(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.clean(silver_department(spark, raw))


def gold_providers(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.clean(silver_providers(spark, raw))


def gold_patient(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.clean(silver_patients(spark, raw))


def gold_encounters(spark: SparkSession, source_dir: str | RawSources, load_time: str | None = None) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.clean(silver_encounters(spark, raw, load_time))


def gold_transactions(spark: SparkSession, source_dir: str | RawSources, load_time: str | None = None) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.gold_transactions(silver_transactions(spark, raw, load_time))


def gold_transactions_latest(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return hospital.gold_transactions_latest(transactions_src(spark, raw))


# --- reports ---------------------------------------------------------------

_CHARGE_COLUMNS = ["fk_provider_id", "fk_dept_id", "amount", "service_date"]


def charges_by_provider_dept(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.charges_by_provider_dept(
        clean_transaction_versions(spark, raw, _CHARGE_COLUMNS),
        gold_providers(spark, raw), gold_department(spark, raw))


def monthly_charges_by_provider_dept(spark: SparkSession, source_dir: str | RawSources, year: int = 2024) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.monthly_charges_by_provider_dept(
        clean_transaction_versions(spark, raw, _CHARGE_COLUMNS),
        gold_providers(spark, raw), gold_department(spark, raw), year)


def charges_by_provider_dept_latest(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.charges_by_provider_dept(
        latest_clean_transactions(spark, raw, _CHARGE_COLUMNS),
        gold_providers(spark, raw), gold_department(spark, raw))


def monthly_charges_latest(spark: SparkSession, source_dir: str | RawSources, year: int = 2024) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.monthly_charges_by_provider_dept(
        latest_clean_transactions(spark, raw, _CHARGE_COLUMNS),
        gold_providers(spark, raw), gold_department(spark, raw), year)


# Columns every published transaction needs: key, sequence, flag and the
# inputs of the three foreign keys.
_TX_BASE = ["transaction_id", "src_modified_date", "is_quarantined", "data_source",
            "src_patient_id", "src_provider_id", "src_dept_id"]
_FK_SOURCES = {"fk_patient_id": "src_patient_id", "fk_provider_id": "src_provider_id",
               "fk_dept_id": "src_dept_id"}


def narrow_transactions(src: DataFrame, columns: list[str] | None) -> DataFrame:
    """Keep only what a consumer reads (plus key, sequence and flag).

    The latest-row step packs its input into one struct, which Catalyst cannot
    prune afterwards; narrowing first lets the Parquet scans read only these
    columns. Rows tied on key and sequence may then resolve to a different
    (equally valid) row than in the full-width table.
    """
    if not columns:
        return src
    wanted = [_FK_SOURCES.get(c, c) for c in columns]
    keep = list(dict.fromkeys(_TX_BASE + [c for c in wanted if c in src.columns]
                              + ([LOAD_TIME] if LOAD_TIME in src.columns else [])))
    return src.select(*keep)


def latest_clean_transactions(spark: SparkSession, source_dir: str | RawSources,
                              columns: list[str] | None = None) -> DataFrame:
    """gold_transactions_latest, optionally narrowed to ``columns``."""
    raw = _src(spark, source_dir)
    src = narrow_transactions(transactions_src(spark, raw), columns)
    return hospital.gold_transactions_latest(src)


def clean_transaction_versions(spark: SparkSession, source_dir: str | RawSources,
                               columns: list[str] | None = None) -> DataFrame:
    """gold_transactions (one load), optionally narrowed to ``columns``."""
    raw = _src(spark, source_dir)
    src = narrow_transactions(transactions_src(spark, raw), columns)
    return hospital.gold_transactions(hospital.silver_transactions(src))


# Columns every published encounter needs: key, load time, sequence and flag.
_ENC_BASE = ["encounter_id", LOAD_TIME, "src_modified_date", "is_quarantined"]


def clean_encounter_versions(spark: SparkSession, source_dir: str | RawSources,
                             columns: list[str] | None = None) -> DataFrame:
    """gold_encounters (one load), optionally narrowed to ``columns`` before versioning."""
    raw = _src(spark, source_dir)
    src = encounters_src(spark, raw)
    if columns:
        src = src.select(*dict.fromkeys(_ENC_BASE + [c for c in columns if c in src.columns]))
    return hospital.clean(hospital.silver_encounters(src))


def _latest_report(fn, columns: list[str]):
    def job(spark: SparkSession, source_dir: str | RawSources, *args, **kwargs) -> DataFrame:
        raw = _src(spark, source_dir)
        return fn(latest_clean_transactions(spark, raw, columns), *args, **kwargs)
    job.__name__ = fn.__name__
    job.__doc__ = f"{fn.__doc__ or fn.__name__} (over the latest clean transactions)"
    return job


_AMOUNTS = ["amount", "paid_amount"]
charges_by_provider_key = _latest_report(reports.charges_by_provider_key,
                                         ["fk_provider_id", "fk_dept_id", "amount"])
department_charge_share = _latest_report(reports.department_charge_share,
                                         ["data_source", "fk_dept_id", "amount"])
provider_monthly_rank = _latest_report(reports.provider_monthly_rank,
                                       ["service_date", "fk_provider_id", "amount"])
top_icd_codes_by_charges = _latest_report(reports.top_icd_codes_by_charges, ["icd_code", "amount"])
charges_by_payor_month = _latest_report(reports.charges_by_payor_month,
                                        ["payor_id", "line_of_business", "service_date", *_AMOUNTS])
paid_vs_charged_by_provider = _latest_report(reports.paid_vs_charged_by_provider,
                                             ["fk_provider_id", "paid_date", *_AMOUNTS])
unpaid_claims_aging = _latest_report(reports.unpaid_claims_aging,
                                     ["amount_type", "paid_date", "service_date", "amount"])
collection_rate_by_payor = _latest_report(reports.collection_rate_by_payor,
                                          ["amount_type", "service_date", "payor_id", *_AMOUNTS])
claim_rollup = _latest_report(reports.claim_rollup, ["src_claim_id", "paid_date", *_AMOUNTS])
payment_lag_by_payor = _latest_report(reports.payment_lag_by_payor,
                                      ["paid_date", "service_date", "payor_id", "line_of_business"])
patient_lifetime_charges = _latest_report(reports.patient_lifetime_charges,
                                          ["fk_patient_id", "service_date", *_AMOUNTS])
daily_charges_running = _latest_report(reports.daily_charges_running, ["service_date", "amount"])
late_transactions = _latest_report(reports.late_transactions,
                                   ["src_insert_date", "service_date", "amount"])
approx_distinct_patients_by_dept = _latest_report(reports.approx_distinct_patients_by_dept,
                                                  ["fk_dept_id", "fk_patient_id"])
approx_distinct_claims_by_payor_month = _latest_report(
    reports.approx_distinct_claims_by_payor_month, ["src_claim_id", "service_date", "payor_id"])
approx_amount_quantiles_by_provider = _latest_report(reports.approx_amount_quantiles_by_provider,
                                                     ["amount", "fk_provider_id"])

receivables_roll_forward = _latest_report(reports.receivables_roll_forward,
                                          ["amount_type", "service_date", "paid_date", *_AMOUNTS])


def encounter_charge_rollup(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.encounter_charge_rollup(
        clean_encounter_versions(spark, raw, ["encounter_id"]),
        latest_clean_transactions(spark, raw, ["src_encounter_id", "amount"]))


def encounters_without_patient(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.encounters_without_patient(
        clean_encounter_versions(spark, raw, ["src_patient_id", "data_source"]),
        gold_patient(spark, raw))


def patient_encounter_counts(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.patient_encounter_counts(
        gold_patient(spark, raw),
        clean_encounter_versions(spark, raw, ["src_patient_id", "data_source", "encounter_date"]))


def encounter_type_mix_by_month(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.encounter_type_mix_by_month(encounter_type_history(spark, raw))


def namesake_providers(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.namesake_providers(gold_providers(spark, raw))


def shared_providers_by_npi(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.shared_providers_by_npi(gold_providers(spark, raw))


def provider_duplicates(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.provider_duplicates(gold_providers(spark, raw))


def providers_deduplicated(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.providers_deduplicated(gold_providers(spark, raw))


def departments_deduplicated(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.departments_deduplicated(gold_department(spark, raw))


def charges_by_npi(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    """Charges per national provider number over the latest clean transactions."""
    raw = _src(spark, source_dir)
    return reports.charges_by_npi(
        latest_clean_transactions(spark, raw, ["fk_provider_id", "amount"]),
        gold_providers(spark, raw))


def provider_department_mismatch(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.provider_department_mismatch(
        latest_clean_transactions(spark, raw, ["fk_provider_id", "fk_dept_id"]),
        providers_deduplicated(spark, raw))


def orphan_transactions(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return reports.orphan_transactions(latest_clean_transactions(spark, raw, ["data_source"]),
                                       gold_providers(spark, raw),
                                       gold_department(spark, raw),
                                       gold_patient(spark, raw))


# --- data quality ----------------------------------------------------------

def rules_by_tag(spark: SparkSession, source_dir: str | RawSources,
                 tags: str | list[str] | tuple[str, ...] = DEFAULT_TRANSACTION_TAGS) -> DataFrame:
    """The (name, constraint) rules a job applies for ``tags``; raises on none or a conflict."""
    raw = _src(spark, source_dir)
    return checked_rules_frame(raw.rules_table(), tags)


def rules_table_check(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    """Rule names that repeat or stand for different constraints."""
    return checks.rules_table_check(feeds.read_table(spark, _src(spark, source_dir).source_dir, feeds.RULES_TABLE))


def rule_feed_applicability(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    """Rules that are not valid boolean SQL over a feed, found before any load uses them."""
    raw = _src(spark, source_dir)
    empty = {}
    for spec in SPECS.values():
        frames = {s: spark.createDataFrame([], feeds.declared_schema(s)) for s in spec.sources}
        rows = conform_sources(frames, spec).withColumns({k: surrogate_key(src) for k, src in spec.keys.items()})
        empty[spec.name] = (rows, spec.tags)
    return checks.rule_feed_applicability(feeds.read_table(spark, raw.source_dir, feeds.RULES_TABLE), empty)


PROPOSED_RULES = (("firstname_not_null", "first_name IS NOT NULL or lower(first_name)!='null'", "validity_firstname"),)


def rule_change_impact(spark: SparkSession, source_dir: str | RawSources,
                       proposed: tuple[tuple[str, str, str], ...] = PROPOSED_RULES) -> DataFrame:
    """Dry run of edited rules: how many rows of each feed would change their quarantine outcome.

    ``proposed`` holds (name, constraint, tag) rows. They replace every current rule with one of their tags.
    """
    raw = _src(spark, source_dir)
    rows = [Row(name=name, constraint=constraint, tag=tag) for name, constraint, tag in proposed]
    kept = [r for r in raw.rule_rows({tag for spec in SPECS.values() for tag in spec.tags}) if r.tag not in {p.tag for p in rows}]
    return checks.rule_change_impact({
        spec.name: (raw.conformed(spec), raw.rules(spec.tags), rules_from_rows(kept + rows, spec.tags))
        for spec in SPECS.values()})


def feed_schema_check(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    found = {name: feeds.file_schemas(feeds.read_table(spark, raw.source_dir, name)) for name in feeds.FEEDS}
    return checks.feed_schema_check(spark, found)


def raw_exact_duplicates(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return checks.raw_exact_duplicates(
        {name: feeds.read_table(spark, raw.source_dir, name) for name in feeds.FEEDS})


def _conformed_all(spark: SparkSession, source_dir: str | RawSources) -> dict:
    raw = _src(spark, source_dir)
    return {spec.name: (raw.conformed(spec), raw.rules(spec.tags)) for spec in SPECS.values()}


def expectation_metrics(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return checks.expectation_metrics(_conformed_all(spark, raw))


def quarantine_summary_by_feed(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return checks.quarantine_summary({k: v[0] for k, v in _conformed_all(spark, raw).items()})


def rule_failure_matrix(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return checks.rule_failure_matrix(_conformed_all(spark, raw))


def surrogate_key_collisions(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return checks.surrogate_key_collisions({
        "silver_providers": (raw.conformed(PROVIDERS), "provider_id", "src_provider_id"),
        "patient_src": (raw.conformed(PATIENTS), "patient_id", "src_patient_id"),
        "encounters_src": (raw.conformed(ENCOUNTERS), "encounter_id", "src_encounter_id"),
        "transactions_src": (raw.conformed(TRANSACTIONS), "transaction_id", "src_transaction_id"),
    })


def transactions_quarantine(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    """Flagged (TRUE) and undecided (NULL) transaction rows, for review at the source."""
    raw = _src(spark, source_dir)
    src = transactions_src(spark, raw).drop(LOAD_TIME)
    return src.where(is_not_false("is_quarantined"))


def quarantine_flag_any_fail(spark: SparkSession, source_dir: str | RawSources,
                             tags: tuple[str, ...] = DEFAULT_TRANSACTION_TAGS) -> DataFrame:
    raw = _src(spark, source_dir)
    src = raw.conformed(TRANSACTIONS).withColumn("is_quarantined",
                                                 quarantine_flag(raw.rules(tags), ANY_FAIL))
    return src.select("transaction_id", "src_transaction_id", "src_patient_id", "visit_date",
                      "data_source", "is_quarantined")


def reflag_transactions(src: DataFrame, rules) -> DataFrame:
    """Recompute the flag of stored transaction rows under the current rules."""
    return src.drop(LOAD_TIME).withColumn("is_quarantined", quarantine_flag(rules))


def reflag_with_current_rules(spark: SparkSession, source_dir: str | RawSources,
                              tags: tuple[str, ...] = hospital.TRANSACTION_REFLAG_TAGS) -> DataFrame:
    raw = _src(spark, source_dir)
    return reflag_transactions(raw.conformed(TRANSACTIONS), raw.rules(tags))


def dedup_transactions_feed(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return transactions_src(spark, raw).drop(LOAD_TIME).dropDuplicates()


# --- identity --------------------------------------------------------------

def patient_identity_links(patients: DataFrame) -> DataFrame:
    """(patient_id, link) rows: normalized SSN, and name plus birth date."""
    digits = F.regexp_replace(F.col("ssn"), r"[^0-9]", "")
    ssn = F.when(F.length(digits) == 9, F.concat(F.lit("ssn:"), digits))
    first = F.lower(F.trim(F.col("first_name")))
    first = F.when(first != "null", first)
    last = F.lower(F.trim(F.col("last_name")))
    name_dob = F.when(first.isNotNull() & last.isNotNull() & F.col("dob").isNotNull(),
                      F.to_json(F.struct(first.alias("f"), last.alias("l"),
                                         F.col("dob").cast("string").alias("d"))))
    links = patients.select("patient_id", F.array(ssn, F.concat(F.lit("name:"), name_dob)).alias("_ls"))
    return (links.select("patient_id", F.explode("_ls").alias("link"))
            .where(F.col("link").isNotNull()))


def patient_identity_clusters_from(gold: DataFrame) -> DataFrame:
    links = patient_identity_links(gold)
    comp = identity.connected_components(links, gold.select("patient_id"), node="patient_id",
                                         link="link")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "patient_id", F.col("component").alias("cluster_id"), "cluster_size")


def patient_identity_clusters(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    raw = _src(spark, source_dir)
    return patient_identity_clusters_from(gold_patient(spark, raw))


def readmissions_30_day(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    """Share of inpatient admissions followed by another within 30 days, per hospital and month.

    A person's admissions at both hospitals count together (see ``patient_identity_clusters``).
    """
    raw = _src(spark, source_dir)
    return reports.readmissions(gold_encounters(spark, raw), patient_identity_clusters(spark, raw))


# --- patients and charges ----------------------------------------------------

def charge_address_at_service(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    """Each charge with its patient's address on the day of service."""
    raw = _src(spark, source_dir)
    return patients.charge_address_at_service(
        latest_clean_transactions(spark, raw, ["service_date", "amount"]), patient_src(spark, raw))


def patient_master_record(spark: SparkSession, source_dir: str | RawSources) -> DataFrame:
    """One record per person over both hospitals, with the latest known value of each field."""
    gold = gold_patient(spark, _src(spark, source_dir))
    return patients.patient_master_record(gold, patient_identity_clusters_from(gold))


def deidentified_charges(spark: SparkSession, source_dir: str | RawSources, secret: str) -> DataFrame:
    """Charge lines without patient data, for analysts outside; ``secret`` keys the patients' tokens."""
    raw = _src(spark, source_dir)
    return patients.deidentified_charges(
        latest_clean_transactions(spark, raw, ["service_date", "amount", "amount_type", "icd_code", "procedure_code",
                                               "line_of_business"]), gold_patient(spark, raw), secret)
