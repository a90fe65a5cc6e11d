"""The hospital billing model: how each entity is conformed, flagged and published.

Each entity is described as data (rename maps, keys, rule tags); the functions
below turn raw DataFrames into the silver and gold tables. The batch functions
here treat everything they are given as one load; the streaming jobs in
``wardline.streaming`` apply the same functions per micro-batch.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardline.functions.columns import is_false, prefixed_provider_key, surrogate_key
from wardline.operators import changes
from wardline.operators.conform import FeedSpec, conform_sources
from wardline.operators.quality import ALL_FAIL, Rule, is_row_condition, quarantine_flag, rules_from_rows
from wardline.sources import feeds

LOAD_TIME = "file_processed_date"
LOAD_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"

# Rename maps from each source system's column names to the common names.
DEPARTMENT_RENAMES = {"DeptID": "src_dept_id", "Name": "dept_name", "datasource": "data_source"}
PROVIDER_RENAMES = {
    "ProviderID": "src_provider_id", "FirstName": "first_name", "LastName": "last_name",
    "Specialization": "specialization", "DeptID": "src_dept_id", "NPI": "npi",
    "datasource": "data_source",
}
PATIENT_RENAMES_A = {
    "PatientID": "src_patient_id", "FirstName": "first_name", "LastName": "last_name",
    "MiddleName": "middle_name", "SSN": "ssn", "PhoneNumber": "phone_number", "Gender": "gender",
    "DOB": "dob", "Address": "address", "ModifiedDate": "modified_date", "datasource": "data_source",
}
PATIENT_RENAMES_B = {
    "ID": "src_patient_id", "F_Name": "first_name", "L_Name": "last_name", "M_Name": "middle_name",
    "SSN": "ssn", "PhoneNumber": "phone_number", "Gender": "gender", "DOB": "dob",
    "Address": "address", "Updated_Date": "modified_date", "datasource": "data_source",
}
ENCOUNTER_RENAMES = {
    "EncounterID": "src_encounter_id", "PatientID": "src_patient_id",
    "EncounterDate": "encounter_date", "EncounterType": "encounter_type",
    "ProviderID": "src_provider_id", "DepartmentID": "src_dept_id",
    "ProcedureCode": "procedure_code", "InsertedDate": "src_inserted_date",
    "ModifiedDate": "src_modified_date", "datasource": "data_source",
}
TRANSACTION_RENAMES = {
    "TransactionID": "src_transaction_id", "EncounterID": "src_encounter_id",
    "PatientID": "src_patient_id", "ProviderID": "src_provider_id", "DeptID": "src_dept_id",
    "VisitDate": "visit_date", "ServiceDate": "service_date", "PaidDate": "paid_date",
    "VisitType": "visit_type", "Amount": "amount", "AmountType": "amount_type",
    "PaidAmount": "paid_amount", "ClaimID": "src_claim_id", "PayorID": "payor_id",
    "ProcedureCode": "procedure_code", "ICDCode": "icd_code",
    "LineOfBusiness": "line_of_business", "MedicaidID": "medicaid_id",
    "MedicareID": "medicare_id", "InsertDate": "src_insert_date",
    "ModifiedDate": "src_modified_date", "datasource": "data_source",
}


def _both(renames: dict[str, str], entity: str) -> dict[str, dict[str, str]]:
    return {feeds.feed_name(h, entity): renames for h in feeds.HOSPITALS}


DEPARTMENTS = FeedSpec(
    name="silver_department",
    renames=_both(DEPARTMENT_RENAMES, "departments"),
    columns=tuple(DEPARTMENT_RENAMES.values()),
    keys={"dept_id": "src_dept_id"},
    tags=("validity_dept_id",),
)
PROVIDERS = FeedSpec(
    name="silver_providers",
    renames=_both(PROVIDER_RENAMES, "providers"),
    columns=tuple(PROVIDER_RENAMES.values()),
    keys={"dept_id": "src_dept_id", "provider_id": "src_provider_id"},
    tags=("validity_provider", "validity_dept_id"),
)
PATIENTS = FeedSpec(
    name="patient_src",
    renames={"hosa_patients": PATIENT_RENAMES_A, "hosb_patients": PATIENT_RENAMES_B},
    columns=tuple(PATIENT_RENAMES_A.values()),
    keys={"patient_id": "src_patient_id"},
    tags=("validity_dob", "validity_firstname", "validity_patient"),
)
ENCOUNTERS = FeedSpec(
    name="encounters_src",
    renames=_both(ENCOUNTER_RENAMES, "encounters"),
    columns=tuple(ENCOUNTER_RENAMES.values()),
    keys={"encounter_id": "src_encounter_id"},
    tags=("validity_encounter", "validity_patient"),
    load_time=True,
)
TRANSACTIONS = FeedSpec(
    name="transactions_src",
    renames=_both(TRANSACTION_RENAMES, "transactions"),
    columns=tuple(TRANSACTION_RENAMES.values()),
    keys={"transaction_id": "src_transaction_id"},
    tags=("validity_transaction", "validity_visitdate", "validity_patient"),
    load_time=True,
)
SPECS = {s.name: s for s in (DEPARTMENTS, PROVIDERS, TRANSACTIONS, PATIENTS, ENCOUNTERS)}

# Tags of the stricter re-flag of stored transactions (amount must be present).
TRANSACTION_REFLAG_TAGS = ("validity_transaction", "validity_visitdate", "validity_patient",
                           "validity_amount")

# Change tracking of the three change targets: key, sequence and type.
TRANSACTION_KEY, ENCOUNTER_KEY, PATIENT_KEY = "transaction_id", "encounter_id", "patient_id"
# Provider keys in the provider feed carry a hospital prefix; the other feeds
# send the bare ID. Sources other than 'hos-a', NULL included, take 'H2-'.
PROVIDER_PREFIXES = {"hos-a": "H1-"}
PROVIDER_FALLBACK_PREFIX = "H2-"


def load_time_text(when: datetime | None = None) -> str:
    """The load's start time as ``yyyy-MM-dd HH:mm:ss`` text in UTC."""
    when = when or datetime.now(timezone.utc)
    if when.tzinfo is not None:
        when = when.astimezone(timezone.utc)
    return when.strftime(LOAD_TIME_FORMAT)


def conform(frames: dict[str, DataFrame], spec: FeedSpec, rules: list[Rule],
            load_time: str | None = None, policy: str = ALL_FAIL) -> DataFrame:
    """Rename, union, key and flag one entity's feeds (no shuffle).

    Keys, flag and load time are computed per source in the same projection
    as the renames; every expression refers to conformed names only.
    """
    added: dict[str, Column] = {k: surrogate_key(src) for k, src in spec.keys.items()}
    added["is_quarantined"] = quarantine_flag(rules, policy)
    if spec.load_time:
        added[LOAD_TIME] = F.lit(load_time or load_time_text())
    try:
        return conform_sources(frames, spec, added)
    except PySparkException as error:
        rows = conform_sources(frames, spec)
        wrong = [rule.name for rule in rules if not is_row_condition(rows, rule.constraint)]
        if not wrong:
            raise
        raise ValueError(f"{spec.name}: these rules are not conditions over the feed: {wrong}") from error


class RawSources:
    """The raw feeds and rules of one source folder, read lazily in batch.

    One instance serves one job: each feed's DataFrame is built once, and the
    rules of all feeds are read once, so every step of the job has the same.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._feeds: dict[str, DataFrame] = {}
        self._rule_rows: list[Row] = []
        self._tags_read: set[str] = set()

    def feed(self, table: str) -> DataFrame:
        if table not in self._feeds:
            self._feeds[table] = feeds.read_feed(self.spark, self.source_dir, table)
        return self._feeds[table]

    def rules_table(self) -> DataFrame:
        return feeds.read_table(self.spark, self.source_dir, feeds.RULES_TABLE).select("name", "constraint", "tag")

    def rule_rows(self, tags: set[str]) -> list[Row]:
        """The distinct rules that have one of ``tags``; the first call reads those of all feeds at once."""
        if not tags <= self._tags_read:
            self._tags_read |= tags | {tag for spec in SPECS.values() for tag in spec.tags}
            self._rule_rows = self.rules_table().where(F.col("tag").isin(sorted(self._tags_read))).distinct().collect()
        return [row for row in self._rule_rows if row.tag in tags]

    def rules(self, tags: tuple[str, ...] | list[str] | str) -> list[Rule]:
        return rules_from_rows(self.rule_rows({tags} if isinstance(tags, str) else {*tags}), tags)

    def frames(self, spec: FeedSpec) -> dict[str, DataFrame]:
        self.prefetch(spec.sources)
        return {src: self.feed(src) for src in spec.sources}

    def prefetch(self, tables: tuple[str, ...] | list[str]) -> None:
        """Read several feeds' footers at once; each read only touches metadata."""
        todo = [t for t in tables if t not in self._feeds]
        if len(todo) < 2:
            return
        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            read = list(pool.map(lambda t: feeds.read_feed(self.spark, self.source_dir, t), todo))
        self._feeds.update(dict(zip(todo, read)))

    def conformed(self, spec: FeedSpec, load_time: str | None = None,
                  tags: tuple[str, ...] | None = None, policy: str = ALL_FAIL) -> DataFrame:
        return conform(self.frames(spec), spec, self.rules(tags or spec.tags), load_time, policy)


# --- silver and gold, batch -----------------------------------------------

def silver_transactions(transactions_src: DataFrame) -> DataFrame:
    """Type 2 on transaction_id, sequenced and tracked by load time."""
    return changes.load_versions(transactions_src, TRANSACTION_KEY, LOAD_TIME, "src_modified_date")


def silver_encounters(encounters_src: DataFrame) -> DataFrame:
    """Type 2 on encounter_id, sequenced and tracked by load time."""
    return changes.load_versions(encounters_src, ENCOUNTER_KEY, LOAD_TIME, "src_modified_date")


def silver_patients(patient_src: DataFrame) -> DataFrame:
    """Type 1 on patient_id by the source's modification time."""
    return changes.latest_per_key(patient_src, PATIENT_KEY, "modified_date")


def transactions_current(transactions_src: DataFrame) -> DataFrame:
    """Latest row per transaction_id by source modification time, load time dropped."""
    src = transactions_src.drop(LOAD_TIME)
    return changes.latest_per_key(src, TRANSACTION_KEY, "src_modified_date")


def clean(df: DataFrame) -> DataFrame:
    """Rows whose quarantine flag is FALSE; TRUE and NULL are dropped."""
    return df.where(is_false("is_quarantined"))


def transaction_foreign_keys() -> dict[str, Column]:
    return {
        "fk_patient_id": surrogate_key("src_patient_id"),
        "fk_provider_id": prefixed_provider_key("src_provider_id", "data_source",
                                                PROVIDER_PREFIXES, PROVIDER_FALLBACK_PREFIX),
        "fk_dept_id": surrogate_key("src_dept_id"),
    }


def publish_transactions(silver: DataFrame) -> DataFrame:
    """Clean rows with the three foreign keys in place of the raw source IDs."""
    return (clean(silver).withColumns(transaction_foreign_keys())
            .drop("src_patient_id", "src_provider_id", "src_dept_id"))


def gold_transactions(silver: DataFrame) -> DataFrame:
    return publish_transactions(silver)


def gold_transactions_latest(transactions_src: DataFrame) -> DataFrame:
    return publish_transactions(transactions_current(transactions_src))
