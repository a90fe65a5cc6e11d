"""The incremental refresh: raw feed folders to gold tables and both reports.

Steps run in dependency order, each after what it reads:

1. ``rules``: the authored rules replace the rules table (a new version).
2. Five conforming streams read both hospitals' feed folders (each new file
   once, thanks to one checkpoint per stream), conform and flag the rows and
   append them to ``silver_department``, ``silver_providers``,
   ``transactions_src``, ``patient_src`` and ``encounters_src``, partitioned
   by ``is_quarantined``. A counting stream over each of these tables stores
   how many of the new rows pass every rule. As it counts stored rows from a
   checkpoint of its own, rows of a load that was killed are counted later.
3. Three change streams read the ``*_src`` tables and append what each
   micro-batch changes to ``silver_transactions``, ``silver_encounters`` (type 2
   by load time) and ``silver_patients`` (type 1). A load writes its own rows
   and which earlier ones it ended (see ``wardline.streaming.targets``), and
   lists how it changed the published transactions.
4. ``gold_department`` and ``gold_providers`` stream the clean rows of their
   silver tables; ``gold_patient``, ``gold_encounters`` and
   ``gold_transactions`` get the clean rows of each new load appended.
5. Both charge reports run over the complete gold tables.

Every stream uses ``trigger(availableNow=True)``: it consumes what is there
and stops, so a refresh is a bounded job that can be scheduled, killed and
restarted from its checkpoints.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.operators import changes
from wardline.operators.conform import FeedSpec
from wardline.operators.quality import Rule, expectation_counts, quarantine_flag, rules_by_tag
from wardline.plans import hospital, reports
from wardline.plans.hospital import (DEPARTMENTS, ENCOUNTERS, LOAD_TIME, PATIENTS, PROVIDERS,
                                     TRANSACTIONS)
from wardline.session import fresh_run_folder
from wardline.sources import feeds
from wardline.sources.feeds import ddl_to_struct
from wardline.sources.tables import SnapshotTable, Warehouse
from wardline.streaming.targets import ChangeTarget

RULES = "rules"
FLAG, FILE = "is_quarantined", "_file"

CONFORM_STEPS = (DEPARTMENTS, PROVIDERS, TRANSACTIONS, PATIENTS, ENCOUNTERS)
CHANGE_STEPS = ("silver_transactions", "silver_patients", "silver_encounters")
GOLD_STEPS = ("gold_patient", "gold_department", "gold_encounters", "gold_providers",
              "gold_transactions")
REPORT_STEPS = ("charges_by_provider_dept", "monthly_charges_by_provider_dept")
ALL_STEPS = ("rules_seed",) + tuple(s.name for s in CONFORM_STEPS) + CHANGE_STEPS + GOLD_STEPS \
    + REPORT_STEPS

# Change targets: source table, key, what orders the rows of a version, and what opens versions (none: type 1).
CHANGE_TARGETS = {
    "silver_transactions": ("transactions_src", hospital.TRANSACTION_KEY, "src_modified_date", LOAD_TIME),
    "silver_patients": ("patient_src", hospital.PATIENT_KEY, "modified_date", None),
    "silver_encounters": ("encounters_src", hospital.ENCOUNTER_KEY, "src_modified_date", LOAD_TIME),
}
# What the list of changed transactions compares and shows.
CHANGES, CHANGED_VALUES = "published_transaction_changes", ["amount", "paid_amount", "paid_date", "amount_type"]
# Published tables: the change target they come from and how.
PUBLISHED = {
    "gold_patient": ("silver_patients", hospital.clean),
    "gold_encounters": ("silver_encounters", hospital.clean),
    "gold_transactions": ("silver_transactions", hospital.gold_transactions),
}

CHANGES_SCHEMA = ("load int, transaction_id string, change string, amount decimal(18,2), paid_amount decimal(18,2), "
                  "paid_date date, amount_type string")
METRICS_SCHEMA = ("feed string, batch_id bigint, load_time string, rule string, passed bigint, "
                  "failed bigint")


def conformed_schema(spark: SparkSession, source_dir: str, spec: FeedSpec) -> T.StructType:
    """Schema of a conformed table, derived from the feeds' stream schemas."""
    frames = {s: spark.createDataFrame([], feeds.stream_schema(spark, source_dir, s))
              for s in spec.sources}
    # Only the column types matter here, so any rule and load time will do.
    schema_only = [Rule("schema_only", "true")]
    return hospital.conform(frames, spec, schema_only, "1970-01-01 00:00:00").schema


@dataclass
class Refresh:
    """One refresh of the pipeline from ``source_dir`` into ``warehouse``.

    ``load_time`` is the load's start time text (``yyyy-MM-dd HH:mm:ss``);
    it is taken from the clock when the refresh is created unless given.
    """

    spark: SparkSession
    source_dir: str
    warehouse: Warehouse
    load_time: str = field(default_factory=hospital.load_time_text)
    year: int = 2024
    max_files_per_trigger: int | None = None
    # Reports sum every stored version by default; True makes them read only
    # the current version of each transaction (gold_transactions_current).
    current_only: bool = False
    _schemas: dict = field(default_factory=dict, repr=False)

    # --- rules -------------------------------------------------------------

    def seed_rules(self) -> DataFrame:
        """Replace the rules table with every authored row, unchanged."""
        rows = feeds.read_table(self.spark, self.source_dir, feeds.RULES_TABLE).select(
            "name", "constraint", "tag")
        table = self.warehouse.snapshot(RULES, rows.schema)
        table.write(rows, table.next_version())
        return table.read()

    def rules_table(self) -> DataFrame:
        table = self.warehouse.snapshot(RULES)
        if table.latest_version() is None:
            raise ValueError("the rules table does not exist yet; seed it first")
        return table.read()

    # --- conforming streams -------------------------------------------------

    def conform_stream(self, spec: FeedSpec, rules: list[Rule] | None = None) -> None:
        """Stream both feeds of ``spec`` into its append table, then count its rules on the new rows."""
        rules = rules if rules is not None else rules_by_tag(self.rules_table(), spec.tags)
        self.store_conformed(spec, rules)
        self._start_counts(spec, rules).awaitTermination()

    def store_conformed(self, spec: FeedSpec, rules: list[Rule]) -> None:
        """The first half of ``conform_stream``: the next call of that counts the rules on these rows too."""
        self._start_conform(spec, rules).awaitTermination()

    def _start_conform(self, spec: FeedSpec, rules: list[Rule]):
        frames = {src: feeds.stream_feed(self.spark, self.source_dir, src, self.max_files_per_trigger)
                  for src in spec.sources}
        df = hospital.conform(frames, spec, rules, self.load_time)
        return (df.writeStream.format("parquet").partitionBy(FLAG)
                .option("checkpointLocation", self.warehouse.checkpoint_path(spec.name))
                .trigger(availableNow=True)
                .start(self.warehouse.table_path(spec.name)))

    def _start_counts(self, spec: FeedSpec, rules: list[Rule]):
        """Count the rows stored since the last count, once per micro-batch.

        Rows that hold their load time are counted under it, even if that load was killed before it counted them; the
        others under the load time of this refresh.
        """
        schema = feeds.ddl_to_struct(METRICS_SCHEMA)
        table = SnapshotTable(self.spark, self.warehouse.metrics_path(spec.name), schema)

        def store(batch: DataFrame, batch_id: int) -> None:
            loaded = F.col(LOAD_TIME) if spec.load_time else F.lit(self.load_time)
            counted = expectation_counts(batch.withColumn("load_time", loaded), rules, spec.name, "load_time").withColumn(
                "batch_id", F.lit(batch_id).cast("bigint"))
            table.write(counted.select(schema.fieldNames()), batch_id)

        return (self.warehouse.stream_append(spec.name, self.conformed_schema(spec.name)).writeStream
                .foreachBatch(store)
                .option("checkpointLocation", self.warehouse.checkpoint_path(f"{spec.name}_rule_counts"))
                .trigger(availableNow=True).start())

    def conformed_schema(self, name: str) -> T.StructType:
        if name not in self._schemas:
            self._schemas[name] = conformed_schema(self.spark, self.source_dir, hospital.SPECS[name])
        return self._schemas[name]

    def conformed(self, name: str) -> DataFrame:
        """A conformed table: rows as last re-flagged, and those stored since."""
        return self._with_files(name).drop(FILE)

    def _with_files(self, name: str) -> DataFrame:
        """The rows of ``conformed`` with the file that each was first stored in."""
        schema = self.conformed_schema(name)
        again = self._reflagged(name)
        stored = self.warehouse.read_append(name, schema)
        if again.latest_version() is None:
            return stored.withColumn(FILE, F.col("_metadata.file_path")) if self.warehouse.exists(name) else stored.withColumn(
                FILE, F.lit(None).cast("string"))
        done = again.read()
        covered = F.broadcast(done.select(FILE).distinct())  # a name for each file, however many rows it has
        later = stored.withColumn(FILE, F.col("_metadata.file_path")).join(covered, FILE, "left_anti")
        return done.unionByName(later).select(*schema.fieldNames(), FILE)

    def _reflagged(self, name: str) -> SnapshotTable:
        schema = self.conformed_schema(name)
        return self.warehouse.snapshot(f"{name}_reflagged", T.StructType([*schema.fields, T.StructField(FILE, T.StringType())]))

    def metrics_by_load(self) -> DataFrame:
        """The stored rule counts: one row per feed, micro-batch and rule, with the load time."""
        parts = []
        schema = feeds.ddl_to_struct(METRICS_SCHEMA)
        for spec in CONFORM_STEPS:
            table = SnapshotTable(self.spark, self.warehouse.metrics_path(spec.name), schema)
            batches = table.committed_versions()
            if batches:
                parts.append(table.read_versions(batches))
        if not parts:
            return self.spark.createDataFrame([], schema)
        df = parts[0]
        for p in parts[1:]:
            df = df.unionByName(p)
        return df.select(*schema.fieldNames())

    def expectation_metrics(self) -> DataFrame:
        """Per feed and rule, passes and failures summed over every stored load."""
        return self.metrics_by_load().groupBy("feed", "rule").agg(
            F.sum("passed").cast("bigint").alias("passed"), F.sum("failed").cast("bigint").alias("failed"))

    # --- re-flagging stored rows -------------------------------------------------

    def reflag(self, name: str, tags: tuple[str, ...] | list[str]) -> DataFrame:
        """Recompute the stored flags of a conformed table under the current rules; returns the table.

        Edited rules otherwise apply only to rows loaded later. The rows are written to their new partitions as one
        version, which counts once it is complete: a run that is cut short changes nothing and can be repeated. From
        then on, every read of the table has the new flags, also after later loads.
        """
        rules = rules_by_tag(self.rules_table(), tags)
        table = self._reflagged(name)
        table.write(self._with_files(name).withColumn(FLAG, quarantine_flag(rules)), table.next_version(), partition_by=[FLAG])
        return self.conformed(name)

    # --- change targets -------------------------------------------------------

    def target(self, name: str) -> ChangeTarget:
        source, key, order, sequence = CHANGE_TARGETS[name]
        return ChangeTarget(self.warehouse, name, self.conformed_schema(source), key, order, sequence)

    def _start_change_stream(self, name: str):
        target = self.target(name)
        target.create()

        def apply(batch: DataFrame, batch_id: int) -> None:
            # A replayed micro-batch finds its load stored and changes nothing.
            load = batch_id + 1
            target.apply(batch, load)
            if name == "silver_transactions" and load > 1:
                # Rows without an id share one key and name no transaction.
                changed = target.latest_changes(load, CHANGED_VALUES, "src_transaction_id IS NOT NULL")
                self.warehouse.snapshot(CHANGES).write(changed, load)

        return (self.warehouse.stream_append(CHANGE_TARGETS[name][0], target.schema).writeStream
                .foreachBatch(apply)
                .option("checkpointLocation", self.warehouse.checkpoint_path(name))
                .trigger(availableNow=True).start())

    def apply_changes(self, target: str) -> DataFrame:
        """Append the changes stored since the last call to ``target``; returns the table."""
        self._start_change_stream(target).awaitTermination()
        return self.silver(target)

    def silver(self, target: str) -> DataFrame:
        """A change target as of now: type 2 versions by load time, or the latest row per patient."""
        return self.target(target).read()

    def transaction_changes(self) -> DataFrame:
        """Which published transactions each load after the first added, changed or removed.

        A transaction counts in its latest version by source modification time. Applying the rows of a load to the
        state before it gives the state after it, in the columns shown.
        """
        table = self.warehouse.snapshot(CHANGES, ddl_to_struct(CHANGES_SCHEMA))
        return table.read_all()

    # --- gold ----------------------------------------------------------------

    def gold_stream(self, silver: str, gold: str) -> None:
        """Append the clean rows of an append-only silver table to its gold table."""
        self._start_gold_stream(silver, gold).awaitTermination()

    def _start_gold_stream(self, silver: str, gold: str):
        schema = self.conformed_schema(silver)
        clean = self.warehouse.stream_append(silver, schema).where(~F.col(FLAG))
        return (clean.writeStream.format("parquet")
                .option("checkpointLocation", self.warehouse.checkpoint_path(gold))
                .trigger(availableNow=True).start(self.warehouse.table_path(gold)))

    def _published(self, name: str) -> SnapshotTable:
        silver, publish = PUBLISHED[name]
        schema = publish(self.spark.createDataFrame([], self.target(silver).rows.schema)).schema
        return self.warehouse.snapshot(name, schema)

    def publish(self, name: str) -> DataFrame:
        """Append the clean rows of each load that came since the last time; returns the published table."""
        silver, publish = PUBLISHED[name]
        target, table = self.target(silver), self._published(name)
        for load in sorted({*target.loads()} - {*table.committed_versions()}):
            table.write(publish(target.rows.read(load)), load)
        return self.gold(name)

    def gold(self, name: str, history: bool = True) -> DataFrame:
        """A published table. Without ``history``, versions come without their validity, which saves a join."""
        if name in PUBLISHED:
            silver, publish = PUBLISHED[name]
            target, table = self.target(silver), self._published(name)
            found = target.valid(table.read_versions(target.loads()), history)
            columns = publish(self.spark.createDataFrame([], target.read().schema)).columns
            return found.select(*[c for c in columns if c in found.columns])
        silver = "silver_department" if name == "gold_department" else "silver_providers"
        return self.warehouse.read_append(name, self.conformed_schema(silver))

    # --- reports ---------------------------------------------------------------

    def report(self, name: str, df: DataFrame) -> DataFrame:
        table = self.warehouse.snapshot(name, df.schema)
        table.write(df, table.next_version())
        return table.read()

    # --- tables by name -----------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """Any table of the refresh, by the name ``run`` lists it under."""
        if name in CHANGE_TARGETS:
            return self.silver(name)
        if name in GOLD_STEPS:
            return self.gold(name)
        if name in hospital.SPECS:
            return self.conformed(name)
        return self.warehouse.snapshot(RULES if name == "rules_seed" else name).read()

    def register_views(self) -> None:
        """Name every table for plain SQL, in this session and, as ``global_temp.<name>``, in all of the application.

        ``run`` does so at its end, so the names show the last refresh. The setting ``spark.sql.globalTempDatabase`` has the
        shared database's name. Names that outlast the application need a catalog service outside Spark.
        """
        with ThreadPoolExecutor(max_workers=8) as pool:
            tables = list(pool.map(self.table, ALL_STEPS))
        for name, table in zip(ALL_STEPS, tables):
            known_as = RULES if name == "rules_seed" else name
            table.createOrReplaceTempView(known_as)
            table.createOrReplaceGlobalTempView(known_as)

    def row_count(self, name: str) -> int:
        """The rows of a table, counted without reading them."""
        if name in CHANGE_TARGETS:
            return self.target(name).count()
        if name in PUBLISHED:
            return self.target(PUBLISHED[name][0]).count(self._published(name))
        return self.table(name).count()

    # --- the whole refresh -------------------------------------------------------

    def run(self) -> DataFrame:
        """Run every step in order; returns (table_name, row_count) per step.

        Steps that do not depend on each other run concurrently in the same
        session: the five conforming streams, then the three change streams
        together with the two gold streams, then the published tables.
        """
        counts: dict[str, int] = {}
        counts["rules_seed"] = self.seed_rules().count()
        rules = self.rules_table()
        # Each conforming step selects its rules from the table as it starts;
        # the five streams are planned and started from a small thread pool.
        with ThreadPoolExecutor(max_workers=len(CONFORM_STEPS)) as pool:
            selected = {spec.name: rules_by_tag(rules, spec.tags) for spec in CONFORM_STEPS}
            for query in list(pool.map(lambda spec: self._start_conform(spec, selected[spec.name]), CONFORM_STEPS)):
                query.awaitTermination()
            conform_counts = pool.map(lambda spec: self.conformed(spec.name).count(), CONFORM_STEPS)
            counts.update(zip([spec.name for spec in CONFORM_STEPS], conform_counts))
            running = list(pool.map(self._start_change_stream, CHANGE_STEPS))
            running += pool.map(lambda spec: self._start_counts(spec, selected[spec.name]), CONFORM_STEPS)
            running += [self._start_gold_stream("silver_department", "gold_department"),
                        self._start_gold_stream("silver_providers", "gold_providers")]
            for query in running:
                query.awaitTermination()
            list(pool.map(self.publish, PUBLISHED))
            tables = CHANGE_STEPS + GOLD_STEPS
            counts.update(zip(tables, pool.map(self.row_count, tables)))
        tx = self.gold("gold_transactions", history=self.current_only)
        if self.current_only:
            tx = current_versions(tx)
        prov, dept = self.gold("gold_providers"), self.gold("gold_department")
        counts["charges_by_provider_dept"] = self.report(
            "charges_by_provider_dept", reports.charges_by_provider_dept(tx, prov, dept)).count()
        counts["monthly_charges_by_provider_dept"] = self.report(
            "monthly_charges_by_provider_dept",
            reports.monthly_charges_by_provider_dept(tx, prov, dept, self.year)).count()
        self.register_views()
        rows = [(name, int(counts[name])) for name in ALL_STEPS]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def current_versions(gold_transactions: DataFrame) -> DataFrame:
    """The current version of each published transaction (one row per key).

    After several loads the load-time history keeps one row per load for a
    re-delivered or corrected transaction; reports reading this count each
    transaction once.
    """
    return gold_transactions.where(F.col(changes.IS_CURRENT))


def new_warehouse(spark: SparkSession, purpose: str, root: str | None = None) -> Warehouse:
    """A warehouse in ``root``, or in a fresh folder below the shared folder."""
    return Warehouse(spark, root or fresh_run_folder(spark, purpose))
