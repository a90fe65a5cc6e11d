"""Charges matched to their encounters while both arrive, whichever comes first.

One stream reads both conformed tables. Each micro-batch looks for the encounters of its new charges and of those that still
wait. A charge comes out once: when an encounter fits, or unmatched when both feeds are well past the time in which one
could. Re-delivered rows can be old, so a watermark that drops late rows would lose some; instead, waiting charges and
known encounters are kept as tables in the warehouse, one version for each micro-batch, and survive a restart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import surrogate_key
from wardline.sources.feeds import ddl_to_struct
from wardline.sources.tables import Warehouse

CHARGE = ["transaction_id", "encounter_id", "src_insert_date", "amount"]
WAITING = "transaction_id string, encounter_id string, src_insert_date timestamp, amount decimal(18,2), linked boolean"
ENCOUNTERS = "encounter_id string, src_inserted_date timestamp, encounter_date date, encounter_type string"
MATCHES = ("transaction_id string, encounter_id string, src_insert_date timestamp, amount decimal(18,2), matched boolean, "
           "encounter_date date, encounter_type string")


def _days(count: int) -> Column:
    return F.expr(f"interval {24 * count} hours")


@dataclass
class ChargeMatcher:
    """An encounter fits from ``before`` days before to ``after`` days after the charge, by their time of entry.

    Unmatched charges come out ``patience`` days after that, by the feed that is further behind.
    """

    warehouse: Warehouse
    before: int = 60
    after: int = 30
    patience: int = 90

    def _table(self, name: str, ddl: str):
        return self.warehouse.snapshot(f"charge_matches_{name}", ddl_to_struct(ddl))

    def run(self, transactions: DataFrame, encounters: DataFrame) -> DataFrame:
        """Processes what is new in two streams of clean conformed rows; returns all charges that came out so far."""
        charges = transactions.select(
            "transaction_id", surrogate_key("src_encounter_id").alias("encounter_id"), "src_insert_date", "amount",
            F.col("src_encounter_id").isNotNull().alias("linked"))
        visits = encounters.where("src_encounter_id IS NOT NULL").select(
            "encounter_id", "src_inserted_date", "encounter_date", "encounter_type")
        (charges.unionByName(visits, allowMissingColumns=True).writeStream.foreachBatch(self._match)
         .option("checkpointLocation", self.warehouse.checkpoint_path("charge_matches"))
         .trigger(availableNow=True).start().awaitTermination())
        return self._table("done", MATCHES).read_all()

    def _match(self, batch: DataFrame, load: int) -> None:
        waiting, known, done = (self._table(*t) for t in (("waiting", WAITING), ("encounters", ENCOUNTERS), ("done", MATCHES)))
        known.write(batch.where("linked IS NULL").select(*known.schema.fieldNames()).distinct(), load)
        charges = batch.where("linked IS NOT NULL").select(*waiting.schema.fieldNames())
        if load:
            charges = charges.unionByName(waiting.read(load - 1))
        upto = lambda table: table.read_versions([v for v in table.committed_versions() if v <= load])
        newest = [df.agg(F.max(c).alias("t")) for df, c in (
            (upto(known), "src_inserted_date"), (upto(done).unionByName(charges, allowMissingColumns=True), "src_insert_date"))]
        behind = newest[0].unionByName(newest[1]).agg(F.when(F.count("t") == 2, F.min("t")).alias("_behind"))
        # An encounter has few distinct rows, so they travel as one, and each charge meets one row at most.
        visits = upto(known).groupBy(F.col("encounter_id").alias("_id")).agg(
            F.collect_set(F.struct("src_inserted_date", "encounter_date", "encounter_type")).alias("_visits"))
        fits = lambda visit: ((visit["src_inserted_date"] >= F.col("src_insert_date") - _days(self.before))
                              & (visit["src_inserted_date"] <= F.col("src_insert_date") + _days(self.after)))
        shown = lambda visit: F.struct(visit["encounter_date"].alias("encounter_date"), visit["encounter_type"].alias("encounter_type"))
        found = (charges.join(visits, F.col("linked") & (F.col("encounter_id") == F.col("_id")), "left")
                 .withColumn("_visit", F.array_min(F.transform(F.filter("_visits", fits), shown)))
                 .crossJoin(F.broadcast(behind)))  # one row
        late = F.col("src_insert_date") + _days(self.after + self.patience) < F.col("_behind")
        over = F.col("_visit").isNotNull() | F.coalesce(late, F.lit(False))
        # ``done`` counts towards how far the feeds are, and this version of it holds none but this batch's charges.
        waiting.write(found.where(~over).select(*waiting.schema.fieldNames()), load)
        done.write(found.where(over).select(*CHARGE, F.col("_visit").isNotNull().alias("matched"), "_visit.*"), load)

    def finished(self) -> DataFrame:
        """All charges once the feeds have ended: those still waiting are unmatched."""
        rest = self._table("waiting", WAITING).read().select(*CHARGE, F.lit(False).alias("matched"))
        return self._table("done", MATCHES).read_all().unionByName(rest, allowMissingColumns=True)
