"""Change targets that a load only adds to.

A load stores its own rows and, in a narrow second table, what it ended: earlier rows that got a successor or were
replaced, and rows of its own that came too late. What a row of load ``n`` says never changes afterwards, so tables published
from a target are appended to as well, and filters on their columns reach the scan. Validity is joined in when it is read.

To find what it ended, a load looks at the keys it brought, in the few columns that decide. It is visible once both parts are
stored; a repeated or restarted load finds them and changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardline.functions.columns import is_false
from wardline.operators import changes
from wardline.sources.feeds import ddl_to_struct
from wardline.sources.tables import SnapshotTable, Warehouse

LOAD = "_load"
ENDINGS = "key string, sequence string, load bigint, valid_to string, replaced boolean, clean boolean"


@dataclass
class ChangeTarget:
    """The rows of ``schema`` by ``key``: of rows in one version, the one with the greatest ``order`` counts.

    With ``sequence`` (a text column such as the load time), each of its values opens a version (type 2). Without it, a
    key has one row (type 1). Of rows that tie on ``order``, the one stored first stays.
    """

    warehouse: Warehouse
    name: str
    schema: T.StructType
    key: str
    order: str
    sequence: str | None = None

    @property
    def rows(self) -> SnapshotTable:
        return self.warehouse.snapshot(self.name, T.StructType([*self.schema.fields, T.StructField(LOAD, T.LongType())]))

    @property
    def endings(self) -> SnapshotTable:
        return self.warehouse.snapshot(f"{self.name}_endings", ddl_to_struct(ENDINGS))

    def create(self) -> None:
        """Declares the target before its first load."""
        for table in (self.rows, self.endings):
            table.create_empty(table.schema)

    def loads(self) -> list[int]:
        """The loads whose rows and endings are stored."""
        return self.endings.committed_versions()

    def apply(self, changed: DataFrame, load: int) -> None:
        """Stores ``changed`` as load number ``load`` (from 1, in order)."""
        keys = [self.key, *([self.sequence] if self.sequence else [])]
        self.rows.write(changes.latest_per_key(changed, keys, self.order).withColumn(LOAD, F.lit(load).cast("long")), load)
        self.endings.write(self._ended_by(load), load)

    def touched(self, load: int) -> DataFrame:
        """All rows stored up to ``load`` of the keys that it brought."""
        rows = self.rows
        known = rows.read_versions([v for v in rows.committed_versions() if v <= load])
        return known.join(rows.read(load).select(self.key).distinct(), self.key, "left_semi")

    def _is_first(self, load: int) -> bool:
        """Whether ``load`` has one row for each key and no load came before it, so that it ends nothing."""
        if self.rows.committed_versions() != [0, load]:
            return False
        return not self.sequence or self.rows.read(load).agg(
            F.min(self.sequence).eqNullSafe(F.max(self.sequence))).first()[0]

    def _ended_by(self, load: int) -> DataFrame:
        if self._is_first(load):
            return self.warehouse.spark.createDataFrame([], self.endings.schema)
        known = self.touched(load).select(
            F.col(self.key).alias("key"), (F.col(self.sequence) if self.sequence else F.lit("")).alias("sequence"),
            F.col(LOAD).alias("load"), F.col(self.order).alias("_order"), is_false("is_quarantined").alias("clean"))
        version = Window.partitionBy("key", "sequence")
        best_first = version.orderBy(F.col("_order").desc_nulls_last(), "load")
        timeline = Window.partitionBy("key", "replaced").orderBy("sequence")
        known = known.withColumns({"replaced": F.row_number().over(best_first) > 1, "_kept": F.first("load").over(best_first),
                                   "_since": F.min("load").over(version)})
        known = known.withColumns({"_next": F.lead("sequence").over(timeline), "_next_since": F.lead("_since").over(timeline)})
        by_this = F.when(F.col("replaced"), F.col("_kept") == load).otherwise(F.col("_next_since") == load)
        return (known.where((F.col("replaced") | F.col("_next").isNotNull()) & ((F.col("load") == load) | by_this))
                .select("key", "sequence", "load", F.when(~F.col("replaced"), F.col("_next")).alias("valid_to"),
                        "replaced", F.coalesce("clean", F.lit(False)).alias("clean")))

    def valid(self, rows: DataFrame, history: bool = True) -> DataFrame:
        """``rows`` of this target (or published from it) without replaced ones; type 2 rows with their validity.

        Without ``history``, versions come without validity, and no join is needed where no row was replaced.
        """
        ended = self.endings.read_versions(self.loads())
        if not history:
            ended = ended.where("replaced")
            if ended.isEmpty():
                return rows.drop(LOAD)
        ended = ended.groupBy("key", "sequence", "load").agg(F.min("valid_to").alias("_until"), F.max("replaced").alias("_gone"))
        same = (F.col(self.key) == F.col("key")) & (F.col(LOAD) == F.col("load"))
        if self.sequence:
            same = same & (F.col(self.sequence) == F.col("sequence"))
        found = rows.join(ended, same, "left").where(~F.coalesce("_gone", F.lit(False)))
        if history and self.sequence:
            found = found.withColumns({changes.VALID_FROM: F.col(self.sequence), changes.VALID_TO: F.col("_until"),
                                       changes.IS_CURRENT: F.col("_until").isNull()})
        return found.drop(*ended.columns, LOAD)

    def read(self) -> DataFrame:
        """The target as of the last finished load."""
        return self.valid(self.rows.read_versions(self.loads()))

    def count(self, table: SnapshotTable | None = None) -> int:
        """How many rows ``read`` gives, or a ``table`` of clean rows published from it, without reading them."""
        gone = self.endings.read_versions(self.loads()).where("replaced")
        gone = (gone.where("clean") if table else gone).select("key", "sequence", "load").distinct()
        return (table or self.rows).read_versions(self.loads()).count() - gone.count()

    def latest_changes(self, load: int, values: list[str], only: Column | str = "true") -> DataFrame:
        """How ``load`` changed the clean latest rows: (load, key, change, *values).

        The latest row of a key is the one with the greatest ``order`` over all loads. It counts while its flag is FALSE.
        ``change`` is ``added``, ``removed`` (with the old values) or ``changed``, if one of ``values`` differs. Rows take
        part where ``only`` holds.
        """
        when = F.struct(self.order, -F.col(LOAD))
        row = F.struct(is_false("is_quarantined").alias("clean"), F.struct(*values).alias("values"))
        states = self.touched(load).where(only).groupBy(self.key).agg(
            F.max_by(row, F.when(F.col(LOAD) < load, when)).alias("old"), F.max_by(row, when).alias("new"))
        was, now = (F.coalesce(f"{state}.clean", F.lit(False)) for state in ("old", "new"))
        change = (F.when(now & ~was, "added").when(was & ~now, "removed")
                  .when(was & now & ~F.col("old.values").eqNullSafe(F.col("new.values")), "changed"))
        return (states.withColumn("change", change).where("change IS NOT NULL")
                .withColumn("_values", F.when(F.col("change") == "removed", F.col("old.values")).otherwise(F.col("new.values")))
                .select(F.lit(load).alias("load"), self.key, "change", "_values.*"))
