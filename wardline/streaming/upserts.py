"""Kept change targets that loads are applied to, one load at a time.

Applying load ``n`` appends its change rows as version ``n`` (see
``wardline.sources.tables``), so it writes no more than the load brought and a
retried load is a no-op. The upserted table is derived from all loads when it
is read: a consistent snapshot of the loads finished by then. Use the targets
from ``foreachBatch`` (the micro-batch id is the load id) or any batch loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardline.jobs import TRANSACTION_CARRIED, TRANSACTION_TRACKED
from wardline.operators import changes
from wardline.sources.tables import Warehouse


@dataclass
class LatestTarget:
    """Type 1 target: the latest row per key by ``order``."""

    warehouse: Warehouse
    name: str
    keys: list[str]
    order: list[str]

    def apply(self, load: DataFrame, load_id: int) -> bool:
        """Apply ``load`` as load ``load_id`` (>= 1); False if it was already applied."""
        return self.warehouse.snapshot(self.name).write(changes.latest_per_key(load, self.keys, self.order), load_id)

    def read(self) -> DataFrame:
        return changes.latest_per_key(self.warehouse.snapshot(self.name).read_all(), self.keys, self.order)


@dataclass
class HistoryTarget:
    """Type 2 target by a sequence column, versions opened by tracked columns.

    It keeps the change rows, not the versions, because a late row can split a
    version whose inner rows the history no longer holds.
    """

    warehouse: Warehouse
    name: str
    keys: list[str]
    sequence: str
    tracked: list[str]
    carried: list[str]

    def apply(self, load: DataFrame, load_id: int) -> bool:
        """Apply ``load`` as load ``load_id`` (>= 1); False if it was already applied."""
        columns = list(dict.fromkeys(self.keys + [self.sequence] + self.carried + self.tracked))
        return self.warehouse.snapshot(self.name).write(load.select(*columns).dropDuplicates(), load_id)

    def read(self) -> DataFrame:
        return changes.tracked_history(self.warehouse.snapshot(self.name).read_all(), self.keys, self.sequence,
                                       self.tracked, self.carried)


def transaction_history_target(warehouse: Warehouse, name: str = "transaction_history") -> HistoryTarget:
    """History of each transaction by source modification time, tracking money and payment."""
    return HistoryTarget(warehouse, name, ["transaction_id"], "src_modified_date",
                         list(TRANSACTION_TRACKED), list(TRANSACTION_CARRIED))


def apply_loads(target, loads: list[DataFrame], first_load_id: int = 1) -> DataFrame:
    """Merge ``loads`` in list order as consecutive load ids; returns the final table."""
    for i, load in enumerate(loads):
        target.apply(load, first_load_id + i)
    return target.read()
