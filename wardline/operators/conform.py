"""Conforming: give each source's columns the common names, then union by name.

These functions are stateless column work (no shuffle), so the same code runs
on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source columns to common names in one projection.

    Every name in ``mapping`` must exist (matched case-insensitively): a
    missing column raises instead of silently renaming nothing. Renames apply
    all at once, so ``a->b, b->c`` does not chain.
    """
    found = {f.name.lower(): f.name for f in df.schema.fields}
    missing = [old for old in mapping if old.lower() not in found]
    if missing:
        raise ValueError(f"columns to rename are missing: {missing}")
    lowered = {old.lower(): new for old, new in mapping.items()}
    return df.select(*[
        F.col(f"`{f.name}`").alias(lowered.get(f.name.lower(), f.name)) for f in df.schema.fields
    ])


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union (duplicates kept) matching columns by name, never by position.

    A column present in some inputs only is filled with NULL in the others, so
    extra source columns pass through.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


@dataclass(frozen=True)
class FeedSpec:
    """How one entity's source feeds become one conformed table.

    ``renames`` maps each source table to its rename map; ``columns`` is the
    conformed column order; ``keys`` maps each surrogate key column to the
    source ID it qualifies with ``data_source``; ``tags`` select the rules;
    ``load_time`` adds the load's start time as ``file_processed_date``.
    """

    name: str
    renames: dict[str, dict[str, str]]
    columns: tuple[str, ...]
    keys: dict[str, str]
    tags: tuple[str, ...]
    load_time: bool = False

    @property
    def sources(self) -> tuple[str, ...]:
        return tuple(self.renames)


def conform_sources(frames: dict[str, DataFrame], spec: FeedSpec,
                    added: dict[str, Column] | None = None) -> DataFrame:
    """Rename each source with its own map, then union them by name.

    Declared conformed columns come first in ``spec.columns`` order; columns a
    source carries beyond its rename map follow, then the ``added`` columns
    (expressions over conformed names, evaluated per source before the union,
    which keeps the whole step one projection per source).
    """
    added = added or {}
    parts = []
    for src in spec.sources:
        df = frames[src]
        found = {f.name.lower(): f.name for f in df.schema.fields}
        mapping = {old.lower(): new for old, new in spec.renames[src].items()}
        missing = [old for old in spec.renames[src] if old.lower() not in found]
        if missing:
            raise ValueError(f"{src}: columns to rename are missing: {missing}")
        by_new = {new: found[old] for old, new in mapping.items()}
        extra = [f.name for f in df.schema.fields if f.name.lower() not in mapping]
        renamed = df.select(*[F.col(f"`{by_new[c]}`").alias(c) for c in spec.columns],
                            *[F.col(f"`{c}`") for c in extra])
        parts.append(renamed.select("*", *[e.alias(n) for n, e in added.items()]) if added else renamed)
    return union_by_name(parts)
