"""Helpers for Arrow batches inside Spark tasks, and for tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardline.session import fresh_run_folder


#: Rows of text, and their bytes, that a task exchanges with Python at once. Spark's defaults suit short rows.
TEXT_ROWS, TEXT_BYTES = 500, 4 << 20


def text_rows(df: DataFrame) -> DataFrame:
    """Returns ``df`` after lowering the session's Arrow batches to these limits, so that long texts fit in memory."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= TEXT_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BYTES))
    return df


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a table below the cluster's shared folder and reads it back, which also cuts its lineage."""
    spark = df.sparkSession
    path = fresh_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, and where each group starts (with the end), from batches sorted by an integer key.

    A group that continues in the next batch waits for it.
    """
    waiting: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        table = pa.Table.from_batches([batch])
        cut = int(np.searchsorted(keys, keys[-1]))
        if waiting and (cut or keys[0] != last):
            yield _grouped(pa.concat_tables([*waiting, table.slice(0, cut)]), key)
            waiting = []
        elif cut:
            yield _grouped(table.slice(0, cut), key)
        waiting.append(table.slice(cut))
        last = keys[-1]
    if waiting:
        yield _grouped(pa.concat_tables(waiting), key)


def _grouped(table: pa.Table, key: str) -> tuple[pa.Table, np.ndarray]:
    keys = table.column(key).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
