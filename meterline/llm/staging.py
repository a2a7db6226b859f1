"""Intermediate tables in the cluster's shared folder, and Arrow helpers for Python stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterline.sources.tables import run_folder


def staged(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new table in the shared folder and read back.

    This cuts the lineage: a lost executor costs only the tasks that read the table, and a costly
    stage that several later steps need runs once.
    """
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Map each Arrow batch of ``df`` to the columns ``schema`` names (a dict of arrays or lists)."""
    target = df.limit(0).mapInArrow(lambda batches: iter(()), schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow = to_arrow_schema(target)
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], least: int) -> Iterator[pa.Table]:
    """Join a sorted stream of batches into tables of about ``least`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        if rows >= least:
            table = pa.Table.from_batches(held)
            last = [table.column(k)[rows - 1].as_py() for k in keys]
            cut = 0
            while cut < batch.num_rows and [batch.column(k)[cut].as_py() for k in keys] == last:
                cut += 1
            held.append(batch.slice(0, cut))
            rows += cut
            if cut == batch.num_rows:
                continue
            yield pa.Table.from_batches(held)
            held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if rows:
        yield pa.Table.from_batches(held)
