"""Parquet table sinks: replace keeps a readable schema, append creates and never merges."""

from __future__ import annotations

import os

from meterline.sources.tables import append_table, replace_table, table_exists


def test_replace_and_append(spark, tmp_path):
    path = os.path.join(str(tmp_path), "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string")
    assert not table_exists(spark, path)
    append_table(df, path)                        # a missing table is created
    append_table(df, path)                        # appending twice doubles the rows
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 1, 2, 2]
    replace_table(df.limit(0), path)              # an empty replace still leaves the schema
    back = spark.read.parquet(path)
    assert back.count() == 0 and back.columns == ["id", "v"]
