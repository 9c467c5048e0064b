"""File and catalog sources: CSV files, layer schemas."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from stratum.presets.students import Layout
from stratum.sources.tables import create_layers, drop_layers, write_table

SMALL = T.StructType(
    [T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("c", T.IntegerType())]
)


def test_layers_create_and_drop_are_idempotent(spark):
    layout = Layout(bronze_schema="t_bronze", silver_schema="t_silver", gold_schema="t_golden")
    for _ in range(2):
        create_layers(spark, layout)
    df = spark.createDataFrame([("a", 1.5)], "k string, v double")
    write_table(df, layout.gold("one"), layout.table_format)
    write_table(df, layout.bronze, layout.table_format)
    assert spark.catalog.tableExists(layout.gold("one"))
    for _ in range(2):
        drop_layers(spark, layout, ["one"], cascade=False)
    assert not spark.catalog.databaseExists(f"{layout.catalog}.t_golden")
    assert not spark.catalog.databaseExists(f"{layout.catalog}.t_bronze")


def test_drop_without_cascade_keeps_foreign_tables(spark):
    layout = Layout(bronze_schema="u_bronze", silver_schema="u_silver", gold_schema="u_golden")
    create_layers(spark, layout)
    df = spark.createDataFrame([("a", 1.5)], "k string, v double")
    write_table(df, layout.gold("not_ours"), layout.table_format)
    drop_layers(spark, layout, [], cascade=False)
    assert spark.catalog.tableExists(layout.gold("not_ours"))
    drop_layers(spark, layout, [], cascade=True)
    assert not spark.catalog.databaseExists(f"{layout.catalog}.u_golden")
