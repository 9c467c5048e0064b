"""The parts of the JDBC sink that need no database: list parsing, NaN handling, checks."""

from __future__ import annotations

import math

import pytest

from stratum.sources.jdbc import ExportError, JdbcTarget, nan_to_null, parse_table_list, write_table


def test_table_list_is_stripped_and_blanks_skipped():
    assert parse_table_list(" a, ,b,") == ["a", "b"]
    assert parse_table_list("\tagg_exam_by_gender,,agg_exam_by_gender ") == [
        "agg_exam_by_gender",
        "agg_exam_by_gender",
    ]
    assert parse_table_list("a;b") == ["a;b"]
    assert parse_table_list(None) == []
    assert parse_table_list("") == []


def test_nan_becomes_null_only_for_floating_columns(spark):
    df = spark.createDataFrame([("a", float("nan"), 2), ("b", 1.5, 3)], "k string, v double, n bigint")
    got = {r["k"]: r for r in nan_to_null(df).collect()}
    assert got["a"]["v"] is None and got["b"]["v"] == 1.5 and got["a"]["n"] == 2
    assert math.isnan(df.first()["v"])


def test_connection_options_carry_credentials():
    # Made-up URL and credentials for the test; nothing connects.
    t = JdbcTarget("jdbc:example://host/db", user="u", password="p", properties={"batchsize": 100})
    assert t.options() == {"url": "jdbc:example://host/db", "batchsize": "100", "user": "u", "password": "p"}


def test_unknown_write_mode_is_rejected_before_any_connection(spark):
    df = spark.createDataFrame([("a",)], "k string")
    # Made-up URL; the mode check fails before any connection is attempted.
    with pytest.raises(ExportError):
        write_table(spark, df, JdbcTarget("jdbc:example://nowhere"), "t", mode="upsert")
