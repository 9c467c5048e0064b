"""Export requests: parse their table lists and account for what they serve.

Export requests are a control log (one row per requested run).  Parsing
and the served-state accounting are plain DataFrame operations over that
log; the per-request windows are tiny (one request's table list).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Surrounding spaces and tabs around a list entry.
_PAD = r"^[ \t]+|[ \t]+$"


def export_plan(requests: DataFrame) -> DataFrame:
    """One row per kept table of each request, in list order.

    ``table_list`` is split at commas, each piece stripped of surrounding
    spaces and tabs and empty pieces skipped; a NULL list yields nothing.
    Case and repeats are kept and ';' is not a separator.
    """
    pieces = F.filter(
        F.transform(F.split(F.col("table_list"), ","), lambda p: F.regexp_replace(p, _PAD, "")),
        lambda p: p != "",
    )
    return requests.select(
        "request_id",
        F.posexplode(pieces).alias("_pos", "table_name"),
        "write_mode",
        "target_schema",
        "requested_at",
    ).select(
        "request_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "table_name",
        "write_mode",
        "target_schema",
        "requested_at",
    )


def exported_entries(plan: DataFrame, known_tables: Iterable[str]) -> DataFrame:
    """Plan entries that actually export: those before a request's first unknown table.

    A name outside ``known_tables`` (case-sensitive) fails and ends its
    request; the tables before it stay exported.  A request with a write
    mode other than overwrite or append exports nothing.
    """
    known = list(known_tables)
    plan = plan.where(F.col("write_mode").isin("overwrite", "append"))
    bad_at = F.min(F.when(~F.col("table_name").isin(known), F.col("position"))).over(
        Window.partitionBy("request_id")
    )
    return (
        plan.withColumn("_bad_at", bad_at)
        .where(F.col("_bad_at").isNull() | (F.col("position") < F.col("_bad_at")))
        .drop("_bad_at")
    )


def served_rows(exported: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Rows each served table holds after all requests ran in time order.

    Requests run by ``requested_at``, ties by ``request_id``, entries by
    position.  An overwrite leaves the source rows; an append adds them.
    So a table holds its source rows times the number of exports since its
    last overwrite (inclusive), or since its first export when never
    overwritten.  ``source_rows`` has (table_name, row_count).
    """
    order = F.struct("requested_at", "request_id", "position")
    w = Window.partitionBy("target_schema", "table_name")
    ev = exported.withColumn("_order", order).withColumn(
        "_last_overwrite", F.max(F.when(F.col("write_mode") == "overwrite", F.col("_order"))).over(w)
    )
    counted = ev.where(
        F.col("_last_overwrite").isNull() | (F.col("_order") >= F.col("_last_overwrite"))
    ).groupBy("target_schema", "table_name").agg(F.count("*").alias("_exports"))
    return counted.join(source_rows, "table_name").select(
        "target_schema",
        "table_name",
        (F.col("_exports") * F.col("row_count")).cast("bigint").alias("rows_held"),
    )
