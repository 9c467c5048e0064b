"""Jobs over the export request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.jobs.common import SILVER_RECORDS_CTE_SQL
from stratum.jobs.refresh_jobs import GOLD_COUNTS_FROM_SILVER_SQL, gold_build
from stratum.plans.export import export_plan as plan_requests, exported_entries, served_rows
from stratum.presets.students import GOLD_TABLES
from stratum.sources.tables import read_parquet_table


def export_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered tables each export request will export."""
    requests = read_parquet_table(spark, data_dir, "export_requests")
    return plan_requests(requests).select(
        "request_id", "position", "table_name", "write_mode", "target_schema"
    )


def export_requests_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each served table holds after all export requests, in time order.

    The Gold tables are built first; each request exports its plan until
    its first unknown table, overwriting or appending the source rows.
    """
    counts = gold_build(spark, data_dir)
    requests = read_parquet_table(spark, data_dir, "export_requests")
    done = exported_entries(plan_requests(requests), GOLD_TABLES)
    return served_rows(done, counts)


# ------------------------------------------------------ DuckDB text

EXPORT_PLAN_SQL = (
    "SELECT request_id, CAST(position AS INTEGER) AS position, table_name, write_mode, target_schema FROM ("
    "SELECT request_id, write_mode, target_schema, generate_subscripts(pieces, 1) AS position, "
    "unnest(pieces) AS table_name FROM (SELECT *, list_filter(list_transform(string_split(table_list, ','), "
    "lambda p: regexp_replace(p, '^[ \\t]+|[ \\t]+$', '', 'g')), lambda p: p <> '') AS pieces "
    "FROM export_requests WHERE table_list IS NOT NULL))"
)

_GOLD_NAMES = ", ".join(f"'{t}'" for t in GOLD_TABLES)
_PLAN_WITH_TIME = (
    "SELECT requested_at, request_id, CAST(position AS INTEGER) AS position, table_name, write_mode, "
    "target_schema FROM (SELECT requested_at, request_id, write_mode, target_schema, "
    "generate_subscripts(pieces, 1) AS position, unnest(pieces) AS table_name FROM (SELECT *, "
    "list_filter(list_transform(string_split(table_list, ','), lambda p: regexp_replace(p, "
    "'^[ \\t]+|[ \\t]+$', '', 'g')), lambda p: p <> '') AS pieces FROM export_requests "
    "WHERE table_list IS NOT NULL))"
)
SERVED_ROWS_AFTER_REPLAY_SQL = (
    SILVER_RECORDS_CTE_SQL
    + ", counts AS (" + GOLD_COUNTS_FROM_SILVER_SQL + "), plan AS (" + _PLAN_WITH_TIME + "), "
    "ok AS (SELECT * FROM plan WHERE write_mode IN ('overwrite', 'append')), "
    "bad AS (SELECT request_id, min(position) AS bad_at FROM ok WHERE table_name NOT IN (" + _GOLD_NAMES + ") "
    "GROUP BY request_id), "
    "ev AS (SELECT ok.* FROM ok LEFT JOIN bad USING (request_id) WHERE bad_at IS NULL OR position < bad_at), "
    "ordered AS (SELECT *, row_number() OVER (PARTITION BY target_schema, table_name "
    "ORDER BY requested_at, request_id, position) AS k FROM ev), "
    "lastow AS (SELECT target_schema, table_name, max(CASE WHEN write_mode = 'overwrite' THEN k END) AS lo "
    "FROM ordered GROUP BY 1, 2) "
    "SELECT o.target_schema, o.table_name, CAST(count(*) * max(c.row_count) AS BIGINT) AS rows_held "
    "FROM ordered o JOIN lastow l USING (target_schema, table_name) JOIN counts c ON c.table_name = o.table_name "
    "WHERE l.lo IS NULL OR o.k >= l.lo GROUP BY o.target_schema, o.table_name"
)
