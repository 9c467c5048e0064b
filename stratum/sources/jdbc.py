"""JDBC sink and source for the serving database.

Gold tables are exported with Spark's JDBC data source: every partition
inserts its rows over its own connection in batches, so the export is a
distributed job and ``num_partitions`` caps the connections opened against
the database.  Overwrite keeps the target's definition (``truncate``), and
a source whose columns differ from an existing target fails before the
target is touched.

The serving database is an external system; nothing here starts one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class JdbcTarget:
    """Connection settings of a serving database."""

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    properties: dict = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **{k: str(v) for k, v in self.properties.items()}}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


class ExportError(RuntimeError):
    pass


def nan_to_null(df: DataFrame) -> DataFrame:
    """Floating NaN becomes NULL; many databases reject NaN."""
    exprs = {
        f.name: F.when(~F.isnan(F.col(f.name)), F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(exprs) if exprs else df


def read_query(spark: SparkSession, target: JdbcTarget, query: str) -> DataFrame:
    """Run ``query`` inside the database and load its result.

    The text is sent as written (the caller uses the target's dialect), so
    filters and limits in it run in the database.
    """
    return spark.read.format("jdbc").options(**target.options()).option("query", query).load()


def target_columns(spark: SparkSession, target: JdbcTarget, table: str) -> list[str] | None:
    """Column names of an existing target table, or None when it is missing."""
    try:
        df = spark.read.format("jdbc").options(**target.options()).option("dbtable", table).load()
    except Exception as exc:
        if "exist" in str(exc).lower() or "not found" in str(exc).lower():
            return None
        raise
    return df.columns


def write_table(
    spark: SparkSession,
    df: DataFrame,
    target: JdbcTarget,
    table: str,
    mode: str = "overwrite",
    batchsize: int = 10000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` into ``table`` in ``overwrite`` or ``append`` mode.

    Overwrite truncates and keeps the table definition; before that, the
    source columns are compared with an existing target's and a mismatch
    fails without changing the target.  A missing target is created.
    """
    if mode not in ("overwrite", "append"):
        raise ExportError(f"unknown write mode {mode!r}")
    existing = target_columns(spark, target, table)
    if existing is not None and mode == "overwrite":
        if [c.lower() for c in existing] != [c.lower() for c in df.columns]:
            raise ExportError(
                f"columns of {table} differ: target {existing}, source {df.columns}"
            )
    w = (
        nan_to_null(df)
        .write.format("jdbc")
        .options(**target.options())
        .option("dbtable", table)
        .option("batchsize", str(batchsize))
        .option("truncate", "true")
    )
    if num_partitions:
        w = w.option("numPartitions", str(num_partitions))
    w.mode(mode).save()


def row_count(spark: SparkSession, target: JdbcTarget, table: str) -> int:
    """Rows a target table holds, counted inside the database."""
    return read_query(spark, target, f"SELECT COUNT(*) AS n FROM {table}").first()[0]


def parse_table_list(table_list: str | None) -> list[str]:
    """Comma-separated names, each stripped of spaces and tabs; blanks skipped."""
    if table_list is None:
        return []
    return [p.strip(" \t") for p in table_list.split(",") if p.strip(" \t")]


def export_tables(
    spark: SparkSession,
    source: Callable[[str], DataFrame],
    table_list: str | Iterable[str],
    target: JdbcTarget,
    target_schema: str,
    mode: str = "overwrite",
    allowed: Iterable[str] | None = None,
) -> DataFrame:
    """Export tables in list order under the same names; stop at the first failure.

    ``source`` maps a table name to its DataFrame (for instance
    ``lambda t: spark.table(layout.gold(t))``).  Tables exported before a
    failure stay exported.  Returns (position, table_name, rows_before,
    rows_after) for the tables exported.
    """
    names = parse_table_list(table_list) if isinstance(table_list, str) or table_list is None else list(table_list)
    allowed = set(allowed) if allowed is not None else None
    done = []
    for pos, name in enumerate(names, start=1):
        if allowed is not None and name not in allowed:
            raise ExportError(f"unknown table {name!r} at position {pos}; exported so far: {done}")
        qualified = f"{target_schema}.{name}"
        before = 0
        if target_columns(spark, target, qualified) is not None:
            before = row_count(spark, target, qualified)
        write_table(spark, source(name), target, qualified, mode)
        done.append((pos, name, before, row_count(spark, target, qualified)))
    return spark.createDataFrame(
        done, "position int, table_name string, rows_before bigint, rows_after bigint"
    )


def merge_by_key(
    spark: SparkSession,
    df: DataFrame,
    target: JdbcTarget,
    table: str,
    keys: Iterable[str],
    staging_table: str | None = None,
) -> None:
    """Upsert ``df`` into ``table`` by ``keys`` (NULL matching NULL), deleting absent keys.

    The source is written to a staging table by a distributed JDBC write,
    then one set-based statement sequence runs inside the database: update
    matched rows, insert new keys, delete keys absent from the source.
    Rerunning with the same source leaves the same table.
    """
    keys = list(keys)
    staging = staging_table or f"{table}__staging"
    write_table(spark, df, target, staging, "overwrite")
    cols = df.columns
    match = " AND ".join(
        f"((t.{k} = s.{k}) OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys
    )
    others = [c for c in cols if c not in keys]
    statements = [
        f"UPDATE {table} t SET "
        + ", ".join(f"{c} = (SELECT s.{c} FROM {staging} s WHERE {match})" for c in others)
        + f" WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})",
        f"INSERT INTO {table} ({', '.join(cols)}) SELECT {', '.join('s.' + c for c in cols)} "
        f"FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {match})",
        f"DELETE FROM {table} t WHERE NOT EXISTS (SELECT 1 FROM {staging} s WHERE {match})",
    ]
    run_statements(spark, target, statements)


def run_statements(spark: SparkSession, target: JdbcTarget, statements: list[str]) -> None:
    """Run SQL statements in the database, in one transaction, from the driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.options().items():
        if k != "url":
            props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.executeUpdate(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
