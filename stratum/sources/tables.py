"""Catalog tables and the three layer schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratum.session import checkpoint_root, run_token, shared_root


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by qualified name."""
    return spark.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


# Folders of table versions written by this process, by table.
_versions: dict[str, list[str]] = {}


def table_folder(spark: SparkSession, name: str) -> str:
    """Where the files of a table lie, in shared storage, whatever session asks."""
    schema_and_table = name.replace("`", "").split(".")[-2:]
    return f"{shared_root(spark)}/_tables/{'.'.join(schema_and_table)}"


def write_table(
    df: DataFrame, name: str, table_format: str = "parquet", unlisted: Sequence[str] = ()
) -> None:
    """Create or fully replace a table, its schema included.

    The rows go to a new folder, and only then does the name point to it.  So a
    table can be rebuilt from itself, readers of the old version keep their rows,
    a stop while rows are written leaves the old version in place, and sessions that
    know nothing of each other never meet in one folder.  A stop in the moment when
    the name changes over can leave no table; a rerun mends it.
    ``remove_old_versions`` frees the space.

    ``unlisted`` columns are stored with the rows without being columns of the table;
    ``read_unlisted`` reads them.  They need a format that finds columns by name in
    each file, as Parquet does.
    """
    spark = df.sparkSession
    folder = f"{table_folder(spark, name)}/{run_token()}"
    df.write.format(table_format).save(folder)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    _point_to(folder, name, df.drop(*unlisted).schema, spark, table_format)
    _versions.setdefault(name, []).append(folder)


def _point_to(folder: str, name: str, schema: StructType, spark: SparkSession, table_format: str = "parquet") -> None:
    # Parts that add_part puts into folders of their own belong to the table too.
    nested = {"recursiveFileLookup": "true"} if table_format == "parquet" else {}
    spark.catalog.createTable(name, path=folder, source=table_format, schema=schema, **nested)


def _location(spark: SparkSession, name: str) -> str:
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    return about.where("col_name = 'Location'").first()["data_type"]


def read_unlisted(spark: SparkSession, name: str, unlisted: StructType) -> DataFrame:
    """A Parquet table with columns that only its files hold; NULL in files without them."""
    listed = [f for f in spark.table(name).schema if f.name not in unlisted.names]
    reader = spark.read.schema(StructType([*unlisted, *listed])).option("recursiveFileLookup", "true")
    return reader.parquet(_location(spark, name))


def open_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Make a Parquet table if there is none, in a folder that any session finds again."""
    if not table_exists(spark, name):
        _point_to(f"{table_folder(spark, name)}/rows", name, schema, spark)


def add_part(df: DataFrame, name: str, part: str) -> None:
    """Add rows to a Parquet table as a named part; adding a part again replaces it.

    Columns that the table does not have stay unlisted.  Sessions that have read the
    table see the new rows after ``REFRESH TABLE``.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{_location(spark, name)}/{part}")
    spark.catalog.refreshTable(name)


def remove_old_versions(spark: SparkSession, name: str, keep: int = 1) -> None:
    """Delete all but the last ``keep`` versions of a table that this process wrote."""
    written = _versions.get(name, [])
    for folder in written[: len(written) - keep]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        written.remove(folder)


def stored_rows(spark: SparkSession, name: str) -> DataFrame | None:
    """What earlier appends to a table have stored, in this session or any other."""
    try:
        return spark.read.parquet(f"{table_folder(spark, name)}/rows")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_rows(df: DataFrame, name: str, partition_by: str) -> None:
    """Add rows to a table that keeps what earlier sessions stored."""
    spark = df.sparkSession
    folder = f"{table_folder(spark, name)}/rows"
    df.write.mode("append").partitionBy(partition_by).parquet(folder)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="parquet")
    spark.catalog.recoverPartitions(name)


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    For rows that several later steps need: nothing is computed twice, and a lost
    executor costs no more than its own tasks.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/steps/{run_token()}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_layers(spark: SparkSession, layout) -> None:
    """Create the layer schemas if they are missing (idempotent)."""
    for schema in layout.schemas:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layout.catalog}.{schema}")


def drop_layers(
    spark: SparkSession, layout, tables: Iterable[str], cascade: bool = False
) -> None:
    """Drop the pipeline's tables (Gold, Silver, Bronze), then the schemas.

    Without ``cascade`` a schema that still holds tables the pipeline does
    not own is left in place.  Idempotent.
    """
    for name in (*map(layout.gold, tables), layout.silver, layout.bronze):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        remove_old_versions(spark, name, keep=0)
    for schema in reversed(layout.schemas):
        name = f"{layout.catalog}.{schema}"
        if cascade:
            spark.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE")
        elif spark.catalog.databaseExists(name):
            if not spark.catalog.listTables(name):
                spark.sql(f"DROP SCHEMA IF EXISTS {name}")


def read_parquet_table(
    spark: SparkSession, data_dir: str, name: str, partitions: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, dealt out over ``partitions`` if given.

    A file written as one row group is read by one task; dealing it out pays if
    the work on each row is heavy and the file is small.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.repartition(partitions) if partitions else df
