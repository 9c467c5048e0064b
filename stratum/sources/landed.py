"""Landed CSV extracts, held as one row per text line.

A landed line table has ``file_path``, ``line_no``, ``line`` and
``landed_at``.  Line 1 of a file is its header; empty lines carry nothing;
every other line is a data line bound by position to a fixed schema.

Binding is done with Spark expressions only (a JVM regex tokenizer, strict
integer checks and ``try_cast``), so it runs inside whole-stage code
generation on every executor, with no Python in the hot path.  Every
operator here is narrow or aggregates per file with map-side combining, so a
file holding a large share of all lines costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.functions.columns import (
    csv_fields,
    is_bad_int,
    normalize_text,
    strict_int,
    unquote_field,
)

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

HEADER_LINE = 1


def is_header() -> Column:
    return F.col("line_no") == HEADER_LINE


def is_empty() -> Column:
    return F.col("line") == ""


def is_data_line() -> Column:
    """Not line 1 of its file and not the empty string."""
    return (F.col("line_no") != HEADER_LINE) & (F.col("line") != "")


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(is_data_line())


def computed_once(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Project ``columns`` through a one-row generator.

    Catalyst pushes filters below plain projections by substituting the
    projected expressions, so a filter on a bound field would re-run the
    line split once per condition.  Filters cannot move below a generator's
    output, so the split is computed once per line.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.array(F.struct(*cols))))


def field_texts(fields: Column, width: int) -> list[Column]:
    """The first ``width`` fields, unquoted, as ``_t0 .. _t{width-1}``.

    Missing trailing fields are NULL, extra fields are ignored, enclosing
    quotes are dropped and empty fields are NULL.
    """
    return [unquote_field(F.get(fields, i)).alias(f"_t{i}") for i in range(width)]


def typed_fields(schema: T.StructType, normalize: Sequence[str] = ()) -> list[Column]:
    """Bind the ``_t{i}`` texts by position to ``schema``.

    An integer field that is not an optionally signed digit string within
    int range becomes NULL; the row stays.  Strings keep their exact text,
    unless listed in ``normalize`` (then title-cased and trimmed here, in
    the same projection).
    """
    norm = set(normalize)
    out = []
    for i, f in enumerate(schema.fields):
        text = F.col(f"_t{i}")
        if isinstance(f.dataType, T.IntegerType):
            out.append(strict_int(text).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append((normalize_text(text) if f.name in norm else text).alias(f.name))
        else:
            out.append(text.try_cast(f.dataType).alias(f.name))
    return out


def bind(
    df: DataFrame,
    schema: T.StructType,
    keep: Sequence[str],
    line: str = "line",
    normalize: Sequence[str] = (),
) -> DataFrame:
    """Bind every row's ``line`` to ``schema``, carrying ``keep`` columns.

    Three stacked steps (split, unquote, type).  The split and the unquoted
    texts are each projected through a one-row generator, so filters pushed
    down from later steps read ``_t{i}`` columns instead of re-deriving them
    from the line: the line is split once, each field unquoted once, and the
    generated code of the fused stage stays small.  String columns in ``normalize`` are normalized in
    the typing projection, so no further layer of aliases is stacked on top.
    """
    width = len(schema.fields)
    split = computed_once(df, [*keep, csv_fields(line).alias("_fields")])
    texts = computed_once(split, [*keep, *field_texts(F.col("_fields"), width)])
    return texts.select(*keep, *typed_fields(schema, normalize))


def bind_lines(
    lines: DataFrame,
    schema: T.StructType,
    keep: Sequence[str] = ("file_path", "line_no"),
    normalize: Sequence[str] = (),
) -> DataFrame:
    """Parse data lines into typed rows with the fixed schema (no inference).

    The header text is never checked.  ``keep`` carries source columns
    through, e.g. to know where each row came from.
    """
    return bind(data_lines(lines), schema, keep, normalize=normalize)


def _int_fields(schema: T.StructType) -> list[tuple[int, str]]:
    return [(i, f.name) for i, f in enumerate(schema.fields) if isinstance(f.dataType, T.IntegerType)]


def _bad_int_columns(schema: T.StructType) -> Column:
    """Names of the integer columns whose ``_t{i}`` text is not a strict int."""
    flagged = [F.when(is_bad_int(F.col(f"_t{i}")), F.lit(name)) for i, name in _int_fields(schema)]
    if not flagged:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def _any_bad_int(schema: T.StructType) -> Column:
    """True when some integer field does not bind cleanly (plain boolean logic)."""
    out = F.lit(False)
    for i, _ in _int_fields(schema):
        out = out | is_bad_int(F.col(f"_t{i}"))
    return out


def with_parse_check(lines: DataFrame, schema: T.StructType, keep: Sequence[str] | None = None) -> DataFrame:
    """Every line with ``data_line``, ``field_count``, ``malformed`` and the field texts.

    ``malformed`` is true for a data line whose field count differs from the
    schema's width or whose integer fields do not bind cleanly.  It is plain
    boolean logic, evaluated in generated code for every line; the names of
    the failing columns are built only for the lines that need them.
    """
    keep = list(keep or lines.columns)
    width = len(schema.fields)
    # A NULL line is neither a data line nor an empty line, so it adds to no
    # count here; dropping it first also lets Spark run the split in a much
    # tighter loop (about twice as fast on the landed-line tables).
    split = computed_once(
        lines.where(F.col("line").isNotNull()),
        [*keep, is_data_line().alias("data_line"), csv_fields("line").alias("_fields")],
    )
    texts = computed_once(
        split,
        [*keep, "data_line", F.size("_fields").cast("int").alias("field_count"),
         *field_texts(F.col("_fields"), width)],
    )
    return texts.withColumn(
        "malformed",
        F.col("data_line") & ((F.col("field_count") != width) | _any_bad_int(schema)),
    )


def parse_errors(
    lines: DataFrame, schema: T.StructType, keep: Sequence[str] = ("file_path", "line_no")
) -> DataFrame:
    """Data lines that do not bind cleanly to the schema.

    Listed when the field count differs from the schema's width, or when a
    non-empty field bound to an integer column is not a strict integer.
    ``bad_int_columns`` names the failing integer columns in schema order.
    """
    checked = with_parse_check(data_lines(lines), schema, keep)
    return checked.where("malformed").select(
        *keep, "field_count", _bad_int_columns(schema).alias("bad_int_columns")
    )


def file_report(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per file: landing time, data, empty and malformed line counts.

    The line counts come from one plain aggregation; only data lines are
    bound to count the malformed ones.  Both sides have one row per file,
    so the join on file_path carries no skew whatever a file's size.
    """
    counts = lines.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_if(is_data_line()).alias("data_lines"),
        F.count_if(~is_header() & is_empty()).alias("empty_lines"),
    )
    errors = (
        with_parse_check(data_lines(lines), schema, keep=["file_path"])
        .groupBy("file_path")
        .agg(F.count_if("malformed").alias("error_lines"))
    )
    return counts.join(errors, "file_path", "left").select(
        "file_path",
        "landed_at",
        "data_lines",
        "empty_lines",
        F.coalesce(F.col("error_lines"), F.lit(0)).cast("bigint").alias("error_lines"),
    )


def expected_header(schema: T.StructType) -> str:
    return ",".join(f.name for f in schema.fields)


def header_check(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Each file's line 1 against the expected column names, exactly.

    Case, spaces and a byte-order mark all count; a file without line 1 has
    a NULL header and does not match.
    """
    header = F.max(F.when(is_header(), F.col("line"))).alias("header")
    return (
        lines.groupBy("file_path")
        .agg(header)
        .withColumn(
            "matches", F.coalesce(F.col("header") == F.lit(expected_header(schema)), F.lit(False))
        )
    )


# -------------------------------------------------------- file names

EXTRACT_DATE_PATTERN = r"extract_(?:[A-Za-z]+_)?(\d{4}-\d{2}-\d{2})"
DISTRICT_PATTERN = r"^landing/students/([^/]+)/"


def extract_date(path: str | Column = "file_path") -> Column:
    """The YYYY-MM-DD date in an extract's file name, as a DATE."""
    p = F.col(path) if isinstance(path, str) else path
    text = F.regexp_extract(p, EXTRACT_DATE_PATTERN, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def district(path: str | Column = "file_path") -> Column:
    """The path segment after ``landing/students/``, exactly as written."""
    p = F.col(path) if isinstance(path, str) else path
    seg = F.regexp_extract(p, DISTRICT_PATTERN, 1)
    return F.when(seg != "", seg)


_DAY_MICROS = 86_400_000_000


def days_between(day: Column, ts: Column) -> Column:
    """Whole days from ``day`` 00:00 UTC to ``ts``, rounded down."""
    micros = F.unix_micros(ts) - F.unix_date(day).cast("bigint") * F.lit(_DAY_MICROS)
    return F.floor(micros / F.lit(float(_DAY_MICROS))).cast("int")


def late_files(lines: DataFrame, max_days: int = 2) -> DataFrame:
    """Extract files that landed more than ``max_days`` days after their date."""
    per_file = lines.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_if(is_data_line()).alias("data_lines"),
    )
    per_file = per_file.withColumn("extract_date", extract_date("file_path")).withColumn(
        "days_late", days_between(F.col("extract_date"), F.col("landed_at"))
    )
    return per_file.where(F.col("days_late") > max_days).select(
        "file_path", "extract_date", "landed_at", "days_late", "data_lines"
    )
