"""Report operators: grouped means, correlations, cubes, quantiles, profiles.

All of them aggregate with Spark's partial + final hash aggregation, so only
one small partial row per group and partition crosses the shuffle.  Where a
report needs a second pass (subtotals, quantiles), the second pass runs over
the already-aggregated rows, never over the input again.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ------------------------------------------------------------ means


def mean_by(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    mean_name: str = "avg_exam",
    count_name: str = "n",
) -> DataFrame:
    """Unrounded mean of ``measure`` and row count per group (no keys: total)."""
    aggs = [F.avg(measure).alias(mean_name), F.count("*").alias(count_name)]
    if keys:
        return df.groupBy(*keys).agg(*aggs)
    return df.agg(*aggs)


def shape(df: DataFrame) -> DataFrame:
    """Row and column counts of a table."""
    return df.agg(F.count("*").alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Up to ``n`` rows; the first ``n`` in ``order_by`` order when given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


# ------------------------------------------------------ correlations

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType)


def _pearson_from_moments(tag: str) -> Column:
    """r = (n Sxy - Sx Sy) / sqrt((n Sxx - Sx^2)(n Syy - Sy^2)); NaN if undefined.

    Reads the moment columns ``{tag}__n``, ``__sx``, ``__sy``, ``__sxx``,
    ``__syy`` and ``__sxy``.  The three differences are exact wherever they fit
    38 digits, so a variance of zero is seen as such.
    """
    n, sx, sy, sxx, syy, sxy = (F.col(f"{tag}__{k}") for k in _MOMENTS)

    def difference(a: Column, b: Column, c: Column, d: Column) -> Column:
        exact = F.try_subtract(
            F.try_multiply(*(v.cast("decimal(38,0)") for v in (a, b))),
            F.try_multiply(*(v.cast("decimal(38,0)") for v in (c, d))),
        )
        a, b, c, d = (v.cast("double") for v in (a, b, c, d))
        return F.coalesce(exact.cast("double"), a * b - c * d)

    cov = difference(n, sxy, sx, sy)
    vx, vy = difference(n, sxx, sx, sx), difference(n, syy, sy, sy)
    return _bounded(F.when((n >= 2) & (vx > 0) & (vy > 0), cov / F.sqrt(vx) / F.sqrt(vy)))


def _bounded(r: Column) -> Column:
    """A correlation held within -1 to 1 against rounding; NaN for NULL."""
    return F.when(r.isNull(), F.lit(float("nan"))).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    )


_MOMENTS = ("n", "sx", "sy", "sxx", "syy", "sxy")


def _long_moments(wide: DataFrame, keys: Sequence[str], entries: list[Column]) -> DataFrame:
    """Unpivot one struct of moments per entry into rows ``m__n .. m__sxy``."""
    return wide.select(*keys, F.inline(F.array(*entries)))


def correlate(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    nulls: str = "zero",
    keys: Sequence[str] = (),
    with_pairs: bool = False,
    feature_name: str = "feature",
) -> DataFrame:
    """Pearson correlation of each feature with ``target``, one row per feature.

    ``nulls="zero"`` counts a NULL in either input as 0, so every row takes
    part; ``nulls="pairwise"`` skips rows where either is NULL.  The result
    is NaN when fewer than two rows take part or a variance is zero.

    All features are computed in one aggregation (one scan), optionally per
    group of ``keys``, and then unpivoted to long form.
    """
    if nulls not in ("zero", "pairwise"):
        raise ValueError("nulls must be 'zero' or 'pairwise'")
    aggs: list[Column] = []
    entries: list[Column] = []
    for i, f in enumerate(features):
        x, y = F.col(f).cast("double"), F.col(target).cast("double")
        if nulls == "zero":
            x, y = F.coalesce(x, F.lit(0.0)), F.coalesce(y, F.lit(0.0))
        spread = {"n": F.regr_count, "sxx": F.regr_sxx, "syy": F.regr_syy, "sxy": F.regr_sxy}
        aggs += [of(y, x).alias(f"c{i}__{m}") for m, of in spread.items()]
        entries.append(
            F.struct(
                F.lit(f).alias(feature_name), *[F.col(f"c{i}__{m}").alias(f"m__{m}") for m in spread]
            )
        )
    grouped = df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)
    long = _long_moments(grouped, keys, entries)
    vx, vy = F.col("m__sxx"), F.col("m__syy")
    defined = (F.col("m__n") >= 2) & (vx > 0) & (vy > 0)
    r = _bounded(F.when(defined, F.col("m__sxy") / F.sqrt(vx) / F.sqrt(vy)))
    out = [*keys, feature_name, r.alias("corr")]
    if with_pairs:
        out.append(F.col("m__n").cast("bigint").alias("pairs"))
    return long.select(*out)


def corr_matrix(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every pair ``var_a`` before ``var_b``.

    Rows are grouped by their pattern of NULLs over the variables.  One
    aggregation computes, per pattern, the sums and cross-products of all
    variables (NULL read as 0): k + k(k+1)/2 sums instead of six per pair.
    Within a pattern both members of a pair are either present in every row
    or not, so each pair's pairwise-complete moments are the sums over the
    patterns where both are present.  That second step runs over at most
    2^k pattern rows.  A pair that is never present together has NaN and no
    ``pairs``, also for an empty input.  Whole numbers are summed exactly.
    """
    k = len(variables)
    integral = all(isinstance(df.schema[v].dataType, _INTEGRAL) for v in variables)
    # Sums of whole numbers get room for any number of rows.
    t, wide = ("bigint", "decimal(19,0)") if integral else ("double", "double")
    present = [F.col(v).isNotNull() for v in variables]
    mask = sum((F.when(p, F.lit(1 << i)).otherwise(F.lit(0)) for i, p in enumerate(present)), F.lit(0))
    vals = [F.coalesce(F.col(v).cast(t), F.lit(0).cast(t)) for v in variables]
    aggs = [F.count("*").alias("_n")]
    aggs += [F.sum(vals[i]).alias(f"_s{i}") for i in range(k)]
    aggs += [F.sum((vals[i] * vals[j]).cast(wide)).alias(f"_q{i}_{j}") for i in range(k) for j in range(i, k)]
    by_mask = df.groupBy(mask.alias("_mask")).agg(*aggs)

    entries: list[Column] = []
    for i, j in combinations(range(k), 2):
        bits = (1 << i) | (1 << j)
        entries.append(
            F.struct(
                F.lit(variables[i]).alias("var_a"),
                F.lit(variables[j]).alias("var_b"),
                (F.col("_mask").bitwiseAND(F.lit(bits)) == F.lit(bits)).alias("_both"),
                F.col("_n").alias("m__n"),
                F.col(f"_s{i}").alias("m__sx"),
                F.col(f"_s{j}").alias("m__sy"),
                F.col(f"_q{i}_{i}").alias("m__sxx"),
                F.col(f"_q{j}_{j}").alias("m__syy"),
                F.col(f"_q{i}_{j}").alias("m__sxy"),
            )
        )
    long = _long_moments(by_mask, (), entries).where("_both")
    moments = long.groupBy("var_a", "var_b").agg(
        *[F.sum(f"m__{m}").alias(f"m__{m}") for m in _MOMENTS]
    )
    pairs = df.sparkSession.range(1).select(
        F.inline(
            F.array(
                *(
                    F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"))
                    for a, b in combinations(variables, 2)
                )
            )
        )
    )
    return pairs.join(moments, ["var_a", "var_b"], "left").select(
        "var_a",
        "var_b",
        _pearson_from_moments("m").alias("corr"),
        F.coalesce(F.col("m__n"), F.lit(0)).cast("bigint").alias("pairs"),
    )


# ------------------------------------------------------------- cube


def cube_means(
    df: DataFrame, keys: Sequence[str], measure: str, label: str = "grouped_by"
) -> DataFrame:
    """Mean and count for every subset of ``keys`` (all subtotals).

    The input is aggregated once at the finest grain (sum and count per key
    combination).  The subtotals are then rolled up from those few rows, so
    the large input is scanned and shuffled once, not once per subset.
    ``label`` lists the subset's key names in key order, comma-separated
    ('' for the grand total).
    """
    fine = df.groupBy(*keys).agg(
        F.sum(measure).alias("_sum"), F.count("*").alias("_n")
    )
    k = len(keys)
    # grouping_id has bit (k-1-i) set when keys[i] is aggregated away.
    gid = F.grouping_id(*keys)
    rolled = fine.cube(*keys).agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("n"), gid.alias("_gid")
    )
    listed = F.concat_ws(
        ",",
        *[
            F.when(F.shiftright(F.col("_gid"), k - 1 - i).bitwiseAND(1) == 0, F.lit(c))
            for i, c in enumerate(keys)
        ],
    )
    return rolled.select(
        listed.alias(label),
        *keys,
        (F.col("_sum") / F.col("n")).alias("avg_exam"),
        F.col("n").cast("bigint").alias("n"),
    )


# ------------------------------------------------------ distributions


def histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Row count per combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def _fraction(q: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(q)).limit_denominator(10**6)
    return f.numerator, f.denominator


def exact_quantiles(
    df: DataFrame,
    key: str,
    measure: str,
    quantiles: Sequence[tuple[str, float]],
    count_name: str = "n",
) -> DataFrame:
    """Exact lower quantiles per group.

    The q-quantile of a group of n rows is the smallest value s such that at
    least q x n rows have ``measure <= s``.  The comparison is done in exact
    integer arithmetic.

    The rows are first reduced to a histogram (one row per group and
    distinct value, combined map-side); the running counts are windowed
    over that histogram, whose size is bounded by the number of distinct
    values, not by the number of rows.
    """
    hist = df.where(F.col(measure).isNotNull()).groupBy(key, measure).agg(F.count("*").alias("_c"))
    w_cum = Window.partitionBy(key).orderBy(measure).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(key)
    hist = hist.withColumn("_cum", F.sum("_c").over(w_cum)).withColumn("_n", F.sum("_c").over(w_all))
    aggs = []
    for name, q in quantiles:
        num, den = _fraction(q)
        reached = F.col("_cum") * F.lit(den) >= F.col("_n") * F.lit(num)
        aggs.append(F.min(F.when(reached, F.col(measure))).alias(name))
    return hist.groupBy(key).agg(*aggs, F.max("_n").cast("bigint").alias(count_name))


def approx_quantiles(
    df: DataFrame,
    key: str,
    measure: str,
    quantiles: Sequence[tuple[str, float]],
    accuracy: int = 10000,
    count_name: str = "n",
) -> DataFrame:
    """Approximate quantiles per group with mergeable sketches.

    ``percentile_approx`` keeps a bounded-size summary per group and merges
    partial summaries, so memory does not grow with the rows.  The rank
    error is at most n / ``accuracy``.
    """
    qs = [q for _, q in quantiles]
    g = df.groupBy(key).agg(
        F.percentile_approx(measure, qs, accuracy).alias("_q"), F.count("*").alias(count_name)
    )
    return g.select(
        key,
        *[F.col("_q")[i].alias(name) for i, (name, _) in enumerate(quantiles)],
        count_name,
    )


def risk_rate(df: DataFrame, key: str, flag: str = "risk_flag") -> DataFrame:
    """Share of true flags per group, undetermined (NULL) flags counted apart."""
    g = df.groupBy(key).agg(
        F.count("*").alias("n"),
        F.count_if(F.col(flag)).alias("at_risk"),
        F.count_if(F.col(flag).isNull()).alias("unknown"),
    )
    return g.withColumn(
        "risk_rate",
        F.when(
            F.col("n") > F.col("unknown"),
            F.col("at_risk").cast("double") / (F.col("n") - F.col("unknown")).cast("double"),
        ),
    )


def defined_mean_by(df: DataFrame, key: str, value: str, mean_name: str, defined_name: str = "defined") -> DataFrame:
    """Mean of the non-NULL values per group, their count and the group size."""
    return df.groupBy(key).agg(
        F.avg(value).alias(mean_name),
        F.count(value).alias(defined_name),
        F.count("*").alias("n"),
    )


# ----------------------------------------------------------- profiles


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls, exact distinct values, minimum and maximum of every column.

    Minimum and maximum are taken natively (numeric order for numbers,
    code-point order for strings) and reported as text, in one plain
    aggregation.  Exact distinct counts come from a narrow unpivot of
    (column, value-as-text) pairs, de-duplicated map-side and then counted
    per column, instead of expanding every full row once per column.
    """
    columns = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
    basics = df.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").cast("bigint").alias("null_count"),
                        F.col(f"lo{i}").alias("min_value"),
                        F.col(f"hi{i}").alias("max_value"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_i"), F.col(c).cast("string").alias("_v"))
                    for i, c in enumerate(columns)
                ]
            )
        )
    ).where(F.col("_v").isNotNull())
    distinct = pairs.distinct().groupBy("_i").agg(F.count("*").alias("distinct_count"))
    return (
        basics.join(distinct, "_i", "left")
        .select(
            "column_name",
            "null_count",
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
            "min_value",
            "max_value",
        )
    )


def duplicates(df: DataFrame, columns: Sequence[str] | None = None, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies.

    NULL matches NULL.  Copies are counted within each partition before the
    shuffle, so a row repeated very many times costs one row per partition.
    """
    return (
        df.groupBy(*(columns or df.columns))
        .agg(F.count("*").alias(count_name))
        .where(F.col(count_name) > 1)
    )


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct rows over ``columns`` and the exact row count.

    HyperLogLog++ over a hash of the whole tuple (NULL equal to NULL); its
    state is a few kilobytes whatever the input size.
    """
    return df.agg(
        F.approx_count_distinct(F.struct(*columns), rsd).alias("distinct_profiles"),
        F.count("*").alias("silver_rows"),
    )


def sample_stratified(
    df: DataFrame,
    stratum: str,
    fraction: float | dict,
    seed: int = 42,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Bernoulli sample per stratum; a row is never returned twice.

    ``fraction`` is one rate for every stratum or a dict per stratum value
    (missing strata are not sampled).  Each row is drawn by a hash of the seed,
    its values in the columns ``identity`` (default: all) and its number among
    its copies, so the same seed gives the same sample however the rows are
    partitioned.
    """
    if isinstance(fraction, dict):
        rates = F.create_map(*[F.lit(x) for kv in fraction.items() for x in kv])
        rate = F.coalesce(F.try_element_at(rates, F.col(stratum)), F.lit(0.0))
    else:
        rate = F.lit(float(fraction))
    identity = list(identity or df.columns)
    copies = df.select(*df.columns).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    # Copies are drawn in blocks.  Those of a row with many are dealt out first, so a
    # row that fills most of the table keeps no task to itself; the others stay put.
    few = copies.where(F.col("_copies") <= COPIES_AT_ONCE).withColumn("_first", F.lit(1).cast("bigint"))
    many = copies.where(F.col("_copies") > COPIES_AT_ONCE).withColumn(
        "_first", F.explode(F.expr(f"sequence(1L, _copies, {COPIES_AT_ONCE}L)"))
    )
    # A set number of parts, as adaptive execution would join these small ones up again.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = few.unionByName(many.repartition(parts, "_first", *identity))
    numbers = F.sequence("_first", F.least(F.col("_first") + COPIES_AT_ONCE - 1, "_copies"))
    rows = blocks.withColumn("_copy", F.explode(numbers))
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *identity), F.lit(1 << 53)) / float(1 << 53)
    return rows.where(draw < rate).select(*df.columns)


COPIES_AT_ONCE = 1000
