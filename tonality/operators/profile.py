"""Corpus profiling: shape, types, missing values, class shares, length histograms and
quantiles, and approximate distinct texts. Each profile is one scan with partial aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tonality.functions.arrays import floor_div
from tonality.functions.text import normalize_text, text_length
from tonality.sources.workspace import materialize


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column in table order: column_name, position, data_type (Spark type name),
    non_null, and the table's n_rows. One aggregate over the whole table."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count(F.col(f"`{c}`")).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_c{i}").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return (df.agg(*aggs)
            .select(F.explode(F.array(*entries)).alias("e"), F.col("_n").alias("n_rows"))
            .select("e.column_name", "e.position", "e.data_type", "e.non_null", "n_rows"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per column: nulls, plus NaN for float and double columns. Empty or blank
    strings are values, not missing."""
    def missing(f):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())
    entries = [F.struct(F.lit(f.name).alias("column_name"), missing(f).alias("n_missing"))
               for f in df.schema.fields]
    return (df.agg(F.array(*entries).alias("e"))
            .select(F.lit(table_name).alias("table_name"), F.explode("e").alias("e"))
            .select("table_name", "e.column_name", "e.n_missing"))


def class_distribution(df: DataFrame, label_col: str = "customer_sentiment") -> DataFrame:
    """Count and percent per distinct non-null label value, largest first. The percentage's
    denominator includes rows with a null label. Ties rank by value ascending."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    ranked = counts.withColumn("pct", F.lit(100.0) * F.col("n") / total).where(
        F.col(label_col).isNotNull())
    return ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("n"), F.col(label_col))).cast("int"))


def length_histogram(df: DataFrame, text_col: str = "conversation",
                     label_col: str = "customer_sentiment", bins: int = 50) -> DataFrame:
    """Counts per (label, bin) of raw text length in ``bins`` equal-width bins shared by all
    labels, spanning the global min to max; the last bin includes the max, and when min = max
    every row falls in the middle bin. Bin numbers use exact integer arithmetic."""
    rows = (df.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull())
            .groupBy(label_col, text_length(text_col).cast("bigint").alias("x"))
            .agg(F.count(F.lit(1)).alias("n")))
    # Texts are read once; the range and the bins come from the few distinct lengths.
    rows = materialize(rows, "lengths")
    stats = rows.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return rows.select(label_col, F.lit(0).alias("bin"), F.lit(0.0).alias("bin_lo"),
                           F.lit(0.0).alias("bin_hi"), F.lit(0).cast("bigint").alias("n")).limit(0)
    span = hi - lo
    if span == 0:
        b = F.lit(bins // 2)
    else:
        b = F.least(floor_div((F.col("x") - F.lit(lo)) * F.lit(bins), span), F.lit(bins - 1))
    counted = rows.groupBy(label_col, b.cast("int").alias("bin")).agg(F.sum("n").alias("n"))
    return counted.select(
        label_col, "bin",
        (F.lit(float(lo)) + F.col("bin") * F.lit(span / bins)).alias("bin_lo"),
        (F.lit(float(lo)) + (F.col("bin") + 1) * F.lit(span / bins)).alias("bin_hi"), "n")


def length_quantiles(df: DataFrame, text_col: str = "conversation",
                     label_col: str = "customer_sentiment",
                     quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000, length_col: str | None = None) -> DataFrame:
    """Exact row count and approximate length quantiles per label (rank error about
    1/accuracy of the class size), from mergeable per-partition sketches. ``length_col``
    names a length already taken (null for a null text) in place of ``text_col``."""
    length = F.col(length_col) if length_col else text_length(text_col)
    rows = df.select(label_col, length.alias("x")).where(F.col("x").isNotNull())
    q = F.percentile_approx("x", list(quantiles), accuracy)
    names = [f"p{int(round(v * 100))}" for v in quantiles]
    return (rows.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select(label_col, "n_rows",
                    *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]))


def approx_distinct_texts(df: DataFrame, group_col: str = "issue_area",
                          text_col: str = "conversation", rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct cleaned texts per group (HyperLogLog++, relative
    error about ``rsd``). Null texts are ignored; the empty cleaned text is one value."""
    return df.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(normalize_text(text_col), rsd).alias("distinct_texts"))
