"""Corpus operators: required columns, exact repeats, label validation and encoding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.functions.labels import CLASSES, is_valid_label, label_id, label_name

TEXT_COL = "conversation"
LABEL_COL = "customer_sentiment"
KEY_COL = "conv_key"


def require_columns(df: DataFrame, *names: str) -> DataFrame:
    """Fail, listing every column present, when any required column is missing (exact names)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(
            f"missing required column(s) {missing}; columns present: {list(df.columns)}")
    return df


def select_required(df: DataFrame, text_col: str = TEXT_COL, label_col: str = LABEL_COL,
                    key_col: str = KEY_COL) -> DataFrame:
    """The key, text and label columns, unchanged; fails when text or label is missing."""
    require_columns(df, text_col, label_col)
    return df.select(key_col, text_col, label_col)


def drop_exact_repeats(df: DataFrame, key_cols: Sequence[str] = (KEY_COL,)) -> DataFrame:
    """Remove exact repeated rows, leaving one row per key.

    Rows sharing a key are exact copies, so deduplicating on the key alone is exact. Unlike a
    distinct over whole rows, the keyed form lets the optimizer drop every column the caller
    never reads: a job that needs only keys and labels reads and shuffles no text. Repeats of
    one key combine map-side, so a heavily repeated row does not load one task."""
    return df.dropDuplicates(list(key_cols))


def spread_by_key(df: DataFrame, key_col: str = KEY_COL, tasks_per_core: int = 8) -> DataFrame:
    """The rows dealt out by key to several tasks per core, for steps that take much longer than reading
    their rows, such as encoding texts.

    Adaptive execution would join small inputs into about one task per core, and all cores would then
    wait for the slowest. Dropping repeats of the key afterwards needs no further shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks_per_core * cores, key_col)


def validate_labels(df: DataFrame, label_col: str = LABEL_COL,
                    classes: Sequence[str] = CLASSES) -> DataFrame:
    """Adds ``label`` (class id or null), ``status`` (ok / quarantined) and ``reason``
    (null_label, unknown_label, or null when ok). Case or space variants are unknown labels."""
    lab = F.col(label_col)
    ok = is_valid_label(lab, classes)
    return df.select(
        "*",
        F.when(ok, label_id(lab, classes)).cast("int").alias("label"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        F.when(ok, F.lit(None).cast("string"))
        .when(lab.isNull(), F.lit("null_label"))
        .otherwise(F.lit("unknown_label")).alias("reason"),
    )


def encode_labels(df: DataFrame, label_col: str = LABEL_COL,
                  classes: Sequence[str] = CLASSES) -> DataFrame:
    """Rows whose label is exactly a class name, with ``label`` id and ``label_name`` mapped back."""
    return (df.where(is_valid_label(label_col, classes))
            .withColumn("label", label_id(label_col, classes))
            .withColumn("label_name", label_name("label", classes)))


def count_unmapped(df: DataFrame, label_col: str = LABEL_COL,
                   classes: Sequence[str] = CLASSES) -> int:
    """Number of rows whose label would not map (null, unknown words, case or space variants)."""
    return df.where(~is_valid_label(label_col, classes)).count()


def filter_class(df: DataFrame, k: int = 0, label_col: str = LABEL_COL,
                 classes: Sequence[str] = CLASSES) -> DataFrame:
    """Rows whose label is exactly the name of class ``k``."""
    return df.where(F.col(label_col) == F.lit(classes[k]))


def labelled_rows(df: DataFrame, label_col: str = LABEL_COL,
                  classes: Sequence[str] = CLASSES) -> DataFrame:
    """Rows with a valid label and the ``label`` id added; exact repeats are left in, for
    operators that de-duplicate on narrower columns themselves."""
    return (df.where(is_valid_label(label_col, classes))
            .withColumn("label", label_id(label_col, classes)))


def training_rows(df: DataFrame, label_col: str = LABEL_COL, key_col: str = KEY_COL,
                  classes: Sequence[str] = CLASSES) -> DataFrame:
    """Exact repeats kept once, valid labels only, with the ``label`` id added."""
    return (df.where(is_valid_label(label_col, classes))
            .withColumn("label", label_id(label_col, classes))
            .transform(drop_exact_repeats, [key_col]))


def distinct_classes(df: DataFrame, label_col: str = LABEL_COL,
                     classes: Sequence[str] = CLASSES) -> DataFrame:
    """Sorted distinct class ids present among valid labels, with their names."""
    return (df.where(is_valid_label(label_col, classes))
            .select(label_id(label_col, classes).alias("label")).distinct()
            .withColumn("label_name", label_name("label", classes))
            .orderBy("label"))
