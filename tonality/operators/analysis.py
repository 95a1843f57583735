"""Corpus analyses: label conflicts, leakage between corpora, customers and monthly trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonality.functions.labels import CLASSES
from tonality.functions.text import normalize_text
from tonality.sources.workspace import materialize


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def _label_counts(classes: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col("label") == F.lit(i)).alias(f"n_{c}") for i, c in enumerate(classes)]


def _n_labels(classes: Sequence[str]) -> Column:
    return sum((F.col(f"n_{c}") > 0).cast("int") for c in classes)


def text_fingerprints(df: DataFrame, text_col: str = "conversation",
                      key_col: str = "conv_key") -> DataFrame:
    """One row per key: (key, label, _f1, _f2, _empty), written once under the workspace.

    ``_f1`` and ``_f2`` are two independently seeded 64-bit hashes of the cleaned text, a
    128-bit fingerprint; ``_empty`` marks a null or empty cleaned text. All three come from
    one projection, so the cleaning runs once per row, and de-duplicating on the key moves
    about 30 bytes per row through the shuffle instead of the text."""
    text = normalize_text(text_col)
    return materialize(
        df.select(key_col, "label",
                  F.xxhash64(F.lit("text-a"), text).alias("_f1"),
                  F.xxhash64(F.lit("text-b"), text).alias("_f2"),
                  F.coalesce(text == F.lit(""), F.lit(True)).alias("_empty"))
        .dropDuplicates([key_col]), "text-fingerprints")


def semi_join_checked(rows: DataFrame, keys: DataFrame, on: Sequence[str], job: str,
                      broadcast_rows: int = 1_000_000) -> DataFrame:
    """Rows of ``rows`` whose ``on`` columns appear in ``keys``.

    The distinct keys are written once and counted; when there are at most ``broadcast_rows``
    of them they are broadcast, so ``rows`` is filtered where it is read with no shuffle.
    Otherwise both sides are shuffled on ``on``."""
    found = materialize(keys.select(*on).distinct(), job)
    small = found.count() <= broadcast_rows
    return rows.join(F.broadcast(found) if small else found, list(on), "left_semi")


def _texts_of_keys(rows: DataFrame, keys: DataFrame, text_col: str, key_col: str,
                   broadcast_rows: int) -> DataFrame:
    """(key, label, processed_text), one row per key, for the rows whose key is in ``keys``;
    only those rows are cleaned."""
    hits = semi_join_checked(rows, keys, [key_col], "text-keys", broadcast_rows)
    return (hits.select(key_col, "label", normalize_text(text_col).alias("processed_text"))
            .dropDuplicates([key_col]))


def label_conflicts(rows: DataFrame, text_col: str = "conversation",
                    key_col: str = "conv_key", classes: Sequence[str] = CLASSES,
                    broadcast_rows: int = 1_000_000) -> DataFrame:
    """Cleaned texts carried by at least two distinct valid labels.

    ``rows`` holds rows with a valid ``label`` id; exact repeats (rows sharing a key) may be
    present and count once. Labels are first counted per text fingerprint. Only the keys of
    fingerprints with two or more labels are then looked up again, cleaned and grouped by
    their actual text, which keeps the result exact while every other text stays where it
    was read."""
    fps = text_fingerprints(rows, text_col, key_col).where(~F.col("_empty"))
    per_fp = fps.groupBy("_f1", "_f2").agg(*_label_counts(classes))
    candidates = semi_join_checked(fps, per_fp.where(_n_labels(classes) >= 2), ["_f1", "_f2"],
                                   "conflict-fingerprints", broadcast_rows)
    texts = _texts_of_keys(rows, candidates, text_col, key_col, broadcast_rows)
    counts = texts.groupBy("processed_text").agg(
        F.count(F.lit(1)).alias("n_keys"), *_label_counts(classes),
        F.min(key_col).alias("min_conv_key"))
    return counts.where(_n_labels(classes) >= 2)


def split_leakage(train: DataFrame, test: DataFrame, text_col: str = "conversation",
                  key_col: str = "conv_key", classes: Sequence[str] = CLASSES,
                  broadcast_rows: int = 1_000_000) -> DataFrame:
    """Cleaned texts found in both the training corpus and the test corpus.

    Both inputs may hold exact repeats (rows sharing a key), which count once; ``label`` may be
    null on test rows. Fingerprints common to both corpora are found by a join of distinct
    fingerprints; only the rows carrying one are cleaned again and grouped by actual text."""
    fa = text_fingerprints(train, text_col, key_col).where(~F.col("_empty"))
    fb = text_fingerprints(test, text_col, key_col).where(~F.col("_empty"))
    shared = (fa.select("_f1", "_f2").distinct()
              .join(fb.select("_f1", "_f2").distinct(), ["_f1", "_f2"]))

    def side(rows, fps, n_name, prefix):
        keys = semi_join_checked(fps, shared, ["_f1", "_f2"], "shared-fingerprints",
                                 broadcast_rows)
        texts = _texts_of_keys(rows, keys, text_col, key_col, broadcast_rows)
        return texts.groupBy("processed_text").agg(
            F.count(F.lit(1)).alias(n_name),
            *[F.max((F.col("label") == F.lit(i)).cast("int")).alias(f"{prefix}{i}")
              for i in range(len(classes))])
    left = side(train, fa, "n_train_rows", "_a")
    right = side(test, fb, "n_test_rows", "_b")
    seen = sum(F.greatest(F.coalesce(F.col(f"_a{i}"), F.lit(0)),
                          F.coalesce(F.col(f"_b{i}"), F.lit(0))) for i in range(len(classes)))
    return left.join(right, "processed_text").select(
        "processed_text", "n_train_rows", "n_test_rows", seen.cast("int").alias("n_labels"))


def top_negative_customers(train: DataFrame, k: int = 20, customer_col: str = "customer_id",
                           negative_label: int = 2) -> DataFrame:
    """The k customers with most negatively labelled conversations (ties by customer id),
    with their negative share. A hot customer is pre-aggregated map-side; the top-k needs no
    global sort."""
    per = train.groupBy(customer_col).agg(
        F.count(F.lit(1)).alias("n_conversations"),
        F.count_if(F.col("label") == F.lit(negative_label)).alias("n_negative"))
    top = per.orderBy(F.desc("n_negative"), F.col(customer_col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_negative"), F.col(customer_col)))
    return top.select(rank.cast("int").alias("rank"), customer_col, "n_conversations",
                      "n_negative", (F.col("n_negative") / F.col("n_conversations")).alias("neg_share"))


def monthly_sentiment_trend(train: DataFrame, ts_col: str = "created_at",
                            group_col: str = "issue_area") -> DataFrame:
    """Per (UTC month of ``ts_col``, group): rows and the shares of negative and positive ones."""
    month = F.trunc(utc_date(ts_col), "month")
    return (train.groupBy(month.alias("month"), group_col)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("label") == 2).alias("_neg"),
                 F.count_if(F.col("label") == 0).alias("_pos"))
            .select("month", group_col, "n_rows",
                    (F.col("_neg") / F.col("n_rows")).alias("neg_share"),
                    (F.col("_pos") / F.col("n_rows")).alias("pos_share")))
