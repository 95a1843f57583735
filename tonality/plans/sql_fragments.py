"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect, over views named
after the tables). They restate the jobs' rules independently of the Spark code: valid labels,
text cleaning, the split hash, evaluation rows and per-class counts."""

from __future__ import annotations

from tonality.functions.labels import CLASSES
from tonality.functions.text import WHITESPACE_CLASS

VALID_LABEL = "customer_sentiment IN ('positive', 'neutral', 'negative')"
K = len(CLASSES)


def label_case(col: str = "customer_sentiment") -> str:
    whens = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(CLASSES))
    return f"CAST(CASE {col} {whens} END AS INTEGER)"


def normalized(expr: str) -> str:
    """Lower-case, delete all but a-z and white space, collapse white-space runs, trim."""
    kept = f"regexp_replace(lower({expr}), '[^a-z{WHITESPACE_CLASS}]', '', 'g')"
    return f"trim(regexp_replace({kept}, '[{WHITESPACE_CLASS}]+', ' ', 'g'))"


def hash52(expr: str) -> str:
    return f"CAST(('0x' || substr(md5({expr}), 1, 13)) AS BIGINT)"


def argmax(expr: str = "logits") -> str:
    return f"CAST(list_position({expr}, list_max({expr})) - 1 AS INTEGER)"


TRAIN_ROWS = (f"train AS (SELECT *, {label_case()} AS label FROM "
              f"(SELECT DISTINCT * FROM support_conversations WHERE {VALID_LABEL}))")

PREDICTIONS_ONCE = "preds AS (SELECT DISTINCT ON (pred_id) * FROM predictions)"


def eval_rows(extra: str = "") -> str:
    extra_t = f", {extra}" if extra else ""
    return (
        f"{PREDICTIONS_ONCE}, "
        f"test AS (SELECT DISTINCT conv_key, {label_case()} AS label{extra_t} "
        f"FROM holdout_conversations WHERE {VALID_LABEL}), "
        f"rows AS (SELECT p.*, t.label{', ' + extra if extra else ''}, {argmax('p.logits')} AS prediction "
        f"FROM preds p JOIN test t USING (conv_key) WHERE p.logits IS NOT NULL)")


def class_counts(group: str = "bench_run_id, model_name") -> str:
    cells = ", ".join(
        f"count_if(label = {c}) AS s{c}, count_if(prediction = {c}) AS p{c}, "
        f"count_if(label = {c} AND prediction = {c}) AS t{c}" for c in range(K))
    return (f"counts AS (SELECT {group}, count(*) AS n_rows, "
            f"count_if(label = prediction) AS n_correct, {cells} FROM rows GROUP BY {group})")


def ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0 ELSE CAST({num} AS DOUBLE) / ({den}) END)"


def precision(c: int) -> str:
    return ratio(f"t{c}", f"p{c}")


def recall(c: int) -> str:
    return ratio(f"t{c}", f"s{c}")


def f1(c: int) -> str:
    return ratio(f"2 * t{c}", f"p{c} + s{c}")


def seen(c: int) -> str:
    return f"(CASE WHEN s{c} + p{c} > 0 THEN 1 ELSE 0 END)"


def macro(metric) -> str:
    num = " + ".join(f"{metric(c)} * {seen(c)}" for c in range(K))
    den = " + ".join(seen(c) for c in range(K))
    return f"(({num}) / CAST({den} AS DOUBLE))"


def weighted(metric) -> str:
    num = " + ".join(f"{metric(c)} * s{c}" for c in range(K))
    den = " + ".join(f"s{c}" for c in range(K))
    return ratio(f"({num})", den)


def accuracy() -> str:
    return ratio("n_correct", "n_rows")
