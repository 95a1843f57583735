"""Array-column maths for logits, targets, losses, token ids and vectors.

Everything here is a built-in Spark expression (higher-order functions over arrays), so it runs
in the JVM with no Python worker. Intermediate values that an element lambda would otherwise
recompute (the maximum, the log-sum-exp) are computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def argmax(logits: Column | str) -> Column:
    """0-based index of the largest element; the first wins a tie; null for a null array."""
    z = _col(logits)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def array_sum(values: Column | str) -> Column:
    """Sum of a numeric array as a double (0 for an empty array)."""
    return F.aggregate(_col(values), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equally long numeric arrays."""
    return array_sum(F.zip_with(_col(a), _col(b), lambda x, y: x * y))


def log_sum_exp(logits: Column | str) -> Column:
    """Stable log(sum(exp(z))): shift by the maximum before exponentiating."""
    z = _col(logits)
    m = F.array_max(z)
    return m + F.log(array_sum(F.transform(z, lambda x: F.exp(x - m))))


def log_softmax(logits: Column | str, lse: Column | None = None) -> Column:
    """Log-probabilities ``z - logsumexp(z)``; finite even for logits in the thousands."""
    z = _col(logits)
    lse = log_sum_exp(z) if lse is None else lse
    return F.transform(z, lambda x: x.cast("double") - lse)


def smooth_targets(label: Column | str, k: int = 3, smoothing: float = 0.1) -> Column:
    """Smoothed one-hot target ``(1 - s) * onehot(label) + s / k`` as array<double>."""
    lab = _col(label)
    return F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.when(i == lab, F.lit(1.0 - smoothing + smoothing / k))
        .otherwise(F.lit(smoothing / k)).cast("double"),
    )


def cross_entropy(log_probs: Column | str, label: Column | str, k: int = 3,
                  smoothing: float = 0.0) -> Column:
    """``-sum(q * log_probs)`` with smoothed targets q; plain ``-log_probs[label]`` when s = 0."""
    lp = _col(log_probs)
    if smoothing == 0.0:
        return -F.element_at(lp, _col(label) + 1)
    return -dot(smooth_targets(label, k, smoothing), lp)


def focal_term(ce: Column, gamma: float = 2.0) -> Column:
    """``(1 - exp(-c))^gamma * c``: down-weights rows the model already gets right."""
    return F.pow(F.lit(1.0) - F.exp(-ce), F.lit(gamma)) * ce


def focal_loss(ce: Column, weight: Column | None = None, weighting: str = "outer",
               gamma: float = 2.0) -> Column:
    """Per-row focal loss from a cross-entropy column and the true class's weight.

    ``weighting``: ``outer`` gives ``w * f(ce)``, ``inner`` gives ``f(w * ce)`` and ``none``
    ignores the weight, ``f(ce)``. With smoothing, ``exp(-ce)`` is not the true-class
    probability; that is the intended loss, not Lin et al.'s.
    """
    if weighting == "none" or weight is None:
        return focal_term(ce, gamma)
    if weighting == "outer":
        return weight * focal_term(ce, gamma)
    if weighting == "inner":
        return focal_term(weight * ce, gamma)
    raise ValueError(f"weighting must be outer, inner or none, not {weighting!r}")


def pad_ids(ids: Column | str, length: int, pad_id: int) -> Column:
    """First ``length`` ids, right-padded with ``pad_id``; a null list counts as empty."""
    arr = F.coalesce(_col(ids), F.array().cast("array<int>"))
    head = F.slice(arr, 1, length)
    return F.concat(head, F.array_repeat(F.lit(pad_id), F.lit(length) - F.size(head)))


def length_mask(n_real: Column | str, length: int) -> Column:
    """Attention mask with 1 for the first ``min(n_real, length)`` places, built from the count,
    because the pad id may also be a real id."""
    n = F.least(F.coalesce(_col(n_real), F.lit(0)), F.lit(length))
    return F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), F.lit(length) - n))


def masked_mean(vectors: Column | str, mask: Column | str, width: int) -> Column:
    """Element-wise ``sum(mask * v) / max(sum(mask), 1e-9)`` over an array of vectors."""
    vs, m = _col(vectors), _col(mask)
    denom = F.greatest(array_sum(m), F.lit(1e-9))
    zero = F.array_repeat(F.lit(0.0).cast("double"), width)
    total = F.aggregate(
        F.arrays_zip(vs.alias("v"), m.alias("m")), zero,
        lambda acc, p: F.zip_with(acc, F.coalesce(p["v"], zero),
                                  lambda a, x: a + x * p["m"]),
    )
    return F.transform(total, lambda x: x / denom)


def floor_div(a: Column | str, b: Column | str | int) -> Column:
    """Exact integer floor division ``a div b`` for a positive divisor, as a bigint."""
    a = _col(a)
    b = F.lit(b) if isinstance(b, int) else _col(b)
    return ((a - F.pmod(a, b)) / b).cast("bigint")
