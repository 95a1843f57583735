"""The class list and the fixed, case-sensitive map between sentiment names and class ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names in class-id order: positive = 0, neutral = 1, negative = 2. Logit vectors and
# target vectors use the same order.
CLASSES: tuple[str, ...] = ("positive", "neutral", "negative")

# The class that is oversampled and whose weight is boosted.
RARE_CLASS = "positive"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_id(name: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Class id of an exact class name, else null (case and surrounding spaces matter)."""
    col = _col(name)
    expr = None
    for i, c in enumerate(classes):
        expr = (F.when(col == F.lit(c), F.lit(i)) if expr is None
                else expr.when(col == F.lit(c), F.lit(i)))
    return expr.cast("int")


def label_name(label: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Class name of a class id; null for null or an id outside the class list."""
    col = _col(label)
    names = F.array(*[F.lit(c) for c in classes])
    return F.when(col.between(0, len(classes) - 1), F.element_at(names, col + 1))


def is_valid_label(name: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """True when the value is exactly one of the class names; false (never null) otherwise.
    Written as two plain conjuncts so that a filter on it reaches the Parquet scan."""
    col = _col(name)
    return col.isNotNull() & col.isin(list(classes))


def strict_label_id(name: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Class id of a name; raises at run time on null or any other value, as a dict lookup would."""
    col = _col(name)
    return F.when(is_valid_label(col, classes), label_id(col, classes)).otherwise(
        F.raise_error(F.concat(F.lit("unknown label: "), F.coalesce(col, F.lit("null"))))
    ).cast("int")
