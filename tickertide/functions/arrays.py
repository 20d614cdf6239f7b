"""Array expressions and aggregates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def collect_in_order(value: Column, order_by: Sequence[Column | str]) -> Column:
    """Aggregate a group's values into a list sorted by ``order_by``. Use only for groups of bounded size."""
    return F.sort_array(
        F.collect_list(F.struct(F.struct(*order_by), value.alias("value")))
    )["value"]
