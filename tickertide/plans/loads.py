"""Split a long history into loads so that an incremental job can backfill it in batches."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertide.functions.clock import epoch_seconds

DEFAULT_LOADS = 3


def _split(rows: DataFrame, split_key: Column, count: int) -> list[DataFrame]:
    if count < 2:
        return [rows]
    quantiles = [i / count for i in range(1, count)]
    bounds = sorted(
        set(rows.agg(F.percentile_approx(split_key, quantiles, 100)).first()[0] or [])
    )
    if not bounds:
        return [rows]
    inner_ranges = [
        (split_key > low) & (split_key <= high) for low, high in pairwise(bounds)
    ]
    return [
        rows.filter(condition)
        for condition in (split_key <= bounds[0], *inner_ranges, split_key > bounds[-1])
    ]


def in_storage_order(rows: DataFrame, count: int = DEFAULT_LOADS) -> list[DataFrame]:
    """Split rows into up to ``count`` similarly sized loads by ascending ID, so late-arriving captures stay late."""
    return _split(rows, F.col(rows.columns[0]), count)


def in_capture_order(rows: DataFrame, count: int = DEFAULT_LOADS) -> list[DataFrame]:
    """Split rows into up to ``count`` similarly sized loads by ascending ``ingest_ts``, so no row arrives late."""
    return _split(rows, epoch_seconds("ingest_ts"), count)
