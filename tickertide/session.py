"""Spark session setup and shared scratch storage for intermediate results."""

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickertide.sources.folders import Folder, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_scope: ContextVar[list[OwnFolder] | None] = ContextVar("scratch_scope", default=None)
_setting_ref_counts: Counter = Counter()
_setting_lock = threading.Lock()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the cluster given to ``spark-submit``, or in local mode with ``local_cores`` cores.

    These settings do not affect job results, so any other session works too.
    """
    options = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Even tiny files have a fixed overhead, so avoid coalescing many low-volume days into a single task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    }
    if local_cores:
        options["spark.master"] = f"local[{local_cores}]"
    spark = (
        SparkSession.builder.appName("tickertide")
        .config(map=options | dict(settings or {}))
        .getOrCreate()
    )
    if spark.sparkContext.master.startswith("local"):
        # In local mode, one partition per core is enough, and listing on the driver is faster than starting a job.
        local_defaults = {
            SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            # Without Hadoop's native library, the default manager spawns several processes per streaming state file.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
        }
        for key, value in local_defaults.items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shared_root(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names, or where that is unset a folder in Spark's own warehouse.

    A cluster is refused a warehouse on the local disk: each executor would write to its own, and take it along.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    fallback = spark.conf.get("spark.sql.warehouse.dir")
    if fallback.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            f"{fallback} is local to each machine; set {CHECKPOINT_SETTING} to a folder that all share."
        )
    return Folder(spark, fallback).child("tickertide")


def _create_folder(
    spark: SparkSession, prefix: str, scope: list[OwnFolder] | None
) -> OwnFolder:
    folder = get_shared_root(spark).make_temporary(f"{prefix}-{uuid.uuid4().hex}")
    if scope is not None:
        scope.append(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a shared folder that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    return _create_folder(spark, prefix, _scope.get())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized inside the block or decorated function when it exits.

    Yields a function that materializes a DataFrame in the parent scope instead.
    """
    parent_scope, folders = _scope.get(), []
    token = _scope.set(folders)
    try:
        yield lambda rows: _round_trip_parquet(
            _create_folder(rows.sparkSession, "rows", parent_scope), rows
        )
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def _round_trip_parquet(folder: Folder, rows: DataFrame) -> DataFrame:
    path = folder.child("rows").path
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, in ``spark`` if given and otherwise in its own session.

    This truncates lineage and survives executor loss. It also gives Spark accurate size statistics for joins: it can
    broadcast a small result without first shuffling the other side, and otherwise split skewed partitions, which it
    cannot do when joining directly against the output of an aggregate.
    """
    return _round_trip_parquet(
        create_scratch_folder(spark or rows.sparkSession, "rows"), rows
    )


class IterationCheckpointer:
    """Checkpoints each iteration's state, keeping only the latest, in the scope where the checkpointer was created."""

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._latest: OwnFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._latest = self._latest, _create_folder(
            rows.sparkSession, "step", self._scope
        )
        checkpointed = _round_trip_parquet(self._latest, rows)
        if previous_folder:
            previous_folder.remove()
        return checkpointed


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the block exits."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _round_trip_parquet(folder, rows)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for several, possibly concurrent, actions. Lost blocks are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session config value for the duration of the block, unless the user has already set it.

    The value is visible to other threads, so use this only for performance settings that never affect results.
    """
    ref_key = (id(spark), key)
    with _setting_lock:
        is_managed = (
            _setting_ref_counts[ref_key] > 0 or spark.conf.get(key, None) is None
        )
        if is_managed:
            _setting_ref_counts[ref_key] += 1
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _setting_lock:
            if is_managed:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores, and wait for all of them to finish."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
