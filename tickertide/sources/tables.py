"""Partitioned Parquet tables and their write operations. All writes except ``append`` are idempotent.

Tables do not support concurrent writers. Only partition values (usually days) are collected to the driver.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertide.days import ALL_DAYS, DayRange
from tickertide.functions.clock import capture_day
from tickertide.sources.folders import Folder
from tickertide.sources.inputs import create_empty_df

_BACKUPS_FOLDER = "_backups"
_COMPLETE_MARKER = "complete"
_OBSOLETE_MARKER = "spent"

# Values of a table's last partition column, or a DataFrame with that column or the capture time it derives from.
Partitions = Collection | DataFrame


def get_partition_values(rows: DataFrame, column: str = "day") -> set:
    """Collect the distinct values of a partition column. A missing ``day`` column is derived from the capture time."""
    partition_col = (
        capture_day() if column == "day" and column not in rows.columns else column
    )
    return {row[0] for row in rows.select(partition_col).distinct().collect()}


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, partitioned by the ``partition_by`` columns."""

    folder: Folder
    schema: str
    partition_by: tuple[str, ...] = ("day",)

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def read(self, days: DayRange = ALL_DAYS) -> DataFrame:
        """Read the table, optionally filtered to ``days``. The result is empty if nothing has been written yet."""
        if dates := days.dates():
            return self.read_partitions(dates)
        return days.select(
            self._scan([self.folder.path] if self.folder.exists() else []),
            self.partition_by[-1],
        )

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing files in any others."""
        return self._scan(self._stored_folders(partitions))

    def written_days(self, days: DayRange = ALL_DAYS) -> list[date]:
        """Return the days in the range that have a partition directory, including those emptied by a rerun."""
        partition_paths = self.folder.child(f"{self.partition_by[0]}=*").matches()
        partition_days = (
            date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths
        )
        return [day for day in partition_days if day in days]

    def append(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Append rows. If ``rebalance`` is False, each task writes its rows directly without a shuffle."""
        self._write(
            self._balanced(rows) if rebalance else rows.select(self.columns), "append"
        )

    def replace(self, rows: DataFrame, covering: Partitions = ()) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others unchanged.

        ``covering`` lists the partitions the run is responsible for. Any of these that exist but receive no rows
        are overwritten with an empty partition.
        """
        self.recover()
        self._overwrite(rows, self._named(covering))

    def insert_new(
        self, rows: DataFrame, keys: Sequence[str], partitions: Partitions | None = None
    ) -> None:
        """Append rows whose key is not already in the table. If ``partitions`` is given, only those are checked."""
        self.recover()
        existing = (
            self.read()
            if partitions is None
            else self.read_partitions(self._named(partitions))
        )
        existing_keys = existing.select(
            *(F.col(name).alias(f"stored_{name}") for name in keys)
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in keys
        ]
        self.append(rows.join(existing_keys, join_condition, "left_anti"))

    def upsert(
        self,
        rows: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        partitions: Partitions,
    ) -> None:
        """Upsert rows that all belong to ``partitions``. ``resolve`` deduplicates the union of old and new rows."""
        self.rewrite(
            partitions,
            lambda existing: resolve(existing.union(rows.select(self.columns))),
        )

    def replace_groups(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Replace every key group present in ``rows``, keeping other groups in the same partitions."""
        groups = rows.select(*keys).distinct()
        new_rows = rows.select(self.columns)
        self.rewrite(
            rows,
            lambda existing: existing.join(groups, list(keys), "left_anti").unionByName(
                new_rows
            ),
        )

    def rewrite(
        self, partitions: Partitions, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the given partitions with the result of applying ``transform`` to their rows.

        Spark replaces partitions one at a time, so an interrupted write could lose the only copy of some rows. They
        are therefore backed up first, and the next write starts by restoring any leftover backup.
        """
        self.recover()
        partitions = self._named(partitions)
        existing_paths = self._stored_folders(partitions)
        if not existing_paths:
            self._overwrite(transform(create_empty_df(self.folder.spark, self.schema)))
            return
        backup = self.folder.child(_BACKUPS_FOLDER).make_own(uuid.uuid4().hex)
        self._scan(existing_paths).write.parquet(backup.child("rows").path)
        backup.write_note(_COMPLETE_MARKER)
        self._overwrite(transform(self._backed_up(backup)), partitions)
        backup.write_note(_OBSOLETE_MARKER)
        backup.remove()

    def compact(self, days: DayRange = ALL_DAYS) -> None:
        """Compact the small files left by repeated appends in the given days."""
        self.recover()
        self.rewrite(
            get_partition_values(self.read(days), self.partition_by[-1]),
            lambda rows: rows,
        )

    def recover(self) -> None:
        """Roll back an interrupted rewrite so that it can be retried."""
        backups = self.folder.child(_BACKUPS_FOLDER)
        for backup in map(backups.child, backups.names()):
            if set(backup.names()) == {"rows", _COMPLETE_MARKER}:
                self._overwrite(self._backed_up(backup))
                backup.write_note(_OBSOLETE_MARKER)

    def _named(self, partitions: Partitions) -> Collection:
        """Resolve ``partitions`` to values. A new table has no partitions to look up, so no DataFrame is scanned."""
        if not isinstance(partitions, DataFrame):
            return partitions
        return (
            get_partition_values(partitions, self.partition_by[-1])
            if self.folder.exists()
            else ()
        )

    def _backed_up(self, backup: Folder) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            backup.child("rows").path
        )

    def _stored_folders(self, partitions: Collection) -> list[str]:
        if not partitions:
            return []
        *parent_cols, leaf_col = self.partition_by
        leaf_glob = f"{leaf_col}={{{','.join(map(str, sorted(partitions)))}}}"
        return self.folder.child(
            "/".join([*(f"{column}=*" for column in parent_cols), leaf_glob])
        ).matches()

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        if not paths:
            return create_empty_df(spark, self.schema)
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .select(self.columns)
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions produce one file and skewed partitions are split across tasks."""
        return rows.select(self.columns).hint("rebalance", *self.partition_by)

    def _overwrite(self, rows: DataFrame, covering: Collection = ()) -> None:
        def list_covered_files() -> set[str]:
            return (
                set(self.read_partitions(covering).inputFiles()) if covering else set()
            )

        files_before = list_covered_files()
        self._write(self._balanced(rows), "overwrite")
        # Dynamic overwrite only replaces partitions that receive rows, so any that kept their old files are stale.
        for stale_partition in {
            path.split("/")[-2] for path in files_before & list_covered_files()
        }:
            empty_df = create_empty_df(self.folder.spark, self.schema).drop(
                *self.partition_by
            )
            empty_df.write.mode("overwrite").parquet(
                self.folder.child(stale_partition).path
            )

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = (
            rows.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
        )
        writer.parquet(self.folder.path)
