"""Versioned Parquet tables with appends and merges that are safe across job restarts."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions.dates import period_start
from tiercast.runtime.workspace import checkpoint
from tiercast.sources import files
from tiercast.sources.versions import (
    Version,
    get_current_version,
    write_version,
    require_version,
)

PARTITION_DAYS_SETTING = "spark.tiercast.partitionDays"
DEFAULT_PARTITION_DAYS = 64
# Jobs that append incremental changes compact their tables after this many batches.
COMPACT_AFTER_APPENDS = 50

_PARTITION_COLUMN = "period_start"
_SINGLE_PARTITION_VALUE = "all"


class BatchId(NamedTuple):
    """A batch identifier: the source and, for multi-batch sources, a 0-based sequence number."""

    source: str
    number: int = 0


class VersionedTable:
    """A table that commits each write atomically, together with its batch ID.

    Writes with an already committed ``batch_id`` are skipped, which makes reruns idempotent. If
    ``partition_by`` names a date column, rows are partitioned into periods of
    ``spark.tiercast.partitionDays`` days and a merge rewrites only the affected partitions.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether a table has been committed at the path."""
        version = get_current_version(self.spark, self.path)
        return version is not None and "folders" in version.details

    def create(self, schema: str) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self.replace(self._empty(StructType.fromDDL(schema)))

    def loads(self) -> dict[str, int]:
        """Return the last committed batch number for each source."""
        version = get_current_version(self.spark, self.path)
        return version.details["loads"] if version else {}

    def has_taken(self, batch_id: BatchId | None) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        return (
            batch_id is not None
            and self.loads().get(batch_id.source, -1) >= batch_id.number
        )

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions that ``around`` falls in.

        Later writes to the table don't affect the returned DataFrame.
        """
        version = require_version(self.spark, self.path)
        return self._read(
            version, None if around is None else self._touched(version, around)
        )

    def read_or_empty(self, around: DataFrame) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet.

        The empty DataFrame has the schema of ``around``.
        """
        return self.read(around) if self.exists() else self._empty(around.schema)

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        if self.has_taken(batch_id):
            return
        with write_version(self.spark, self.path) as version:
            version.details["folders"] = {}
            self._add(version, df, batch_id)

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append ``df`` without rewriting existing files."""
        if self.has_taken(batch_id):
            return
        with write_version(self.spark, self.path) as version:
            self._add(version, df, batch_id)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``.

        ``changes`` must have the table's columns, and ``merge_fn`` must not move rows between
        partitions.
        """
        if self.has_taken(batch_id):
            return
        with write_version(self.spark, self.path) as version:
            folders = version.details.get("folders")
            existing = self._empty(changes.schema)
            if folders:
                changes = checkpoint(changes)
                affected_partitions = self._touched(version, changes)
                existing = self._read(version, affected_partitions)
                for partition in affected_partitions:
                    folders.pop(partition, None)
            self._add(version, merge_fn(existing, changes), batch_id)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: BatchId | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows that match on non-null ``keys``."""

        def replace_matching_rows(existing: DataFrame, changes: DataFrame) -> DataFrame:
            changed_keys = changes.select(*keys).distinct()
            return changes.unionByName(
                existing.join(changed_keys, list(keys), "left_anti")
            )

        self.merge(df, replace_matching_rows, batch_id)

    def compact(
        self,
        aggregate_fn: Callable[[DataFrame], DataFrame] | None = None,
        max_appends: int = 0,
    ) -> None:
        """Rewrite the table into fewer files once any partition exceeds ``max_appends`` writes.

        If given, ``aggregate_fn`` is applied to the rows before they are rewritten.
        """
        folders = require_version(self.spark, self.path).details["folders"]
        if max(map(len, folders.values()), default=0) > max_appends:
            self.replace(aggregate_fn(self.read()) if aggregate_fn else self.read())

    def live_folders(self) -> list[str]:
        """Return the current version's data folders. A retention policy may delete the others."""
        return self._folders(require_version(self.spark, self.path))

    def _folders(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> list[str]:
        return [
            f"{self.path}/{folder}"
            for partition, folders in version.details["folders"].items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    def _read(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.details["schema"])
        folders = [
            files.escape_glob(folder) for folder in self._folders(version, partitions)
        ]
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else self._empty(schema)
        )

    def _empty(self, schema: StructType) -> DataFrame:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def _period_start(self, version: Version) -> Column:
        """Return each row's partition start date. The first commit fixes the period length."""
        configured_days = self.spark.conf.get(
            PARTITION_DAYS_SETTING, str(DEFAULT_PARTITION_DAYS)
        )
        partition_days = version.details.setdefault(
            "partition_days", int(configured_days)
        )
        return period_start(self.partition_by, partition_days)

    def _touched(self, version: Version, df: DataFrame) -> set[str]:
        """Return the partitions affected by ``df``.

        If the table has at most one partition, scanning ``df`` isn't worth the cost, so the
        existing partitions are returned.
        """
        existing_partitions = set(version.details["folders"])
        if self.partition_by is None or len(existing_partitions) <= 1:
            return existing_partitions
        period_starts = df.agg(
            F.collect_set(self._period_start(version)).cast("array<string>")
        )
        return {f"{_PARTITION_COLUMN}={start}" for start in period_starts.first()[0]}

    def _add(self, version: Version, df: DataFrame, batch_id: BatchId | None) -> None:
        """Write ``df`` to the version's folder and update the commit metadata."""
        details = version.details
        if details.setdefault("partition_by", self.partition_by) != self.partition_by:
            raise ValueError(f"{self.path} is partitioned by {details['partition_by']}")
        if self.partition_by is None:
            df.write.parquet(version.folder)
            new_folders = {_SINGLE_PARTITION_VALUE: version.name}
        else:
            # Rebalance to avoid small files while still splitting partitions too large for a task.
            partitioned_df = df.withColumn(
                _PARTITION_COLUMN, self._period_start(version)
            )
            partitioned_df.hint("rebalance", _PARTITION_COLUMN).write.parquet(
                version.folder, partitionBy=_PARTITION_COLUMN
            )
            names = files.list_matching_names(
                self.spark, version.folder, f"{_PARTITION_COLUMN}=*"
            )
            new_folders = {name: f"{version.name}/{name}" for name in names}
        folders = details.setdefault("folders", {})
        for partition, folder in new_folders.items():
            folders.setdefault(partition, []).append(folder)
        details["schema"] = df.schema.jsonValue()
        last_batch_by_source = details.setdefault("loads", {})
        if batch_id is not None:
            last_batch_by_source[batch_id.source] = batch_id.number


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the versioned table at ``path`` with ``df`` and return the saved snapshot."""
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the versioned table at ``path``."""
    return VersionedTable(spark, path).read()
