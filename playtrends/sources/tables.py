"""Stored Parquet tables with a declared schema and at most one partition column."""

from __future__ import annotations

import dataclasses
import json
import secrets
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from playtrends.functions.dates import PartitionValue, build_partition_filter
from playtrends.sources.folders import Folder
from playtrends.sources.inputs import scan_table
from playtrends.sources.schemas import SchemaError, require_schema
from playtrends.sources.splits import bounded_splits

Transform = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STREAM_METADATA_DIR = "_spark_metadata"
_PENDING_MARKER = "_PENDING"


class _PendingCommit(NamedTuple):
    """A staged overwrite of the partitions in ``values``, or of the whole table if ``None``."""

    table: Table
    values: Collection[PartitionValue] | None


@dataclasses.dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by a date or integer column.

    Writes resolve columns against the schema by name. Concurrent writers are not supported.

    With ``regroup``, rows are rebalanced by the partition column before a write to avoid small
    files. That shuffle is unnecessary if the input is already clustered by date, or if every task
    has plenty of rows for each partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    regroup: bool = True

    @classmethod
    def like(
        cls,
        rows: DataFrame,
        path: str,
        partition_by: str | None = None,
        *,
        regroup: bool = True,
    ) -> Table:
        """Define a table with the schema of ``rows``, making all columns nullable."""
        return cls(
            rows.sparkSession, path, rows.schema.toNullable(), partition_by, regroup
        )

    @classmethod
    def stored(cls, spark: SparkSession, path: str) -> Table | None:
        """Infer a table from the files at ``path``, or return None if there are no data files."""
        if pending := cls(spark, path, StructType())._pending():
            return pending.table
        if not (folder := Folder(spark, path)).holds(""):
            return None
        try:
            schema = spark.read.parquet(path).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise
        partition_columns = (
            name.partition("=")[0] for name in folder.names() if "=" in name
        )
        return cls(spark, path, schema, next(partition_columns, None))

    def ensure(self) -> Table:
        """Create the table if it does not exist, and complete any interrupted commit."""
        Folder(self.spark, self.path).create()
        if pending := self._pending():
            pending.table._switch(pending.table._staged._scan(), pending.values)
        return self

    def read(self) -> DataFrame:
        """Read the table. If a commit is pending, staged rows supersede those they replace."""
        if not (pending := self._pending()):
            return self._scan()
        if pending.values is None:
            return self._staged._scan()
        unchanged_df = self._scan().filter(
            ~build_partition_filter(self.partition_by, pending.values).eqNullSafe(True)
        )
        return unchanged_df.union(self._staged._scan())

    def read_partitions(self, partitions: Collection[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing the files of other partitions."""
        # For a streaming file sink, only the metadata log identifies the committed files.
        if self._pending() or _STREAM_METADATA_DIR in (
            names := set(Folder(self.spark, self.path).names())
        ):
            return self.read().filter(
                build_partition_filter(self.partition_by, partitions)
            )
        paths = [
            f"{self.path}/{name}"
            for name in sorted(names & self._folder_names(partitions))
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).to(self.schema)

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``. Call this again after a write."""
        partition_clause = (
            f"PARTITIONED BY (`{self.partition_by}`)" if self.partition_by else ""
        )
        columns_ddl = self.schema.toDDL()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns_ddl}) "
            f"USING parquet {partition_clause} LOCATION :path",
            args={"name": name, "path": Folder(self.spark, self.ensure().path).uri()},
        )
        if self.partition_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def require_as_stored(self) -> Table:
        """Raise ``SchemaError`` if existing files differ in columns, types or partitioning."""
        if existing := Table.stored(self.spark, self.path):
            if existing.partition_by != self.partition_by:
                raise SchemaError(
                    f"{self.path} is partitioned by {existing.partition_by}"
                )
            existing._require_columns(self.schema.names)
            require_schema(self.schema, existing.schema)
        return self

    def append(self, rows: DataFrame) -> None:
        """Append rows to their partitions, leaving existing rows unchanged."""
        self.ensure()
        # A killed job leaves completed task output under _temporary/<attempt id>. With the default
        # ID of 0, the next append would commit those files along with its own.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        with bounded_splits(self.spark):
            self._writer(rows).options(**attempt_options).mode("append").parquet(
                self.path
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. If computing ``rows`` fails, it is not changed or created."""
        if Folder(self.spark, self.path).holds("") or self._pending():
            self.ensure()._stage_and_switch(rows, None)
            return
        temp_table = dataclasses.replace(
            self, path=f"{self.path.rstrip('/')}.{secrets.token_hex(8)}"
        )
        with (folder := Folder(self.spark, temp_table.path)).temporary():
            temp_table._overwrite(rows, "static")
            folder.move_to(self.path)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        """Overwrite the given partitions with the matching ``rows`` in a single job.

        A listed partition with no matching rows is truncated. Unlisted partitions are unchanged.
        """
        self.ensure()
        if partitions:
            self._overwrite_listed(
                rows.filter(build_partition_filter(self.partition_by, partitions)),
                partitions,
            )

    def rewrite(
        self,
        transform: Transform,
        partitions: Collection[PartitionValue] | None = None,
        *,
        approve: Transform | None = None,
    ) -> None:
        """Rewrite the table, or the given partitions, by applying ``transform`` to existing rows.

        ``approve`` is called with the staged rows before the commit. It may repartition them, or
        raise to abort and keep the existing rows.
        """
        self.ensure()
        if partitions is None:
            self._stage_and_switch(transform(self.read()), None, approve)
        elif partitions:
            updated_df = transform(self.read_partitions(partitions)).filter(
                build_partition_filter(self.partition_by, partitions)
            )
            self._stage_and_switch(updated_df, partitions, approve)

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Prepare ``rows`` for writing: validate, align to the schema and optionally rebalance."""
        self._require_columns(rows.columns)
        if self.partition_by and self.regroup:
            # Unlike repartition, rebalance coalesces small partitions and splits skewed ones.
            return rows.to(self.schema).hint("rebalance", self.partition_by)
        return rows.to(self.schema)

    @property
    def _staged(self) -> Table:
        return dataclasses.replace(self, path=f"{self.path.rstrip('/')}.staged")

    def _scan(self) -> DataFrame:
        return scan_table(self.spark, self.path, self.schema)

    def _require_columns(self, column_names: list[str]) -> None:
        if sorted(column_names) != sorted(self.schema.names):
            raise SchemaError(
                f"{self.path} has columns {self.schema.names}, not {column_names}"
            )

    def _pending(self) -> _PendingCommit | None:
        """Return any pending commit. An empty or truncated marker means the table is unmodified."""
        if not (
            marker := Folder(self.spark, self._staged.path).note(_PENDING_MARKER)
        ).endswith("\n"):
            return None
        schema, partition_by, partitions = json.loads(marker)
        partitions = partitions and [
            date.fromisoformat(v) if isinstance(v, str) else v for v in partitions
        ]
        table = Table(self.spark, self.path, StructType.fromJson(schema), partition_by)
        return _PendingCommit(table, partitions)

    def _stage_and_switch(
        self,
        rows: DataFrame,
        partitions: Collection[PartitionValue] | None,
        approve: Transform | None = None,
    ) -> None:
        """Stage ``rows``, write a marker recording what they replace, then commit them.

        Overwriting in place would lose the only copy of the data if the job failed midway.
        """
        root = Folder(self.spark, self.path)
        if root.holds(_STREAM_METADATA_DIR):
            raise FileExistsError(
                f"Not replacing rows of {self.path}: a stream owns its files"
            )
        if partitions is None:
            root.require_only_output()
        self._staged._overwrite(rows, "static")
        staged_df = approve(self._staged._scan()) if approve else self._staged._scan()
        commit_metadata = [
            self.schema.jsonValue(),
            self.partition_by,
            partitions and list(partitions),
        ]
        staging_folder = Folder(self.spark, self._staged.path)
        staging_folder.write_note(
            _PENDING_MARKER, json.dumps(commit_metadata, default=str) + "\n"
        )
        self._switch(staged_df, partitions)

    def _switch(
        self, staged_df: DataFrame, partitions: Collection[PartitionValue] | None
    ) -> None:
        # The staged files are already partitioned, so skip the rebalance.
        target = dataclasses.replace(self, regroup=False)
        if partitions is None:
            target._overwrite(staged_df, "static")
        else:
            target._overwrite_listed(staged_df, partitions)
        Folder(self.spark, self._staged.path).write_note(_PENDING_MARKER, "")
        target._staged._overwrite(staged_df.limit(0), "static")

    def _folder_names(self, partitions: Collection[PartitionValue]) -> set[str]:
        return {
            f"{self.partition_by}={_NULL_PARTITION if v is None else v}"
            for v in partitions
        }

    def _overwrite_listed(
        self, rows: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        root = Folder(self.spark, self.path)
        partition_dirs = self._folder_names(partitions)
        old_files = {
            name: root.any_data_file(name)
            for name in partition_dirs.intersection(root.names())
        }
        target = (
            self
            if len(partition_dirs) > 1
            else dataclasses.replace(self, regroup=False)
        )
        target._overwrite(rows, "dynamic")
        # Dynamic overwrite leaves old files in partitions with no new rows, so truncate those.
        for name, old_file in old_files.items():
            if old_file and root.holds(old_file):
                empty_df = rows.to(self.schema).drop(self.partition_by).limit(0)
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{name}")

    def _overwrite(self, rows: DataFrame, overwrite_mode: str) -> None:
        if overwrite_mode == "static" or self.partition_by is None:
            Folder(self.spark, self.path).require_only_output()
        writer = self._writer(rows).option("partitionOverwriteMode", overwrite_mode)
        with bounded_splits(self.spark):
            writer.mode("overwrite").parquet(self.path)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = self.arranged(rows).write
        return writer.partitionBy(self.partition_by) if self.partition_by else writer
