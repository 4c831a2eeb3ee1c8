"""Job output storage: named Parquet tables with atomic commits.

Each write goes to a new directory and is committed by publishing a versioned manifest that lists the
table's current directories. A failed job therefore leaves the previous version intact, and concurrent
readers are unaffected. This module never deletes data. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfrank.functions import exprs
from shelfrank.session import new_shared_folder, task_count
from shelfrank.sources.batches import BatchedRows
from shelfrank.sources.files import Folder

log = logging.getLogger(__name__)

# Tiered compaction: this many directories of one generation are merged into one of the next.
# This keeps both the directory count and write amplification low as a table grows.
COMPACT_AT_FOLDERS = 16

# Commit metadata that a writer uses to track its progress: a batch ID or a digest.
CommitTag = int | str | None

_MANIFESTS = "_manifests"
_SUPERSEDED_EXPORTS = "exports/_superseded"


@dataclass(frozen=True)
class Manifest:
    """Metadata for a committed table snapshot. Version 0 means the table does not exist yet.

    `folders` maps each directory to its compaction generation, oldest first. For upserts, `merge` maps
    each non-key column to its aggregate expression. `settings` records how the data was produced.
    """

    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    schema: dict | None = None
    merge: dict[str, str] = field(default_factory=dict)
    stamp: CommitTag = None
    settings: dict = field(default_factory=dict)


class Table:
    """A versioned Parquet table. Each write method returns the full table as of its commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._manifests = Folder(spark, f"{path}/{_MANIFESTS}")

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifest().version > 0

    def stamp(self) -> CommitTag:
        """Return the tag of the latest commit."""
        return self._manifest().stamp

    def settings(self) -> dict:
        """Return the settings stored in the latest manifest."""
        return self._manifest().settings

    def has_batch(self, batch_id: int) -> bool:
        """Return whether `batch_id` is committed, assuming commits are tagged with increasing batch IDs."""
        stamp = self.stamp()
        return isinstance(stamp, int) and stamp >= batch_id

    def folders(self) -> list[str]:
        """Return the current data directories. Any others are superseded or uncommitted."""
        return self._paths(self._manifest())

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """List directories safe to delete: those referenced only before the last `keep_versions` versions."""
        folders_per_version = [
            json.loads(self._manifests.read_last(name))["folders"]
            for name in self._manifests.find("*.json")
        ]
        roots = [
            {folder.partition("/")[0] for folder in folders}
            for folders in folders_per_version
        ]
        expired = set().union(*roots).difference(*roots[-max(1, keep_versions) :])
        return [
            f"{self.path}/{folder}"
            for folder in Folder(self.spark, self.path).find("*")
            if folder in expired
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        manifest = self._manifest()
        if manifest.version == 0:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return self._read(manifest)

    def replace(
        self, rows: DataFrame, stamp: CommitTag = None, settings: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        return self._commit(
            Manifest(self._manifest().version, stamp=stamp, settings=settings or {}),
            rows,
        )

    def replace_batched(self, rows: BatchedRows) -> DataFrame:
        """Overwrite the table with rows that the tasks hold as Arrow batches."""
        return self._commit(
            Manifest(self._manifest().version),
            rows.to_frame(),
            write=rows.write_parquet,
        )

    def append(self, rows: DataFrame, stamp: CommitTag = None) -> DataFrame:
        """Append `rows`, matching columns by name."""
        return self._commit(replace(self._compacted(), stamp=stamp), rows)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        stamp: CommitTag = None,
        combine: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Insert or update one row per key using merge-on-read.

        Only `updates_df` is written; reads merge it with the existing rows. `combine` maps columns to
        aggregate functions such as `sum`. All other non-key columns take the latest value.
        """
        value_cols = [name for name in updates_df.columns if name not in keys]
        merge = {name: f"max_by({name}, coalesce(_version, 0))" for name in value_cols}
        for name, agg_func in (combine or {}).items():
            merge[name] = f"CAST({agg_func}({name}) AS {dict(updates_df.dtypes)[name]})"
        return self._commit(
            replace(self._compacted(), merge=merge, stamp=stamp), updates_df
        )

    def _manifest(self) -> Manifest:
        manifest_json = self._manifests.read_last(".json")
        return Manifest(**json.loads(manifest_json)) if manifest_json else Manifest()

    def _paths(self, manifest: Manifest) -> list[str]:
        return [f"{self.path}/{folder}" for folder in manifest.folders]

    def _compacted(self) -> Manifest:
        manifest = self._manifest()
        folders = list(manifest.folders.items())
        retained = dict(folders[:-COMPACT_AT_FOLDERS])
        candidates = dict(folders[-COMPACT_AT_FOLDERS:])
        generations = set(candidates.values())
        if len(candidates) < COMPACT_AT_FOLDERS or len(generations) > 1:
            return manifest
        merged_df = self._read(replace(manifest, folders=candidates))
        self._commit(
            replace(manifest, folders=retained),
            merged_df,
            generation=generations.pop() + 1,
        )
        return self._compacted()

    def _commit(
        self,
        base: Manifest,
        rows: DataFrame,
        generation: int = 0,
        write: Callable[[str], None] | None = None,
    ) -> DataFrame:
        """Write `rows` to a new directory and publish the next version of `base` with it added.

        `write`, if given, replaces the default writer and receives the directory path.
        """
        schema = base.schema or rows.schema.jsonValue()
        dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromJson(schema)
        }
        if dict(rows.dtypes) != dtypes:
            raise ValueError(f"{self.path} holds {dtypes}, not {dict(rows.dtypes)}")

        version = base.version + 1
        folder = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        metadata_cols = [f"{version}L AS _version"] if base.merge else []
        write = write or partial(self._write, rows.selectExpr(*dtypes, *metadata_cols))
        write(f"{self.path}/{folder}")
        manifest = replace(
            base,
            version=version,
            folders={**base.folders, folder: generation},
            schema=schema,
        )
        self._manifests.publish(f"{version:010d}.json", json.dumps(asdict(manifest)))
        log.info("published %s/%s", self.path, folder)
        return self._read(manifest)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _read(self, manifest: Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not manifest.merge or len(manifest.folders) == 1:
            return self.spark.read.schema(schema).parquet(
                *self._paths(manifest), recursiveFileLookup=True
            )
        columns = schema.fieldNames()
        versioned_df = self.spark.read.schema(schema.add("_version", "long")).parquet(
            *self._paths(manifest)
        )
        agg_exprs = exprs(
            *(f"{aggregate} AS {name}" for name, aggregate in manifest.merge.items())
        )
        keys = [name for name in columns if name not in manifest.merge]
        return versioned_df.groupBy(*keys).agg(*agg_exprs).selectExpr(*columns)


class PartitionedTable(Table):
    """A partitioned Parquet table that lets a batch read and rewrite only the affected partitions.

    `partition` is a non-null integer expression over the columns. It is fixed by the first write.
    """

    def __init__(self, spark: SparkSession, path: str, partition: str):
        super().__init__(spark, path)
        self.partition = self.settings().get("partition", partition)

    def with_partition(self, rows: DataFrame) -> DataFrame:
        """Add the partition value as `_part`, for callers that handle repartitioning themselves.

        DataFrames with this column are appended without a shuffle. Others are rebalanced first.
        """
        return rows.selectExpr("*", f"{self.partition} AS _part")

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct partition values of `rows`, bounded by the table's directory count."""
        return {
            value for (value,) in rows.selectExpr(self.partition).distinct().collect()
        }

    def read_partitions(self, partitions: set[int]) -> DataFrame:
        """Read the given partitions, pruning all other directories."""
        manifest = self._manifest()
        return self._read(
            replace(
                manifest,
                folders=self._partition_folders(manifest, partitions, among=True),
            )
        )

    def replace_partitions(
        self, partitions: set[int], rows: DataFrame, stamp: CommitTag = None
    ) -> DataFrame:
        """Overwrite the given partitions with `rows`."""
        manifest = self._manifest()
        retained = self._partition_folders(manifest, partitions, among=False)
        return self._commit(replace(manifest, folders=retained, stamp=stamp), rows)

    def replace_batched(self, rows: BatchedRows) -> DataFrame:
        """Overwrite the table using Spark's writer, since partitioning the rows requires a shuffle."""
        return self.replace(rows.to_frame())

    def _partition_folders(
        self, manifest: Manifest, partitions: set[int], among: bool
    ) -> dict[str, int]:
        root, folders = Folder(self.spark, self.path), []
        for folder in manifest.folders:
            folders += [folder] if "=" in folder else root.find(f"{folder}/part=*")
        return {
            folder: 0
            for folder in folders
            if (int(folder.partition("=")[2]) in partitions) == among
        }

    def _commit(
        self, base: Manifest, rows: DataFrame, generation: int = 0
    ) -> DataFrame:
        base = replace(base, settings={"partition": self.partition})
        write = (
            partial(self._write, rows)
            if "_part" in rows.columns and not base.merge
            else None
        )
        return super()._commit(base, rows.drop("_part"), generation, write)

    def _write(self, rows: DataFrame, path: str) -> None:
        if "_part" not in rows.columns:
            rows = self.with_partition(rows).hint("rebalance", "_part")
        rows.withColumnRenamed("_part", "part").write.partitionBy("part").parquet(path)


class Warehouse:
    """A namespace of tables and models under one root directory.

    `root` defaults to a new location in the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_shared_folder(spark)

    def create(self) -> None:
        """Create the namespace if it is missing."""
        Folder(self.spark, self.root).create()

    def path(self, name: str) -> str:
        """Return the storage path for `name`."""
        return f"{self.root}/{name}"

    def names(self) -> list[str]:
        """List the names of all stored tables and models."""
        root = Folder(self.spark, self.root)
        manifests = root.find(f"*/{_MANIFESTS}") + root.find(f"*/*/{_MANIFESTS}")
        names = (path.removesuffix(f"/{_MANIFESTS}") for path in manifests)
        return sorted(name for name in names if self.table(name).exists())

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def partitioned(self, name: str, partition: str) -> PartitionedTable:
        """Return a handle to the named table for partitioned writes."""
        return PartitionedTable(self.spark, self.path(name), partition)

    def by_user(self, name: str) -> PartitionedTable:
        """Return a table hash-bucketed by `user_id`. The task count at first write sets the bucket count."""
        return self.partitioned(
            name, f"pmod(xxhash64('bucket', user_id), {task_count(self.spark)})"
        )

    def export(self, name: str, write: Callable[[str], None]) -> str:
        """Replace the unversioned directory `exports/NAME` for downstream systems and return its path.

        `write` populates a staging directory. If it raises, the previous export stays in place.
        On success, the previous export is archived under `exports/_superseded`.
        """
        path = self.path(f"exports/{name}")
        export_id = f"{name}-{uuid.uuid4().hex[:12]}"
        staging = Folder(self.spark, self.path(f"exports/_staging/{export_id}"))
        current = Folder(self.spark, path)
        write(staging.path)
        if current.exists():
            current.move_to(self.path(f"{_SUPERSEDED_EXPORTS}/{export_id}"))
        staging.move_to(path)
        return path

    def superseded(self, keep_versions: int = 1) -> list[str]:
        """List the superseded directories of all tables, plus the archived exports."""
        exports = Folder(self.spark, self.root).find(f"{_SUPERSEDED_EXPORTS}/*")
        table_paths = [
            path
            for name in self.names()
            for path in self.table(name).superseded(keep_versions)
        ]
        return [*table_paths, *map(self.path, exports)]

    def model(self, name: str) -> Table:
        """Return the table that stores the named model's parameters."""
        return self.table(f"models/{name}")
