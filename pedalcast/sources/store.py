"""Versioned Parquet tables with atomic multi-table commits.

Spark's overwrite modes delete before they write, so a job that fails midway leaves a corrupt table.
Here new rows always go to a new folder, and a small versioned JSON manifest, published last, lists the
folders that make up each table. Readers see the last published version even if a writer fails, and
nothing is ever deleted. A store supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pedalcast.functions.clock import week_start_column
from pedalcast.runtime import run_concurrently
from pedalcast.sources.files import HadoopFolder

# Tables are read and overwritten by partition. Most partitions are weekly, keyed by their Monday's date.
PartitionKey = date | str
DEFAULT_PARTITION = "all"

# A partition that exceeds this many folders is compacted, which bounds the size of the manifest.
MAX_FOLDERS_PER_PARTITION = 8


@dataclass(frozen=True)
class Snapshot:
    """One version of a store: its tables and the metadata (``notes``) committed with them."""

    spark: SparkSession
    folder: str
    version: int
    tables: dict[str, dict]
    notes: dict

    def read(
        self, name: str, partitions: Iterable[PartitionKey] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        if name not in self.tables:
            raise FileNotFoundError(f"No table '{name}' is stored in {self.folder}.")
        return _read_folders(
            self.spark,
            self.paths(name, partitions),
            StructType.fromJson(self.tables[name]["schema"]),
        )

    def read_like(
        self,
        name: str,
        template_df: DataFrame,
        partitions: Iterable[PartitionKey] | None = None,
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist."""
        return (
            self.read(name, partitions)
            if name in self.tables
            else template_df.filter("false")
        )

    def parts(self, name: str) -> list[str]:
        return sorted(self.tables[name]["parts"]) if name in self.tables else []

    def paths(
        self, name: str, partitions: Iterable[PartitionKey] | None = None
    ) -> list[str]:
        """Return the paths of a table's Parquet folders, for use by external readers."""
        partition_paths = self.tables[name]["parts"]
        partition_keys = partition_paths if partitions is None else map(str, partitions)
        return [
            f"{self.folder}/{path}"
            for key in partition_keys
            for path in partition_paths.get(key, [])
        ]


class Commit:
    """Staged changes from the ``base`` snapshot to the next version. The writes run concurrently."""

    def __init__(self, base: Snapshot, keep_previous: bool):
        self.base = base
        self.tables = copy.deepcopy(base.tables) if keep_previous else {}
        self.notes = copy.deepcopy(base.notes) if keep_previous else {}
        self._writes = []

    def replace(
        self, name: str, df: DataFrame, part: PartitionKey = DEFAULT_PARTITION
    ) -> None:
        """Overwrite an unpartitioned table, or a single partition of a table, with ``df``."""
        self._add(name, df, part=str(part), by_week=None, append=False)

    def replace_weeks(
        self, name: str, df: DataFrame, time_col: str = "hour_ts"
    ) -> None:
        """Overwrite only the weekly partitions present in ``df``, as derived from ``time_col``."""
        self._add(name, df, part=None, by_week=time_col, append=False)

    def append(
        self,
        name: str,
        df: DataFrame,
        time_col: str | None = None,
        merge: Callable | None = None,
    ) -> None:
        """Append ``df``, partitioned by the week of ``time_col`` if given. Existing rows are preserved.

        When a partition is compacted, ``merge`` may combine its rows in any way that is transparent to readers.
        """
        self._add(
            name, df, part=DEFAULT_PARTITION, by_week=time_col, append=True, merge=merge
        )

    def add_files(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Stage a call to ``write_fn`` on a new folder, and return that folder's path relative to the store."""
        path = self._new_path(name)
        self._writes.append(partial(write_fn, f"{self.base.folder}/{path}"))
        return path

    def write(self) -> None:
        run_concurrently(self.base.spark, *self._writes)

    def _new_path(self, name: str) -> str:
        return f"{name}/v{self.base.version + 1}-{uuid.uuid4().hex[:12]}"

    def _add(self, name: str, df: DataFrame, **write_options) -> None:
        table = self.tables.setdefault(name, {"parts": {}})
        table["schema"] = df.schema.jsonValue()
        self._writes.append(
            partial(self._write, table["parts"], name, df, **write_options)
        )

    def _write(
        self,
        partition_paths: dict,
        name: str,
        df: DataFrame,
        part: str,
        by_week: str | None,
        append: bool,
        merge=None,
    ) -> None:
        path = self._new_path(name)
        output_path = f"{self.base.folder}/{path}"
        if by_week is None:
            df.write.parquet(output_path)
            written_paths = {part: path}
        else:
            df.withColumn("week", week_start_column(by_week)).write.partitionBy(
                "week"
            ).parquet(output_path)
            folders = HadoopFolder(self.base.spark, output_path).names()
            written_paths = {
                folder.removeprefix("week="): f"{path}/{folder}" for folder in folders
            }
        for key, folder in written_paths.items():
            partition_paths[key] = (
                [*partition_paths.get(key, []), folder] if append else [folder]
            )
            if len(partition_paths[key]) > MAX_FOLDERS_PER_PARTITION:
                partition_paths[key] = self._compacted(
                    name, partition_paths[key], df.schema, merge
                )

    def _compacted(
        self, name: str, paths: list[str], schema: StructType, merge: Callable | None
    ) -> list[str]:
        """Compact the newest folders into one and return the updated paths.

        The last two folders are always merged. An older folder is included only if it is no larger than
        all newer folders combined.
        """
        folders = [f"{self.base.folder}/{path}" for path in paths]
        sizes = [HadoopFolder(self.base.spark, folder).size() for folder in folders]
        start_index = len(paths) - 2
        while start_index > 0 and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        df = _read_folders(self.base.spark, folders[start_index:], schema)
        path = self._new_path(name)
        (merge(df) if merge else df).hint("rebalance").write.parquet(
            f"{self.base.folder}/{path}"
        )
        return [*paths[:start_index], path]


class TableStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._versions = HadoopFolder(spark, f"{folder}/versions")

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. A store with no commits is empty and has version 0."""
        version = self._latest_version()
        manifest = (
            json.loads(self._versions.read_text(_version_file_name(version)))
            if version
            else {"tables": {}, "notes": {}}
        )
        return Snapshot(self.spark, self.folder, version, **manifest)

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    @contextmanager
    def commit(self, keep_previous: bool = True) -> Iterator[Commit]:
        """Stage changes, then write them and publish atomically. Nothing is published if an error occurs."""
        commit = Commit(self.snapshot(), keep_previous)
        yield commit
        commit.write()
        if (commit.tables, commit.notes) != (commit.base.tables, commit.base.notes):
            manifest_json = json.dumps(
                {"tables": commit.tables, "notes": commit.notes}, indent=1
            )
            self._versions.publish_text(
                _version_file_name(commit.base.version + 1), manifest_json
            )

    def superseded_folders(self) -> list[str]:
        """Return the table folders not referenced by the latest version, for cleanup by a retention policy.

        The result includes the unpublished folders of any in-progress commit.
        """
        snapshot, unreferenced_paths = self.snapshot(), []
        for name in snapshot.tables:
            referenced_paths = set(snapshot.paths(name))
            for output_path in self._subfolders(f"{self.folder}/{name}"):
                if any(path.startswith(f"{output_path}/") for path in referenced_paths):
                    unreferenced_paths += [
                        week_path
                        for week_path in self._subfolders(output_path)
                        if week_path not in referenced_paths
                    ]
                elif output_path not in referenced_paths:
                    unreferenced_paths.append(output_path)
        return unreferenced_paths

    def _subfolders(self, path: str) -> list[str]:
        return [f"{path}/{name}" for name in HadoopFolder(self.spark, path).names()]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no full listing is needed."""
        latest, step = 0, 1
        while step:
            if self._versions.has(_version_file_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _read_folders(
    spark: SparkSession, folders: list[str], schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"
