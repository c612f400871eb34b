"""Parquet tables with atomic commits, for clusters that have no table format installed.

A write stages whole partitions in a new folder. They become visible once a small JSON commit record, the next version,
references them; a job that fails before then leaves the previous version intact. Commit records track partitions
rather than files, and no file is ever modified or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostline.errors import ArchiveError
from frostline.functions.rows import union_by_name
from frostline.operators.skew import lookup, without_keys
from frostline.session import run_concurrently, create_empty_df
from frostline.sources.storage import (
    Folder,
    StateLog,
    extract_partition_path,
    write_files,
)

# Partition column that identifies the folder written for each commit.
COMMIT_COLUMN = "frostline_commit"


@dataclass(frozen=True)
class TableVersion:
    """A committed or staged snapshot of a table.

    ``partitions`` maps each partition's relative path to the folders that contain it; an unpartitioned table has the
    single partition ''. ``deleted`` references the keys soft-deleted by an in-progress purge.
    """

    name: str
    schema: dict[str, Any]
    partition_by: Sequence[str] = ()
    partitions: Mapping[str, Sequence[str]] = field(default_factory=dict)
    deleted: Sequence[Mapping[str, Any]] = ()

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        names = self.partitions if partitions is None else partitions
        return [
            f"{folder}/{name}".rstrip("/")
            for name in names
            for folder in self.partitions.get(name, ())
        ]


def _discover_partitions(folder: Folder, columns: Sequence[str]) -> list[str]:
    return folder.glob("/".join(f"{name}=*" for name in columns)) if columns else [""]


class VersionedTables:
    """A set of tables committed atomically, along with the progress of the job that writes them.

    ``base`` maps table names to existing Parquet folders whose partitions form the initial version. These folders are
    never modified, so a large table becomes writable without being copied. Without a ``root`` the store is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        base: Mapping[str, str] | None = None,
        schemas: Mapping[str, StructType] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root and Folder(spark, root).qualified()
        self._commits = root and StateLog(spark, f"{root}/_versions")
        self._base = dict(base or {})
        self._schemas = dict(schemas or {})
        self._base_versions: dict[str, TableVersion] = {}
        self._last_read: dict[str, tuple[TableVersion, DataFrame]] = {}

    def _committed(self, section: str) -> dict[str, Any]:
        return self._commits.latest.get(section, {}) if self._commits else {}

    @property
    def progress(self) -> dict[str, Any]:
        """The progress values accumulated across all commits."""
        return self._committed("progress")

    def __contains__(self, table: str) -> bool:
        return table in self._committed("tables") or table in self._base

    def version(self, table: str) -> TableVersion:
        if table in self._committed("tables"):
            return TableVersion(**self._committed("tables")[table])
        if table not in self._base_versions:
            base, columns = Folder(self.spark, self._base[table]), []
            while partition_dirs := base.glob("/".join(["*=*"] * (len(columns) + 1))):
                columns = [
                    segment.split("=")[0] for segment in partition_dirs[0].split("/")
                ]
            schema = (
                self._schemas.get(table) or self.spark.read.parquet(base.path).schema
            )
            columns = columns if set(columns) <= set(schema.names) else []
            partitions = {
                name: [base.path] for name in _discover_partitions(base, columns)
            }
            self._base_versions[table] = TableVersion(
                table, schema.jsonValue(), columns, partitions
            )
        return self._base_versions[table]

    def _stored(
        self,
        version: TableVersion,
        partitions: Collection[str] | None,
        *columns: Column | str,
    ) -> DataFrame:
        """Read the given columns from the version's data files, including soft-deleted rows."""
        paths = version.paths(partitions)
        table_root = f"{self.root}/{version.name}"
        paths_by_root = {
            table_root: [path for path in paths if path.startswith(f"{table_root}/")]
        }
        if base_paths := [
            path for path in paths if not path.startswith(f"{table_root}/")
        ]:
            paths_by_root[self._base[version.name]] = base_paths

        def read_paths(root: str, subdirs: list[str]) -> DataFrame:
            reader = self.spark.read.schema(StructType.fromJson(version.schema))
            return (
                reader.option("basePath", root)
                if version.partition_by and subdirs
                else reader
            ).parquet(*subdirs)

        return union_by_name(
            read_paths(*item).select(*columns)
            for item in paths_by_root.items()
            if item[1] or not paths
        )

    def _deleted_keys(self, version: TableVersion) -> Iterator[DataFrame]:
        for purge in version.deleted:
            keys = self.spark.read.parquet(purge["keys"]).filter(
                f"batch_start <= {purge['done_through']}"
            )
            yield keys.drop("batch_start").toDF(*purge["columns"])

    def _scan(
        self, version: TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        df = self._stored(
            version,
            partitions,
            *(f"`{column['name']}`" for column in version.schema["fields"]),
        )
        return reduce(without_keys, self._deleted_keys(version), df)

    def read(
        self, table: str | TableVersion, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read an immutable snapshot of the latest commit or a staged version, optionally limited to ``partitions``."""
        version = self.version(table) if isinstance(table, str) else table
        if partitions is not None:
            return self._scan(version, partitions)
        if (
            version.name not in self._last_read
            or self._last_read[version.name][0] != version
        ):
            self._last_read[version.name] = version, self._scan(version)
        return self._last_read[version.name][1]

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        return (
            self.read(table) if table in self else create_empty_df(self.spark, schema)
        )

    def _new_folder(self, table: str) -> str:
        if self.root is None:
            raise ArchiveError(f"{table} was opened read-only")
        return f"{self.root}/{table}/{COMMIT_COLUMN}=c{uuid.uuid4().hex}"

    def replace(
        self,
        table: str,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> TableVersion:
        """Stage dropping ``partitions`` (default: all) and adding ``df``. ``partition_by`` applies to new tables."""
        if table not in self:
            version = TableVersion(
                table, df.schema.toNullable().jsonValue(), list(partition_by)
            )
        else:
            if partitions is not None:
                # Apply pending deletes first so that an interrupted purge cannot mask a reinserted key.
                self.finish_deletes(table)
            version = self.version(table)
        return self._written(
            version, df, version.partitions if partitions is None else partitions
        )

    def _written(
        self, version: TableVersion, df: DataFrame, dropped_partitions: Collection[str]
    ) -> TableVersion:
        folder = self._new_folder(version.name)
        write_files(
            df.to(StructType.fromJson(version.schema).toNullable()),
            folder,
            version.partition_by,
        )
        written = _discover_partitions(Folder(self.spark, folder), version.partition_by)
        retained = {
            name: version.partitions[name]
            for name in sorted(version.partitions.keys() - set(dropped_partitions))
        }
        return replace(
            version,
            partitions=retained
            | {name: [*retained.get(name, ()), folder] for name in written},
            deleted=(),
        )

    def add(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> TableVersion:
        """Stage an append without rewriting existing data."""
        return self.replace(table, df, (), partition_by)

    def commit(
        self, *versions: TableVersion, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit staged versions, at most one per table, together with the job's progress."""
        tables = self._committed("tables") | {
            version.name: asdict(version) for version in versions
        }
        self._commits.append(
            {"tables": tables, "progress": {**self.progress, **(progress or {})}}
        )

    def fold(self, table: str, max_folders: int = 32) -> None:
        """Compact only the partitions that appends have fragmented across more than ``max_folders`` folders."""
        if fragmented := [
            name
            for name, folders in self.version(table).partitions.items()
            if len(folders) > max_folders
        ]:
            self.commit(self.replace(table, self.read(table, fragmented), fragmented))

    def delete_in_batches(
        self,
        keys: DataFrame,
        key_columns: Mapping[str, Sequence[str]],
        batches: Iterable[tuple[int, Mapping[str, Any]]],
    ) -> None:
        """Delete ``keys``, which must include ``batch_start``, from each table, matching on its ``key_columns``.

        The keys are written once. Each ``(batch_start, progress)`` pair in ``batches`` is then a metadata-only commit
        that runs no Spark job; readers filter out the keys up to that batch. Data files are rewritten once, at the end.
        """
        folder = self._new_folder("_deleted_keys")
        initial_versions = [self.version(table) for table in key_columns]
        write_files(keys, folder)
        for done_through, progress in batches:
            purge = {"keys": folder, "done_through": done_through}
            versions = (
                replace(
                    v, deleted=[*v.deleted, {**purge, "columns": key_columns[v.name]}]
                )
                for v in initial_versions
            )
            self.commit(*versions, progress=progress)
        self.finish_deletes(*key_columns)

    def finish_deletes(self, *tables: str) -> None:
        """Rewrite the partitions that contain soft-deleted keys. Query results are unchanged."""

        def apply_deletes(version: TableVersion) -> TableVersion:
            affected_partitions = [""]
            if version.partition_by:
                keys = union_by_name(self._deleted_keys(version))
                partition_path = extract_partition_path(len(version.partition_by))
                key_locations = self._stored(
                    version, None, *keys.columns, partition_path.alias("_partition")
                )
                affected_df = (
                    lookup(key_locations, keys, keys.columns, "left_semi")
                    .select("_partition")
                    .distinct()
                )
                affected_partitions = [name for (name,) in affected_df.collect()]
            return self._written(
                version, self._scan(version, affected_partitions), affected_partitions
            )

        if tasks := [
            partial(apply_deletes, version)
            for version in map(self.version, tables)
            if version.deleted
        ]:
            self.commit(*run_concurrently(self.spark, tasks))
