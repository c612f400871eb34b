"""Folder operations, small JSON records and Parquet writers for any Hadoop-compatible file system.

Output is published by a rename, as with Spark's own committer, and each location is expected to have a single writer
at a time. Nothing in this module deletes or overwrites a file.
"""

from __future__ import annotations

import json
import random
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators.skew import SALT_COLUMN
from frostline.session import write_defaults

# JSON options that preserve microsecond precision and do not depend on the session time zone.
JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Minimum number of write tasks for a hot key; Spark adds more if the data size requires it.
HOT_KEY_FILES = 16

# Placeholder for a null partition value in a partition path.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """A directory with the file operations that the DataFrame API lacks. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}" if name else self.path)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def qualified(self) -> str:
        """Return the fully qualified URI of the folder."""
        return self._files.makeQualified(self._at("")).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a pattern such as ``year=*/month=*``."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._at(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name}")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Never overwrites an existing file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def create_json(self, name: str, record: Any) -> None:
        """Write a record as JSON using ``create``. Timestamps and decimals are serialized as strings."""
        self.create(name, json.dumps(record, default=str).encode())


class StateLog:
    """An append-only log of numbered JSON records. The latest record is the current state of a job or table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self.number = 0
        self.latest: dict[str, Any] = {}
        self.reload()

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"

    def reload(self) -> None:
        """Load the latest record. Numbers are contiguous, so exponential search finds it without listing the folder."""
        number, stride = self.number, 1
        while stride:
            if self._folder.exists(self._name(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        if number > self.number:
            self.number, self.latest = number, self._folder.read_json(
                self._name(number)
            )

    def append(self, record: Mapping[str, Any]) -> None:
        """Append the next record. Fails if another writer has appended one since this log was loaded."""
        self._folder.create_json(self._name(self.number + 1), record)
        self.number += 1
        self.latest = json.loads(json.dumps(record, default=str))


def partition_path_sql(columns: Sequence[str]) -> str:
    """Build a SQL expression for a row's relative partition path. Partition values must not need escaping."""
    return " || '/' || ".join(
        f"'{name}=' || coalesce(string({name}), '{HIVE_DEFAULT_PARTITION}')"
        for name in columns
    )


def decode_file_path(uri: Column | str) -> Column:
    """URL-decode a ``_metadata.file_path`` so that it matches the paths in a file listing."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def extract_partition_path(depth: int) -> Column:
    """Return the relative partition path, ``depth`` levels deep, of a row's source file."""
    return F.substring_index(
        F.substring_index(decode_file_path("_metadata.file_path"), "/", -depth - 1),
        "/",
        depth,
    )


def list_partition_paths(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the sorted, distinct partition paths for the given rows."""
    return sorted(
        row[0]
        for row in rows.select(*columns)
        .distinct()
        .selectExpr(partition_path_sql(columns))
        .collect()
    )


def write_files(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    append: bool = False,
    file_format: str = "parquet",
    arranged: bool = False,
    **options: str,
) -> None:
    """Write rows as a small number of evenly sized files per partition.

    A rebalance hint co-locates each partition's rows and lets Spark split partitions that are too large for one task,
    such as a peak day. Salted hot keys are split at smaller sizes; the salt column is not written. Set
    ``arranged`` if the rows already have the desired distribution.
    """
    if SALT_COLUMN in rows.columns:
        rows = (
            rows.withColumn(SALT_COLUMN, F.col(SALT_COLUMN) % HOT_KEY_FILES)
            .hint("rebalance", *partition_by, SALT_COLUMN)
            .drop(SALT_COLUMN)
        )
    elif partition_by and not arranged:
        rows = rows.hint("rebalance", *partition_by)
    if append:
        # Use a random attempt ID: the committer publishes every finished task in its attempt folder, even a killed job's.
        options["mapreduce.job.application.attempt.id"] = str(
            random.SystemRandom().randrange(1, 2**31)
        )
    writer = (
        rows.write.format(file_format)
        .mode("append" if append else "errorifexists")
        .options(**options)
    )
    with write_defaults(rows.sparkSession):
        (writer.partitionBy(*partition_by) if partition_by else writer).save(path)


def write_once(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: Any
) -> bool:
    """Write a folder atomically unless it already exists, and return whether it was written. See ``write_files``."""
    parent_path, name = path.rstrip("/").rsplit("/", 1)
    parent = Folder(rows.sparkSession, parent_path)
    if parent.exists(name):
        return False
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    write_files(rows, f"{parent_path}/{staging_dir}", partition_by, **options)
    parent.move(staging_dir, name)
    return True


def write_new_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], **options: Any
) -> None:
    """Write each top-level partition atomically, like ``write_once``, leaving existing partitions unchanged."""
    table_folder = Folder(rows.sparkSession, path)
    staging_dir = f"_drafts/{uuid.uuid4().hex}"
    write_files(rows, f"{table_folder.path}/{staging_dir}", partition_by, **options)
    for partition in Folder(
        rows.sparkSession, f"{table_folder.path}/{staging_dir}"
    ).glob(f"{partition_by[0]}=*"):
        if not table_folder.exists(partition):
            table_folder.move(f"{staging_dir}/{partition}", partition)


def stored_once(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write rows with ``write_once`` and read the folder back. After a restart, this returns the first run's rows."""
    write_once(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
