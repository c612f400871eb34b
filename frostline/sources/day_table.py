"""Archive tables stored as plain Parquet in ``year=YYYY/month=MM/day=DD`` partitions that any engine can read."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from frostline.errors import ScanLimitExceeded, SchemaMismatch, UnfinishedRewrite
from frostline.functions.rows import is_in_values, sum_or_zero
from frostline.functions.time import DAY_COLUMNS
from frostline.operators.schemas import compare_schemas
from frostline.operators.skew import SALT_COLUMN, without_keys
from frostline.plans.windows import DayRange
from frostline.session import durable
from frostline.sources.storage import (
    HIVE_DEFAULT_PARTITION,
    Folder,
    StateLog,
    partition_path_sql,
    list_partition_paths,
    write_files,
)

# A date range, a collection of partition paths, or None for all partitions, including the null-date partition.
DaySelection = DayRange | Collection[str] | None

_DAY_FIELDS = [StructField(name, StringType()) for name in DAY_COLUMNS]
_DAY_PATTERN = "year=*/month=*/day=*"
_DAY_PARTITION_SQL = partition_path_sql(DAY_COLUMNS)


def day_partition_path() -> Column:
    """Return each row's partition path relative to the table root. Rows with a null date share one partition."""
    return F.expr(_DAY_PARTITION_SQL)


def list_day_partitions(df: DataFrame) -> list[str]:
    """Return the distinct day partition paths for the rows in ``df``."""
    return list_partition_paths(df, DAY_COLUMNS)


def _filter_by_days(df: DataFrame, days: DaySelection) -> DataFrame:
    if days is None:
        return df
    return df.filter(
        days.partition_filter()
        if isinstance(days, DayRange)
        else is_in_values(_DAY_PARTITION_SQL, days)
    )


def _with_string_day_fields(schema: StructType) -> StructType:
    data_fields = [
        field for field in schema if field.name not in (*DAY_COLUMNS, SALT_COLUMN)
    ]
    return StructType(data_fields + _DAY_FIELDS).toNullable()


class DayTable:
    """A day-partitioned table. Input rows must already have the partition columns; see ``with_day_columns``.

    Partition columns are always strings, so month '05' keeps its leading zero. A write may add columns, but is
    rejected if it drops a column or changes its type. Rows are shuffled by day unless ``arranged`` indicates that
    the caller has already repartitioned them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, self.path)

    @cached_property
    def _schemas(self) -> StateLog:
        return StateLog(self.spark, f"{self.path}/_schema")

    @cached_property
    def _rewrites(self) -> StateLog:
        return StateLog(self.spark, f"{self.path}/_rewrites")

    def has_rows(self) -> bool:
        return bool(self._folder.glob("year=*"))

    @property
    def schema(self) -> StructType | None:
        """The recorded schema, falling back to one inferred from externally written files; None if neither exists."""
        self._schemas.reload()
        if self._schemas.latest:
            return StructType.fromJson(self._schemas.latest)
        return (
            _with_string_day_fields(self.spark.read.parquet(self.path).schema)
            if self.has_rows()
            else None
        )

    def _locations(self, days: DaySelection) -> list[str]:
        """Return the paths to load, pruned to the months containing ``days`` to avoid listing the whole table."""
        if days is None:
            return [self.path] if self._folder.exists() else []
        months = self._folder.glob("year=*/month=*")
        if isinstance(days, DayRange):
            first_month, last_month = (
                f"year={day.year:04d}/month={day.month:02d}"
                for day in (days.first, days.last)
            )
            return [
                f"{self.path}/{month}"
                for month in months
                if first_month <= month <= last_month
            ]
        selected_months = {partition.rsplit("/", 1)[0] for partition in days}
        return [f"{self.path}/{month}" for month in months if month in selected_months]

    def _load(self, reader: DataFrameReader, days: DaySelection) -> DataFrame:
        self._rewrites.reload()
        if self._rewrites.latest.get("days"):
            raise UnfinishedRewrite(
                f"A rewrite of {self.path} was interrupted; run the job again to finish it"
            )
        return reader.load(self._locations(days))

    def read(
        self,
        days: DaySelection = None,
        *,
        scan_limit: int | None = None,
        skip_damaged: bool = False,
    ) -> DataFrame:
        """Read the selected day partitions, raising ``ScanLimitExceeded`` if they exceed ``scan_limit`` bytes."""
        schema = self.schema
        if schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        if scan_limit is not None:
            scan_bytes = self.files(days).select(sum_or_zero("length")).first()[0]
            if scan_bytes > scan_limit:
                raise ScanLimitExceeded(
                    f"Reading {scan_bytes} bytes of {self.path} is over the limit of {scan_limit}"
                )
        reader = self.spark.read.format("parquet").schema(schema)
        return _filter_by_days(
            self._load(
                reader.options(basePath=self.path, ignoreCorruptFiles=skip_damaged),
                days,
            ),
            days,
        )

    def listing(self, days: DaySelection = None) -> DataFrame:
        """Return a ``binaryFile`` scan of the data files, with partition columns parsed from each path."""
        files_df = self._load(
            self.spark.read.format("binaryFile").option("recursiveFileLookup", "true"),
            days,
        )
        partition_exprs = [
            f"nullif(substring_index(split_part(path, '/', {index}), '=', -1), '{HIVE_DEFAULT_PARTITION}') AS {name}"
            for index, name in enumerate(DAY_COLUMNS, -4)
        ]
        return _filter_by_days(files_df.selectExpr("*", *partition_exprs), days)

    def files(self, days: DaySelection = None) -> DataFrame:
        """Return each data file's ``path``, ``modificationTime``, ``length`` and day without reading its contents."""
        return self.listing(days).drop("content")

    def _prepare_write(self, df: DataFrame) -> None:
        self.recover()
        incoming_schema = _with_string_day_fields(df.schema)
        current_schema = self.schema
        if current_schema is not None:
            breaking_changes = [
                change
                for change in compare_schemas(current_schema, incoming_schema)
                if change.blocks_publish
            ]
            if breaking_changes:
                raise SchemaMismatch(
                    f"Rows do not fit {self.path}: {', '.join(map(str, breaking_changes))}"
                )
        if (
            current_schema is None
            or len(incoming_schema) > len(current_schema)
            or not self._schemas.latest
        ):
            self._schemas.append(incoming_schema.jsonValue())

    def append(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Append rows. Unlike the other write methods, this is not idempotent: rerunning it creates duplicates."""
        self._prepare_write(df)
        write_files(df, self.path, DAY_COLUMNS, append=True, arranged=arranged)

    def replace_days(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite only the day partitions present in ``df``. Intended for loads that contain complete days."""
        self.recover()
        if self.has_rows():
            self.rewrite(list_day_partitions(df), df, arranged=arranged)
        else:
            self.append(df, arranged=arranged)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not already in the target partitions.

        ``df`` must be unique by ``keys``. Key comparison is null-safe.
        """
        self.recover()
        if self.has_rows():
            join_key = F.struct(*keys).alias("_key")
            existing_keys_df = self.read(list_day_partitions(df)).select(join_key)
            df = (
                df.select("*", join_key)
                .join(existing_keys_df, "_key", "left_anti")
                .drop("_key")
            )
        self.append(df)

    def replace_rows(
        self,
        df: DataFrame,
        condition: Column | None = None,
        keys: DataFrame | None = None,
        days: DayRange | None = None,
        *,
        arranged: bool = False,
    ) -> None:
        """Write ``df``, replacing existing rows within ``days`` that satisfy ``condition`` and match a row in ``keys``.

        All other rows are preserved. If nothing matches, as on a batch's first attempt, the write is append-only and
        cannot affect another batch's data in a shared partition.
        """
        self._prepare_write(df)
        condition = (
            F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
        )
        affected_partitions = (
            list_day_partitions(self.read(days).filter(condition))
            if self.has_rows()
            else []
        )
        if affected_partitions and keys is not None:
            existing_keys_df = (
                self.read(affected_partitions)
                .filter(condition)
                .select(*keys.columns, *DAY_COLUMNS)
                .distinct()
            )
            matched_df = durable(existing_keys_df.join(keys, keys.columns, "left_semi"))
            affected_partitions = list_day_partitions(matched_df)
            keys = matched_df.select(*keys.columns).distinct()
        if not affected_partitions:
            self.append(df, arranged=arranged)
            return
        retained_df = self.read(affected_partitions).filter(~condition)
        if keys is not None:
            retained_df = retained_df.unionByName(
                without_keys(self.read(affected_partitions).filter(condition), keys)
            )
        in_affected_partition = is_in_values(_DAY_PARTITION_SQL, affected_partitions)
        self.rewrite(
            affected_partitions,
            df.filter(in_affected_partition).unionByName(
                retained_df, allowMissingColumns=True
            ),
        )
        self.append(df.filter(~in_affected_partition), arranged=arranged)

    def rewrite(
        self,
        partitions: Collection[str],
        df: DataFrame,
        *,
        check: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the given day partitions with ``df``, removing any for which ``df`` has no rows.

        New files are staged, validated by ``check``, and renamed into place. If the renames are interrupted, a later
        run completes them. The old files are kept under ``_replaced``, hidden from readers, to allow a rollback.
        """
        if not partitions:
            return
        self._prepare_write(df)
        run_id = uuid.uuid4().hex
        staging_path = f"{self.path}/_staged/{run_id}"
        write_files(df, staging_path, DAY_COLUMNS, arranged=arranged)
        staged_partitions = Folder(self.spark, staging_path).glob(_DAY_PATTERN)
        if not set(staged_partitions) <= set(partitions):
            raise ValueError(
                f"Rows lie outside the days being rewritten: {sorted(set(staged_partitions) - set(partitions))[:10]}"
            )
        if check is not None:
            check(self.spark.read.schema(self.schema).parquet(staging_path))
        self._rewrites.append(
            {"run": run_id, "days": sorted(partitions), "staged": staged_partitions}
        )
        self.recover()

    def recover(self) -> None:
        """Complete any pending partition renames from the last rewrite."""
        self._rewrites.reload()
        plan = self._rewrites.latest
        if not plan.get("days"):
            return
        run_id = plan["run"]
        pending_partitions = set(
            Folder(self.spark, f"{self.path}/_staged/{run_id}").glob(_DAY_PATTERN)
        )
        committed_partitions = set(plan["staged"]) - pending_partitions
        existing_partitions = set(self._folder.glob(_DAY_PATTERN))
        for partition in plan["days"]:
            if (
                partition in existing_partitions
                and partition not in committed_partitions
            ):
                self._folder.move(partition, f"_replaced/{run_id}/{partition}")
            if partition in pending_partitions:
                self._folder.move(f"_staged/{run_id}/{partition}", partition)
        self._rewrites.append({"run": run_id})
