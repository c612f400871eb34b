"""Read key-value store exports in their source or landing zone format, and write them to the landing zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from frostline.functions.rows import safe_partition_value
from frostline.operators.items import parse_ion_lines
from frostline.plans.windows import collected_timestamp_to_utc
from frostline.sources.deliveries import DATA_DIR, MANIFEST_FILE
from frostline.sources.storage import JSON_TIMESTAMP_OPTIONS, Folder, write_once

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("export_id", StringType()),
        StructField("export_from", TimestampType()),
        StructField("export_to", TimestampType()),
        StructField("json_line", StringType()),
    ]
)


class ExportFormat(StrEnum):
    """JSON and Ion files contain one raw record per line. Landed files add a line ID and export metadata to each."""

    JSON = "json"
    ION = "ion"
    LANDED = "landed"


@dataclass(frozen=True)
class Export:
    """An export of the changes after ``start`` and up to ``end``. ``start`` is None for a full export."""

    export_id: str
    start: datetime | None
    end: datetime
    folder: str
    file_format: ExportFormat = ExportFormat.JSON

    def has_manifest(self, spark: SparkSession) -> bool:
        return Folder(spark, self.folder).exists(MANIFEST_FILE)

    def read(self, spark: SparkSession) -> DataFrame:
        """Recursively read the lines of all data files in the export folder, compressed or not."""
        data_path = (
            f"{self.folder}/{DATA_DIR}" if self.has_manifest(spark) else self.folder
        )
        if self.file_format == ExportFormat.LANDED:
            return read_landed_lines(spark, data_path)
        lines_df = (
            spark.read.option("recursiveFileLookup", "true")
            .text(data_path)
            .select(
                F.monotonically_increasing_id().alias("line_id"),
                F.lit(self.export_id).alias("export_id"),
                F.lit(self.start).cast("timestamp").alias("export_from"),
                F.lit(self.end).alias("export_to"),
                F.col("value").alias("json_line"),
            )
        )
        return (
            parse_ion_lines(lines_df)
            if self.file_format == ExportFormat.ION
            else lines_df
        )


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read landing zone lines from a folder containing one or more exports."""
    reader = spark.read.schema(LINE_SCHEMA).options(
        recursiveFileLookup="true", mode="FAILFAST", **JSON_TIMESTAMP_OPTIONS
    )
    return reader.json(path)


def write_landing_lines(lines_df: DataFrame, landing_path: str) -> None:
    """Write raw lines as gzipped JSON, partitioned by export, so that they can be reprocessed later."""
    with_partition_df = lines_df.withColumn("export", safe_partition_value("export_id"))
    write_once(
        with_partition_df,
        landing_path,
        ["export"],
        file_format="json",
        arranged=True,
        compression="gzip",
        **JSON_TIMESTAMP_OPTIONS,
    )


def list_landed_exports(lines_df: DataFrame, landing_path: str) -> list[Export]:
    """Return the exports that ``write_landing_lines`` writes for the given lines."""
    export_ranges_df = lines_df.groupBy("export_id").agg(
        F.min("export_from"), F.max("export_to"), safe_partition_value("export_id")
    )
    return [
        Export(
            export_id,
            collected_timestamp_to_utc(start),
            collected_timestamp_to_utc(end),
            f"{landing_path}/export={partition_value}",
            ExportFormat.LANDED,
        )
        for export_id, start, end, partition_value in export_ranges_df.collect()
    ]
