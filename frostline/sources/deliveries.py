"""Validate a delivered export against its manifest, so that a partially copied or modified export is never committed.

An export folder contains data files under ``data`` and a ``manifest-files.json`` with one JSON line per file.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.rows import first_matching_label
from frostline.operators.skew import lookup
from frostline.session import durable, create_small_df
from frostline.sources.inventory import list_files
from frostline.sources.storage import Folder, decode_file_path

MANIFEST_FILE = "manifest-files.json"
DATA_DIR = "data"

# A manifest entry as written by the source store: file location, line count and base64-encoded MD5 digest.
MANIFEST_SCHEMA = "dataFileS3Key string, itemCount bigint, md5Checksum string"


def _extract_file_name(path: Column) -> Column:
    return F.regexp_extract(
        F.concat(F.lit("/"), path), f"^.*/{DATA_DIR}/([^/]+)", 1
    ).alias("file")


def _with_export_id(
    df: DataFrame, subpath: str, export_folders: Mapping[str, str]
) -> DataFrame:
    """Add ``export_id`` by matching the part of ``file_path`` before ``subpath`` to an export folder."""
    spark = df.sparkSession
    path = decode_file_path("file_path")
    export_rows = [
        {"export_id": export_id, "folder": Folder(spark, folder).qualified()}
        for export_id, folder in export_folders.items()
    ]
    with_folder_df = df.withColumn(
        "folder", F.regexp_extract(path, f"^(.*)/{subpath}(?:/|$)", 1)
    )
    return lookup(
        with_folder_df,
        create_small_df(spark, export_rows, "export_id string, folder string"),
        ["folder"],
        "inner",
    )


def describe_files(spark: SparkSession, export_folders: Mapping[str, str]) -> DataFrame:
    """Return ``export_id``, ``file``, ``lines`` and ``checksum`` for each data file, given folders keyed by export ID.

    For a truncated or corrupt file, only the lines before the corruption are counted.
    """
    paths = [
        f"{folder}/{DATA_DIR}"
        for folder in export_folders.values()
        if Folder(spark, folder).exists(DATA_DIR)
    ]
    lines_df = spark.read.options(
        recursiveFileLookup="true", ignoreCorruptFiles="true"
    ).text(paths)
    checksum = F.base64(F.unhex(F.md5("content"))).alias("checksum")
    files_df = list_files(spark, *paths).select(
        "_metadata.file_path", _extract_file_name(F.col("path")), checksum
    )
    file_stats_df = _with_export_id(
        files_df.join(
            lines_df.groupBy("_metadata.file_path").count(), "file_path", "left"
        ),
        DATA_DIR,
        export_folders,
    )
    return file_stats_df.groupBy("export_id", "file").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("lines"),
        F.when(F.count("*") == 1, F.max("checksum")).alias("checksum"),
    )


def validate_deliveries(
    spark: SparkSession, export_folders: Mapping[str, str]
) -> DataFrame:
    """Reconcile the files in ``export_folders`` with their manifests, returning one row per declared or found file.

    ``finding`` is the first match among missing, undeclared, count_differs, checksum_differs and ok. An export is
    ``accepted`` if all its files are ok. A malformed manifest line is reported as a missing file with no name.
    """
    paths = [
        f"{folder}/{MANIFEST_FILE}"
        for folder in export_folders.values()
        if Folder(spark, folder).exists(MANIFEST_FILE)
    ]
    manifests_df = spark.read.schema(MANIFEST_SCHEMA).json(paths)
    entry = F.struct("itemCount", "md5Checksum").alias("entry")
    declared_df = manifests_df.select(
        "_metadata.file_path", _extract_file_name(F.col("dataFileS3Key")), entry
    )
    failure_conditions = {
        "missing": F.isnull("lines"),
        "undeclared": F.isnull("entry"),
        "count_differs": F.expr("NOT (entry.itemCount <=> lines)"),
        "checksum_differs": F.expr("(entry.md5Checksum = checksum) IS NOT TRUE"),
    }
    file_status_df = durable(
        _with_export_id(declared_df, MANIFEST_FILE, export_folders)
        .join(describe_files(spark, export_folders), ["export_id", "file"], "full")
        .select(
            "export_id",
            "file",
            F.col("entry.itemCount").alias("declared_lines"),
            F.col("lines").alias("found_lines"),
            first_matching_label(failure_conditions, "ok").alias("finding"),
        )
    )
    export_status_df = file_status_df.groupBy("export_id").agg(
        F.bool_and(F.col("finding") == "ok").alias("accepted")
    )
    return lookup(file_status_df, export_status_df, ["export_id"], "inner")
