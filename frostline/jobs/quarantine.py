"""Quarantine invalid export lines and reprocess them once a corrected schema can parse them."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.rows import safe_partition_value
from frostline.operators import items
from frostline.plans.entity import ItemSchema
from frostline.session import run_concurrently, durable
from frostline.sources.storage import (
    Folder,
    StateLog,
    stored_once,
    write_files,
    write_new_partitions,
    write_once,
)

QUARANTINE_SCHEMA = (
    "line_id bigint, export_id string, export_from timestamp, export_to timestamp, json_line string, "
    "export string, reason string"
)


def _with_export_partition(df: DataFrame) -> DataFrame:
    return df.withColumn("export", safe_partition_value("export_id"))


def _build_staging_records(judged: DataFrame, schema: ItemSchema) -> DataFrame:
    return _with_export_partition(
        items.get_accepted_records(judged).withColumn(
            "schema_version", F.lit(schema.number)
        )
    )


def set_aside(judged: DataFrame, quarantine: str) -> None:
    """Quarantine the raw lines rejected by ``validate_lines``, by export and reason. Each export is written once."""
    write_new_partitions(
        _with_export_partition(items.get_rejected_lines(judged)),
        quarantine,
        ["export", "reason"],
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Return the quarantined lines with their rejection reasons."""
    return (
        spark.read.schema(QUARANTINE_SCHEMA)
        .parquet(path)
        .select("line_id", "export_id", "reason", "json_line")
    )


def stage_lines(
    lines_df: DataFrame, schema: ItemSchema, staging: str, quarantine: str
) -> None:
    """Decode valid lines into staging and quarantine invalid lines unchanged, partitioned by export and reason.

    An invalid line never fails the job, and reruns skip exports that were already written.
    """
    validated_df = durable(items.validate_lines(lines_df, schema, strict=True))
    write_staging = partial(
        write_new_partitions,
        _build_staging_records(validated_df, schema),
        staging,
        ["export"],
        arranged=True,
    )
    run_concurrently(
        lines_df.sparkSession,
        [write_staging, partial(set_aside, validated_df, quarantine)],
    )


def replay_quarantine(
    spark: SparkSession, quarantine: str, staging: str, schema: ItemSchema
) -> DataFrame:
    """Revalidate quarantined lines against another schema version and stage those that now pass.

    The rest stay quarantined under their new reason. Validation results are saved first, so a retry resumes the same
    replay without losing or duplicating lines. Returns each line's ``line_id``, ``export_id``, ``first_reason`` and new
    ``reason``, plus the staged attributes of released lines.
    """
    quarantine_dir = Folder(spark, quarantine)
    replay_log = StateLog(spark, f"{quarantine}/_replays")
    if not replay_log.latest.get("unfinished"):
        replay_log.append(
            {
                "unfinished": f"_replay-{uuid.uuid4().hex}",
                "exports": quarantine_dir.glob("export=*"),
            }
        )
    run_id = replay_log.latest["unfinished"]
    export_partitions = replay_log.latest["exports"]
    join_keys = ["export_id", "line_id"]
    if quarantine_dir.exists(f"{run_id}/judged"):
        validated_df = spark.read.parquet(f"{quarantine}/{run_id}/judged")
    else:
        lines_df = (
            spark.read.schema(QUARANTINE_SCHEMA)
            .parquet(quarantine)
            .withColumnRenamed("reason", "first_reason")
        )
        results_df = items.validate_lines(
            lines_df, schema, strict=True, keep=["first_reason"]
        )
        validated_df = stored_once(results_df, f"{quarantine}/{run_id}/judged")

    released_df = _build_staging_records(validated_df.drop("first_reason"), schema)

    def read_staging() -> DataFrame:
        return (
            spark.read.schema(released_df.schema)
            .parquet(staging)
            .filter(F.col("schema_version") == schema.number)
        )

    unstaged_df = released_df.join(read_staging(), join_keys, "left_anti").select(
        *released_df.columns
    )
    write_files(unstaged_df, staging, ["export"], append=True)
    write_once(
        _with_export_partition(items.get_rejected_lines(validated_df)),
        f"{quarantine}/{run_id}/kept",
        ["export", "reason"],
    )
    for partition in export_partitions:
        if not quarantine_dir.exists(f"{run_id}/replaced/{partition}"):
            quarantine_dir.move(partition, f"{run_id}/replaced/{partition}")
        if quarantine_dir.exists(f"{run_id}/kept/{partition}"):
            quarantine_dir.move(f"{run_id}/kept/{partition}", partition)
        elif not quarantine_dir.exists(partition):
            # Keep the partition directory so restaging the export does not quarantine its released lines again.
            quarantine_dir.create_json(
                f"{partition}/_released.json", {"schema_version": schema.number}
            )
    replay_log.append({"schema_version": schema.number})
    outcomes_df = validated_df.select("line_id", "export_id", "first_reason", "reason")
    return outcomes_df.join(read_staging(), join_keys, "left").select(
        *outcomes_df.columns, *schema.columns
    )
