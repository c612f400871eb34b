"""Archive completed documents from a document store."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from frostline.functions.time import with_day_columns
from frostline.operators.documents import (
    ID_COLUMNS,
    get_current_documents,
    decode_records,
)
from frostline.operators.skew import prefilter_by_keys
from frostline.plans.entity import DocumentSchema
from frostline.session import run_concurrently, durable
from frostline.sources.day_table import DayTable
from frostline.sources.storage import Folder, stored_once, write_once


def archive_documents(
    records_df: DataFrame,
    schema: DocumentSchema,
    cutoff: datetime,
    table: DayTable,
    folder: str,
) -> None:
    """Archive the current documents that were completed by the cutoff, as typed rows with their id type and raw JSON.

    Cold versions are selected without their raw JSON, which is then joined back for those rows only. Each is appended
    unless it already exists in its day partition, so other partitions are not read, and a document that changed again
    gets a new row with its later ``log_pos``.

    ``folder`` is specific to this batch. Raw records are written to ``landing``, invalid ones to ``quarantine``
    partitioned by reason, and ``manifest.json`` is written last; if the manifest already exists, the run is a no-op.
    """
    batch_folder = Folder(table.spark, folder)
    if batch_folder.exists("manifest.json"):
        return
    log_pos_observation = Observation()
    landing_df = stored_once(records_df, f"{folder}/landing")
    decoded_df = decode_records(landing_df, schema.fields).withColumn(
        "doc_json", F.expr("if(reason IS NULL, NULL, doc_json)")
    )
    decoded_df = durable(
        decoded_df.observe(log_pos_observation, F.max("log_pos").alias("log_pos"))
    )
    valid_df = decoded_df.filter("reason IS NULL").select(
        *ID_COLUMNS, "op", *schema.columns, "log_pos"
    )
    invalid_df = decoded_df.filter("reason IS NOT NULL").select(
        *records_df.columns, "reason"
    )
    cold_df = durable(get_current_documents(valid_df).filter(schema.is_cold(cutoff)))
    raw_json_df = prefilter_by_keys(
        landing_df.select("log_pos", "doc_json"), cold_df.select("log_pos")
    ).distinct()
    archive_df = with_day_columns(
        cold_df.join(raw_json_df, "log_pos").select(*cold_df.columns, "doc_json"),
        schema.date_column,
    )
    document_id = F.struct(*ID_COLUMNS)
    summary_df = cold_df.agg(
        F.count("*").alias("documents"),
        F.min(document_id).alias("first_id"),
        F.max(document_id).alias("last_id"),
    )
    *_, summary = run_concurrently(
        table.spark,
        [
            partial(table.append_missing, archive_df, [*ID_COLUMNS, "log_pos"]),
            partial(write_once, invalid_df, f"{folder}/quarantine", ["reason"]),
            summary_df.first,
        ],
    )
    batch_folder.create_json(
        "manifest.json",
        {**summary.asDict(recursive=True), **log_pos_observation.get, "cutoff": cutoff},
    )
