"""The queue of documents to archive, maintained from the change stream to avoid scanning the document store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.time import utc_date
from frostline.operators.documents import ID_COLUMNS, get_valid_records
from frostline.plans.entity import DocumentSchema
from frostline.session import create_empty_df
from frostline.sources.keyed_table import KeyedTable
from frostline.sources.versioned import VersionedTables
from frostline.streaming.files import catch_up


def stream_document_queue(
    records: DataFrame,
    schema: DocumentSchema,
    retention_days: int,
    today: date,
    root: str,
) -> DataFrame:
    """Upsert all available records and return the finished documents with their ``due_day`` and ``is_due``.

    The underlying table also retains reopened and deleted documents, so a late-arriving record cannot requeue them.
    Each commit records the highest ``log_pos`` applied.
    """

    def open_documents_table(spark: SparkSession) -> KeyedTable:
        return KeyedTable(
            VersionedTables(spark, root), "documents", ID_COLUMNS, ["log_pos"]
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table = open_documents_table(batch_df.sparkSession)
        max_log_pos = F.greatest(
            F.max("log_pos"), F.lit(table.store.progress.get("log_pos")).cast("bigint")
        )
        table.merge(
            get_valid_records(batch_df, schema.retention_fields),
            {"log_pos": batch_df.select(max_log_pos).first()[0]},
        )

    catch_up(records, f"{root}/_checkpoint", upsert_batch)
    table = open_documents_table(records.sparkSession)
    if table.exists():
        documents_df = table.read()
    else:
        documents_df = get_valid_records(
            create_empty_df(records.sparkSession, records.schema),
            schema.retention_fields,
        )
    due_day = F.date_add(utc_date(schema.date_column), retention_days)
    queued_df = (
        documents_df.filter("op != 'delete'").filter(schema.is_finished()).drop("op")
    )
    return queued_df.select(
        *ID_COLUMNS, schema.status_column, schema.date_column, "log_pos"
    ).withColumns({"due_day": due_day, "is_due": due_day <= today})
