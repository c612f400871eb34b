"""Tables maintained from a change data capture (CDC) stream.

State lives in the table itself rather than in a watermarked state store, so late changes are never dropped. Each
function stores its table and checkpoint under ``root``, processes all available data, and returns the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.time import utc_month
from frostline.jobs.replica import Replica
from frostline.operators.changes import (
    SEQUENCE_COLUMN,
    merge_hourly_metrics,
    compute_capture_lag,
    compute_hourly_metrics,
)
from frostline.session import durable, create_empty_df
from frostline.sources.storage import list_partition_paths
from frostline.sources.versioned import VersionedTables
from frostline.streaming.files import catch_up

_COMMIT_MONTH_COLUMN = "commit_month"


def stream_to_replica(
    changes: DataFrame, key: str, columns: Sequence[str], root: str
) -> DataFrame:
    """Maintain a ``Replica`` of the latest change per key, with a ``row_state`` of live, deleted or purged."""

    def open_replica(spark: SparkSession) -> Replica:
        return Replica(VersionedTables(spark, root), key, columns)

    catch_up(
        changes,
        f"{root}/_checkpoint",
        lambda batch_df, _: open_replica(batch_df.sparkSession).apply(batch_df),
    )
    replica = open_replica(changes.sparkSession)
    return (
        replica.table.read()
        if replica.table.exists()
        else create_empty_df(changes.sparkSession, replica.rows_of(changes).schema)
    )


def _with_commit_month(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumn(_COMMIT_MONTH_COLUMN, F.unix_date(utc_month(time)))


def stream_hourly_metrics(changes: DataFrame, root: str) -> DataFrame:
    """Maintain hourly throughput and capture lag metrics; see ``compute_hourly_metrics``.

    Processed sequence numbers are committed atomically with the metrics, so redelivered changes and replayed batches
    are not double-counted. Both tables are partitioned by commit month, and a batch touches only its own partitions.
    """

    def update_metrics(batch_df: DataFrame, _: int) -> None:
        store = VersionedTables(batch_df.sparkSession, root)
        lag_df = durable(
            _with_commit_month(compute_capture_lag(batch_df), "committed_at")
        )
        months = list_partition_paths(lag_df, [_COMMIT_MONTH_COLUMN])
        metrics = compute_hourly_metrics(lag_df)
        if "metrics" in store:
            min_seq, max_seq = lag_df.select(
                F.min(SEQUENCE_COLUMN), F.max(SEQUENCE_COLUMN)
            ).first()
            processed_df = store.read("counted", months).filter(
                F.col(SEQUENCE_COLUMN).between(min_seq, max_seq)
            )
            lag_df = durable(lag_df.join(processed_df, SEQUENCE_COLUMN, "left_anti"))
            metrics = merge_hourly_metrics(
                store.read("metrics", months)
                .drop(_COMMIT_MONTH_COLUMN)
                .unionByName(compute_hourly_metrics(lag_df))
            )
        store.commit(
            store.replace(
                "metrics",
                _with_commit_month(metrics, "hour_start"),
                months,
                [_COMMIT_MONTH_COLUMN],
            ),
            store.add(
                "counted",
                lag_df.select(SEQUENCE_COLUMN, _COMMIT_MONTH_COLUMN),
                [_COMMIT_MONTH_COLUMN],
            ),
        )

    catch_up(changes, f"{root}/_checkpoint", update_metrics)
    store = VersionedTables(changes.sparkSession, root)
    if "metrics" not in store:
        return compute_hourly_metrics(
            compute_capture_lag(create_empty_df(store.spark, changes.schema))
        )
    store.fold("counted")
    return store.read("metrics").drop(_COMMIT_MONTH_COLUMN)
