from __future__ import annotations

from pyspark.sql import functions as F

from frostline.llm.samples import bounded_sample
from frostline.llm.scratch import materialize_to_disk
from frostline.llm.tasks import estimate_task_count
from frostline.session import durable
from tests.support import rows


def test_task_count_uses_file_size_and_ignores_join_estimates(spark):
    df = materialize_to_disk(spark.range(100_000).select(F.xxhash64("id").alias("id")))
    assert 80 <= estimate_task_count(df, 10_000) <= 85
    assert (
        estimate_task_count(df, 1 << 30),
        estimate_task_count(materialize_to_disk(spark.range(1)), 1 << 30),
    ) == (4, 1)
    assert estimate_task_count(durable(df.join(df, "id")), 10_000) == 4


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        rows(bounded_sample(spark.range(0, 50_000, 1, n), F.col("id"), 100, 50_000))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 100
