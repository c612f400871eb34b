from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frostline.operators import skew
from frostline.operators.skew import (
    find_hot_keys,
    join_skewed,
    lookup,
    prefilter_by_keys,
    spread,
)
from tests.support import rows


@pytest.fixture
def many(spark):
    return spark.range(0, 400, 1, 8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 20 THEN id END AS key", "id"
    )


@pytest.fixture
def one(spark):
    return spark.range(0, 100, 3).selectExpr("int(id) AS key", "-id AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(many, one, as_if_large, how):
    assert rows(lookup(many, one, ["key"], how)) == rows(many.join(one, "key", how))


def test_skew_join_distributes_hot_key_across_partitions(many, one, as_if_large):
    joined_df = join_skewed(many, one, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        len(
            {
                partition_id
                for key, partition_id in rows(joined_df, "key", "task")
                if key == 0
            }
        )
        > 1
    )


def test_only_high_frequency_keys_are_detected_as_hot(many, as_if_large):
    assert rows(many.filter(find_hot_keys(many, ["key"])).select("key").distinct()) == [
        (None,),
        (0,),
    ]
    assert find_hot_keys(many, ["id"]) is None


@pytest.mark.parametrize(("size", "tasks"), [(10, 1), (100_000, 4), (10**10, 1)])
def test_repartitions_only_medium_sized_input(spark, size, tasks):
    assert spread(spark.range(0, size, 1, 1)).rdd.getNumPartitions() == tasks


@pytest.mark.parametrize("step", [1_000, 4])
def test_prefilter_on_large_input_keeps_all_keys_with_few_false_positives(spark, step):
    lines_df, keys_df = (
        spark.range(0, 1_000_000, stride).selectExpr("md5(string(id)) AS key")
        for stride in (1, step)
    )
    filtered_df = prefilter_by_keys(lines_df, keys_df)
    assert keys_df.join(filtered_df, "key", "left_anti").isEmpty()
    assert filtered_df.count() < keys_df.count() + 8_000


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_FILTER_WORDS", 2)
    keys_df = spark.range(500)
    assert keys_df.filter(skew.build_bloom_filter(keys_df)(F.col("id"))).count() == 500


def test_prefilter_computes_key_range_using_input_column_type(spark, as_if_large):
    string_keys_df = spark.range(9, 12).selectExpr("string(id) AS id")
    assert rows(prefilter_by_keys(spark.range(20), string_keys_df)) == [
        (9,),
        (10,),
        (11,),
    ]
