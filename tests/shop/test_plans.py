"""Check the physical plan properties that queries need to scale to large tables."""

from __future__ import annotations

import re

from frostline.shop.changes.queries import cdc_current_state, cdc_version_history
from frostline.shop.keyvalue.queries import kv_decode_all_types
from frostline.shop.purges.queries import keyset_page
from frostline.shop.quality.queries import missing_archive_keys
from frostline.shop.reports.queries import (
    add_canonical_envelope,
    get_customer_history,
    build_day_status_report,
)
from tests.support import get_query_plan


def test_day_report_prunes_partitions_and_columns(spark, odd_dir, capsys):
    plan = get_query_plan(build_day_status_report(spark, odd_dir), capsys)
    assert re.search(r"PartitionFilters: .*2024-11-14", plan)
    assert "ReadSchema: struct<status:string,amount:decimal(18,2)>" in plan


def test_customer_lookup_pushes_down_filters_and_avoids_shuffle(spark, odd_dir, capsys):
    plan = get_query_plan(get_customer_history(spark, odd_dir), capsys)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(closed_at_utc.*EqualTo\(customer_id,C-700\)",
        plan,
    )
    assert "Exchange" not in plan


def test_missing_key_check_reads_only_archive_key_and_date_columns(
    spark, odd_dir, capsys
):
    plan = get_query_plan(missing_archive_keys(spark, odd_dir), capsys)
    assert "ReadSchema: struct<order_id:string,closed_at_utc:timestamp>" in plan


def test_keyset_page_uses_top_k_instead_of_full_sort(spark, odd_dir, capsys):
    assert "TakeOrderedAndProject" in get_query_plan(
        keyset_page(spark, odd_dir), capsys
    )


def test_cdc_current_state_uses_partial_aggregation_before_shuffle(
    spark, odd_dir, capsys
):
    assert "partial_max_by" in get_query_plan(cdc_current_state(spark, odd_dir), capsys)


def test_hot_key_history_window_is_partitioned_by_key_and_range(
    spark, odd_dir, as_if_large, capsys
):
    plan = get_query_plan(cdc_version_history(spark, odd_dir), capsys)
    assert re.search(r"hashpartitioning\(_key#\d+, _range#\d+", plan)
    assert "SinglePartition" not in plan


def test_small_log_uses_broadcast_join(spark, odd_dir, capsys):
    assert "BroadcastHashJoin" in get_query_plan(
        add_canonical_envelope(spark, odd_dir), capsys
    )


def test_large_log_uses_salted_join(spark, odd_dir, as_if_large, capsys):
    plan = get_query_plan(add_canonical_envelope(spark, odd_dir), capsys)
    assert "Broadcast" not in plan and "_salt" in plan


def test_json_is_parsed_once_with_python_udf_only_as_fallback(spark, odd_dir, capsys):
    plan = get_query_plan(kv_decode_all_types(spark, odd_dir), capsys)
    assert plan.count("parseJson") == 1
    assert len(re.findall(r"\(\d+\) \w*Python", plan)) == 1
    assert re.search(r"parse_refused_json\(CASE WHEN \(isnull\(_pair", plan)
