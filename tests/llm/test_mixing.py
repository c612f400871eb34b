from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from frostline.llm.mixing import mix_sources, plan_mix
from tests.llm.corpus import documents, generate_text
from tests.support import get_query_plan, rows, values

SOURCES = ["big"] * 300 + ["Z"] * 40 + ["tiny"] * 3 + ["é"] * 60 + [None] * 25
RECORDS = [
    (n, generate_text(n, 5 + n * n % 40), None, source)
    for n, source in enumerate(SOURCES)
]
RECORDS += [
    (900, None, None, "big"),
    (901, " \t", None, "wordless"),
    (None, "no id", None, "Z"),
]


def compute_redistributed_targets(
    sizes: dict, weights: dict, max_copies: float
) -> dict:
    targets = {}
    remaining_budget = sum(sizes.values())
    while pending_sources := sizes.keys() - targets.keys():
        scale = remaining_budget / sum(weights[source] for source in pending_sources)
        capped_targets = {
            name: max_copies * sizes[name]
            for name in pending_sources
            if scale * weights[name] > max_copies * sizes[name]
        }
        targets |= capped_targets or {
            source: scale * weights[source] for source in pending_sources
        }
        remaining_budget -= sum(capped_targets.values())
    return targets


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(documents(spark, *RECORDS), (1, 2, 3))


def test_targets_follow_weights_and_redistribute_excess(plan):
    sizes = Counter()
    for _, text, _, source in RECORDS:
        sizes[source] += len((text or "").split())
    weights = dict(zip(["Z", "big", "tiny", "wordless", "é", None], [1, 2, 3, 1, 2, 3]))
    assert dict(rows(plan, "source", "source_size")) == sizes
    assert dict(rows(plan, "source", "target")) == pytest.approx(
        compute_redistributed_targets(sizes, weights, 3)
    )


def test_sampled_size_per_source_is_within_one_document_of_target(plan):
    by_source = defaultdict(list)
    for row in plan.collect():
        by_source[row.source].append(row)
        assert row.taken == row.size * row.copies and row.copies <= 3
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
    assert sum(map(len, by_source.values())) == len(RECORDS)
    for source_rows in by_source.values():
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_mix_is_independent_of_partitioning(spark, plan, as_if_large, capsys):
    repartitioned_plan = plan_mix(
        documents(spark, *reversed(RECORDS)).repartition(7), (1, 2, 3)
    )
    assert rows(repartitioned_plan) == rows(plan)
    assert "Python" not in get_query_plan(repartitioned_plan, capsys)


def test_upsampling_preserves_columns_and_excludes_unlisted_sources(spark):
    long_text = generate_text(1, 30_000)
    input_df = documents(
        spark,
        (1, long_text, None, "a"),
        (1, long_text, None, "a"),
        (2, long_text, None, "b"),
        (3, long_text, None, None),
    )
    mixed_df = mix_sources(input_df, {"a": 1, "absent": 5})
    assert mixed_df.columns == input_df.columns
    assert rows(mixed_df, "doc_id", "text", "copies") == [(1, long_text, "extra")] * 4


def test_empty_input_returns_no_rows_and_negative_weights_raise(spark):
    assert values(mix_sources(documents(spark), (1, 2, 3)), "doc_id") == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(documents(spark), (1, -1))
