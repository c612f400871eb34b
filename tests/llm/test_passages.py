from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from frostline.llm.passages import (
    remove_spans,
    extend_matches,
    remove_repeated_passages,
    find_repeated_spans,
)
from frostline.llm.suffix_index import SuffixIndex, select_suffixes
from frostline.sources.storage import StateLog
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_text,
    remove_repeated_spans,
)
from tests.support import rows

WINDOW_LENGTH = 40
PASSAGE = generate_text(1, 40)


def make_corpus() -> list[tuple]:
    rng = Random(0)
    long_text = generate_text(2, 15_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 39,
        "b" * 40,
        "c" * 41,
        "xy" * 40_000,
        "\0" * 30 + "q" + "\0" * 30,
    ]
    texts += [
        long_text,
        long_text[32_700:32_900],
        f"<{long_text[70_000:70_040]}>",
        f"<{long_text[80_000:80_039]}>",
    ]
    texts += [
        f"{generate_text(3, 30)} | {generate_text(3, 30)}",
        "é" + generate_text(4, 20) + "é",
        "ĩ" + generate_text(4, 20) + "è",
    ]
    texts += [generate_text(5, 9)[:20], generate_text(5, 9)[20:], generate_text(5, 9)]
    texts += [apply_random_edits(generate_text(6, 100), seed, 4) for seed in range(6)]
    texts += [
        generate_text(n, 9)
        + PASSAGE[(offset := rng.randrange(99)) : offset + rng.randrange(70)]
        for n in range(10, 70)
    ]
    texts += ["".join(rng.choices(["ab" * 9, "a" * 17, "b"], k=20)) for _ in range(20)]
    return [
        *enumerate(texts),
        *[(500, generate_text(7, 20))] * 2,
        (501, generate_text(8, 20)),
        (501, PASSAGE),
        (None, PASSAGE[9:]),
    ]


def assert_spans_match(input_df, spans_df, records):
    reference_results = remove_repeated_spans(
        [text for _, text in records], WINDOW_LENGTH
    )
    expected = [
        (doc_id, len((text or "").encode()), *result)
        for (doc_id, text), result in zip(records, reference_results)
    ]
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept))
        for r in remove_spans(input_df, spans_df).collect()
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_removes_exactly_the_bytes_in_repeated_windows(spark):
    input_df = documents(spark, *make_corpus())
    assert_spans_match(
        input_df, find_repeated_spans(input_df, WINDOW_LENGTH), make_corpus()
    )


def test_incremental_index_matches_across_levels_compacts_and_splits_hot_keys(
    spark, work, as_if_large
):
    records, level_sizes = make_corpus(), []
    for batch in [0, 1, 1, 2, 3, 4]:
        index = SuffixIndex(spark, work, WINDOW_LENGTH, buckets=2)
        index.add(f"batch {batch}", documents(spark, *records[batch::5]))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2], [2, 1], [4], [4, 1]]
    largest_level_dir = Path(
        work, StateLog(spark, f"{work}/_state").latest["levels"][0]["folder"]
    )
    buckets = [
        pq.read_table(file)["head"].to_pylist()
        for file in largest_level_dir.glob("*.parquet")
    ]
    assert len(buckets) == 2 and all(keys == sorted(keys) for keys in buckets)

    input_df = documents(spark, *records)
    assert_spans_match(
        input_df,
        extend_matches(input_df, index.matches(), WINDOW_LENGTH, hot_stretches=3),
        records,
    )
    with pytest.raises(ValueError, match="built for"):
        SuffixIndex(spark, work, 400)


def test_removes_repeated_substrings_meeting_word_or_byte_threshold(spark, as_if_large):
    # Synthetic texts made of random letters and punctuation.
    rng = Random(1)
    fragments = ["a ", "b ", "a ", "é\n", "(", ". ", " ", "ab", "longer "]
    texts = [
        "",
        "x" * 41,
        *["c " * 9] * 9,
        *("".join(rng.choices(fragments, k=40)) for _ in range(150)),
    ]
    expected = [
        {offset for span in spans for offset in range(*span)}
        for spans, _ in remove_repeated_spans(texts, WINDOW_LENGTH)
    ]
    occurrences_by_substring = defaultdict(list)
    for row, text in enumerate(map(str.encode, texts)):
        for first, last in combinations(re.finditer(rb"[a-z\x80-\xff]+|\S", text), 2):
            occurrences_by_substring[text[first.start() : last.end()]].append(
                (row, range(first.start(), last.end()))
            )
    for substring, occurrences in occurrences_by_substring.items():
        if len(occurrences) > 1 and len(substring.split()) >= 6:
            for row, byte_range in occurrences:
                expected[row].update(byte_range)
    input_df = documents(spark, *texts)
    actual = (
        remove_spans(
            input_df,
            find_repeated_spans(input_df, WINDOW_LENGTH, min_words=6, batches=1),
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        {offset for span in row.spans for offset in range(*span)} for row in actual
    ] == expected


def test_each_window_belongs_to_one_segment_and_contains_its_indexed_prefix():
    text = generate_text(9, 12_000).encode()
    next_window = 0
    for start, suffix, end in select_suffixes(text, 400, 100):
        assert start == next_window and end - 400 <= suffix <= start + 300
        next_window = end - 399
    assert next_window == len(text) - 399


def test_preserves_columns_and_character_boundaries_and_drops_only_emptied_rows(spark):
    input_df = documents(
        spark,
        f"1é{PASSAGE}é1",
        f"2ĩ{PASSAGE}è2",
        f" {PASSAGE} ",
        "left alone",
        None,
        "",
    )
    deduplicated_df = remove_repeated_passages(input_df, WINDOW_LENGTH)
    assert deduplicated_df.columns == input_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (0, "11"),
        (1, "22"),
        (3, "left alone"),
        (4, None),
        (5, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            remove_spans(
                documents(spark), find_repeated_spans(documents(spark), batches=2)
            )
        )
        == []
    )
