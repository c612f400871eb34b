from __future__ import annotations

from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from frostline.llm.queries import vocabulary_file
from frostline.llm.scratch import materialize_to_disk
from frostline.llm.token_files import FileLayout, TokenFiles
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import get_query_plan, rows

_random = Random(0)
TEXTS = EDGE_CASE_TEXTS + [
    "".join(_random.choices("as'  \n é日1.", k=_random.randint(0, 30)))
    for _ in range(500)
]
RECORDS = [
    (None, "no id"),
    *enumerate(TEXTS),
    (999, "a repeat"),
    (999, "a repeat"),
    (999, "another text"),
]


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory, byte_tokenizer):
    output_dir = tmp_path_factory.mktemp("tokens")
    layout = FileLayout(
        request.param, input_bytes_per_file=100_000, row_group_bytes=8_000, page_rows=16
    )
    token_files = TokenFiles(spark, str(output_dir))
    token_files.write(
        materialize_to_disk(documents(spark, *reversed(RECORDS))),
        byte_tokenizer,
        0,
        layout,
    )
    return token_files, output_dir, request.param


@pytest.fixture(scope="module")
def expected(byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in RECORDS
    ]


def test_documents_are_ordered_by_id_and_match_reference_tokenizer(written, expected):
    offsets = accumulate(map(len, expected), initial=0)
    expected_rows = [
        (start, doc_id, len(ids), ids)
        for start, (doc_id, _), ids in zip(offsets, RECORDS, expected)
    ]
    assert (
        rows(written[0].documents(), "start", "doc_id", "n_tokens", "ids")
        == expected_rows
    )


def test_reads_arbitrary_token_spans(written, expected):
    stream = [token for ids in expected for token in ids]
    for start, end in [(0, 1), (7, 90), (len(stream) - 3_000, len(stream) + 5), (9, 9)]:
        span_rows = rows(written[0].span(start, end), "start", "ids")
        assert [token for _, ids in span_rows for token in ids] == stream[start:end]


def test_files_have_configured_encoding_small_row_groups_and_page_indexes(written):
    _, output_dir, encoding = written
    footers = [
        pq.read_metadata(file) for file in Path(output_dir, "tokens").glob("*.parquet")
    ]
    assert len(footers) > 1 and max(footer.num_row_groups for footer in footers) > 1
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert all(
        group.column(1).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    encodings = {name for group in row_groups for name in group.column(4).encodings}
    assert (
        ("RLE_DICTIONARY" in encodings)
        if encoding == "dictionary"
        else encodings == {"DELTA_BINARY_PACKED"}
    )


def test_token_count_query_pushes_down_filter_and_prunes_ids_column(written, capsys):
    plan = get_query_plan(
        written[0].documents().filter("doc_id = 5").select("n_tokens"), capsys
    )
    assert "EqualTo(doc_id,5)" in plan and "ids:array" not in plan


def test_empty_output_is_readable_and_cannot_be_overwritten(
    spark, work, byte_tokenizer
):
    token_files = TokenFiles(spark, work)
    token_files.write(documents(spark), byte_tokenizer, 0)
    assert rows(token_files.documents()) == rows(token_files.span(0, 9)) == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_files.write(documents(spark, "a"), byte_tokenizer, 0)


def test_rejects_lossy_tokenizer(spark, work):
    with pytest.raises(ValueError, match="byte-level"):
        TokenFiles(spark, work).write(
            documents(spark), vocabulary_file("word_bpe_49k.json"), 0
        )
