"""Test token counts and token files against the tokenizer's own output for whole texts."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    corpus,
    make_skewed_corpus,
    sort_rows,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan
from vivier.llm.batches import slice_text_batches
from vivier.llm.pre_tokens import encoder_for, broadcast_tokenizer, get_tokenizer_path
from vivier.llm.range_coder import CorruptBlockError
from vivier.llm.token_counts import count_tokens
from vivier.llm.token_files import read_token_files, write_token_files

# Synthetic fragments that exercise error-prone token boundaries.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85   　.,!#'<|",
    *(
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "word",
        "É",
        "×",
        "é",
        "42",
        "语",
        "😀",
        "<|endoftext|>",
    ),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join)
EDGE_CASE_TEXTS = [
    "it's  a\n\n\n<|endoftext|>\n\nend. ",
    "a <|endoftext|>b",
    "".join(FRAGMENTS),
]


@pytest.fixture(scope="module")
def encoder(spark, tokenizer_path):
    return encoder_for(broadcast_tokenizer(spark, tokenizer_path).value)


@settings(max_examples=1500, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_encoding_by_pre_token_equals_encoding_whole_texts(encoder, library_ids, texts):
    ids, lengths = encoder.encode(pa.array(["skipped", *texts]).slice(1), end_id=0)
    expected = [[*library_ids(text), 0] for text in texts]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_batch_slicing_preserves_all_rows_in_order():
    texts = ["", "x" * 50, "", "ab", "cd", "e" * 9, ""]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})], limit=10))
    assert (
        len(slices) > 1
        and [t for batch in slices for t in batch["text"].to_pylist()] == texts
    )


@pytest.mark.parametrize("max_common", [0, 30, 100_000])
def test_counts_are_exact_regardless_of_broadcast_size(
    spark, tokenizer_path, library_ids, max_common
):
    rows = [*enumerate(EDGE_CASE_TEXTS), *make_edge_case_rows()]
    counts_df = count_tokens(
        with_conflicting_columns(corpus(spark, rows)),
        tokenizer_path,
        max_common=max_common,
    )
    assert sort_rows(counts_df) == sort_rows(
        (row[0], len((row[1] or "").encode()), len(library_ids(row[1]))) for row in rows
    )


def test_token_files_round_trip_all_ids_in_order(
    spark, tmp_path, tokenizer_path, library_ids, as_if_large
):
    rows = [
        *make_edge_case_rows(),
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(200))]),
    ]
    docs = with_conflicting_columns(corpus(spark, rows)).repartition(5)
    write_token_files(docs, str(tmp_path / "ids"), tokenizer_path, end_id=0)
    token_rows = (
        read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    )

    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (row[0], [*library_ids(row[1]), 0]) for row in rows
    )
    non_null_doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in token_rows] == [None, None, *non_null_doc_ids]
    assert [row.n_tokens for row in token_rows] == [len(ids) for _, ids in actual]
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows[:-1]),
    ]
    assert len(list(tmp_path.glob("ids/*.parquet"))) > 1


def test_heavily_duplicated_row_is_encoded_across_tasks(
    spark, tmp_path, tokenizer_path, as_if_large
):
    path = str(tmp_path / "ids")
    write_token_files(make_skewed_corpus(spark, 3200), path, tokenizer_path, end_id=0)
    assert spark.read.parquet(path).filter("array_contains(doc_ids, 0)").count() > 1
    token_rows = read_token_files(spark, path).orderBy("start").collect()
    assert [row.doc_id for row in token_rows] == [*[0] * 1600, *range(1, 3200, 2)]


def test_doc_id_range_read_pushes_down_block_filter(
    spark, tmp_path, tokenizer_path, as_if_large
):
    path = str(tmp_path / "ids")
    docs = corpus(spark, [*map(prose, range(200)), (None, "no ID")])
    write_token_files(docs, path, tokenizer_path, end_id=0)
    all_rows = read_token_files(spark, path).collect()
    for first_id, last_id in ((0, 0), (40, 120), (500, 600)):
        range_df = read_token_files(spark, path, between=(first_id, last_id))
        expected = [
            row for row in all_rows if row.doc_id in range(first_id, last_id + 1)
        ]
        assert sort_rows(range_df) == sort_rows(expected)
    assert "PushedFilters: [IsNotNull(last_id)" in physical_plan(range_df)


def test_read_fails_when_file_is_missing(spark, tmp_path, tokenizer_path, as_if_large):
    path = str(tmp_path / "ids")
    write_token_files(
        corpus(spark, list(map(prose, range(50)))), path, tokenizer_path, end_id=0
    )
    max(tmp_path.glob("ids/*.parquet")).unlink()
    with pytest.raises(CorruptBlockError, match="manifest"):
        read_token_files(spark, path)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_text(spark, tmp_path, tokenizer_path, texts):
    docs = corpus(spark, texts)
    assert sort_rows(count_tokens(docs, tokenizer_path)) == [
        (i, 0, 0) for i in range(len(texts))
    ]
    write_token_files(docs, str(tmp_path / "ids"), tokenizer_path, end_id=7)
    tokens_df = read_token_files(spark, str(tmp_path / "ids"))
    assert sort_rows(tokens_df) == [(i, i, 1, b"\7\0\0\0") for i in range(len(texts))]


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        broadcast_tokenizer(spark, get_tokenizer_path("word_bpe_49k.json"))
