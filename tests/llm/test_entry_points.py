"""Test the digests computed by the query entry points, and the end-to-end pipeline."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    corpus,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_df
from vivier.llm import queries
from vivier.scratch import stage

BENCHMARK_ITEMS = {9: prose(900, 20), 10: prose(901, 5)}
# The token is a fake test credential.
SPECIAL_TEXT = (
    f'é token = "{"0f1e2d3c4b5a6978" * 2}" {BENCHMARK_ITEMS[9]} {BENCHMARK_ITEMS[10]}'
)


def write_data_dir(spark, base_dir, rows: list) -> str:
    items = [
        {"item_id": item_id, "text": text} for item_id, text in BENCHMARK_ITEMS.items()
    ]
    with_conflicting_columns(corpus(spark, rows)).write.parquet(
        f"{base_dir}/documents.parquet"
    )
    make_df(spark, "item_id long, text string", items).write.parquet(
        f"{base_dir}/benchmark.parquet"
    )
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{base_dir}/labels.parquet"
    )
    return str(base_dir)


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Return a function that runs a query on a null text and ``SPECIAL_TEXT``, omitting the ID."""
    sf_dir = write_data_dir(
        spark, tmp_path_factory.mktemp("corpus"), [None, SPECIAL_TEXT]
    )
    return lambda query: [
        row[1:] for row in query(spark, sf_dir).orderBy("doc_id").collect()
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_secrets_are_sorted_by_start_and_kind(answers):
    pattern_spans = "assign:2:43,hex:11:43"
    assert answers(queries.secret_findings) == [
        (0, 0, 0, sha256(""), ""),
        (1, 0, 1, sha256(pattern_spans), f"{pattern_spans},entropy_hex:11:43"),
    ]


def test_assignment_span_starts_at_name_and_requires_valid_value(spark, tmp_path):
    # These are fake test credentials.
    cases = {
        "😀 PassWord' : '12345678'": (1, 0, 0, "assign:2:23"),
        "password = 1234567": (0, 0, 0, ""),
        "token=token: 12345678 secret=12345678": (1, 0, 0, "assign:22:37"),
        f"AKIA{'A' * 12}TOKEN={'0' * 32}": (
            1,
            1,
            1,
            "access:0:21,assign:16:54,hex:22:54",
        ),
        f"{'0' * 31}apikey=AKIA{'A' * 12}": (
            1,
            1,
            1,
            "hex:0:32,assign:31:54,access:38:54",
        ),
    }
    findings_df = queries.secret_findings(
        spark, write_data_dir(spark, tmp_path, list(cases))
    )
    assert [row[1:] for row in findings_df.orderBy("doc_id").collect()] == [
        (*counts, sha256(spans), spans) for *counts, spans in cases.values()
    ]


def test_benchmark_item_ids_are_sorted_lexicographically(answers):
    assert answers(queries.benchmark_overlap) == [
        (0, 0, 0, sha256(""), False),
        (28, 25, 2, sha256("10,9"), True),
    ]


def test_sizes_and_checksums_use_utf8_bytes(answers):
    text_bytes = SPECIAL_TEXT.encode()
    actual = [row[:3] for row in answers(queries.shard_assignments)]
    assert actual == [
        (1, 0, "key"),
        (len(text_bytes) + 1, zlib.crc32(text_bytes), "key"),
    ]


def test_token_counts_and_checksums_match_reference_tokenizer(answers, library_ids):
    token_ids = np.array([*library_ids(SPECIAL_TEXT), 0], "<u4")
    assert answers(queries.token_counts) == [
        (0, 0, False),
        (len(SPECIAL_TEXT.encode()), len(token_ids) - 1, False),
    ]
    assert answers(queries.token_file_round_trip) == [
        (0, 1, zlib.crc32(bytes(4))),
        (1, len(token_ids), zlib.crc32(token_ids)),
    ]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.quality_verdicts, (0, 0, 0, 0, 0, True, False, None)),
        (queries.source_mix, (0, 29, 43.5, 0)),
        (queries.near_duplicates, ("0" * 16, 0)),
        (queries.pseudonymized_documents, (None, 0, [])),
        (queries.quality_scores, (0.0, False)),
    ],
)
def test_queries_handle_null_text(answers, query, expected):
    assert answers(query)[0][: len(expected)] == expected


def test_each_stage_drops_its_injected_bad_rows_and_keeps_clean_rows(spark, tmp_path):
    clean_rows = [(idx, prose(100 + idx), f"source {idx % 4}") for idx in range(120)]
    bad_rows_by_stage = [
        [(200 + idx, junk(idx), "source 0") for idx in range(30)],
        [
            (300 + idx, clean_rows[idx % 2][1].replace(" ", "  "), "source 1")
            for idx in range(40)
        ],
        [(400, f"{prose(400)} {BENCHMARK_ITEMS[9]}", "source 2")],
    ]
    sf_dir = write_data_dir(
        spark,
        tmp_path,
        [*clean_rows, *sum(bad_rows_by_stage, []), *make_edge_case_rows()],
    )

    stage_dfs = [queries.read_corpus(spark, sf_dir)]
    for name, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], sf_dir), name))
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]

    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs)
    for bad_rows, input_ids, output_ids in zip(
        bad_rows_by_stage, id_counts, id_counts[1:]
    ):
        assert all(row[0] in input_ids and row[0] not in output_ids for row in bad_rows)
        assert all(row[0] in output_ids for row in clean_rows)
    assert set(id_counts[4]) <= set(id_counts[3]) and max(id_counts[4].values()) >= 2
    assert id_counts[5] == id_counts[4]
    assert_conflicting_columns_preserved(stage_dfs[-1], "shard", "slot")


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()


def test_cli_writes_sharded_training_mix(spark, tmp_path):
    sf_dir = write_data_dir(spark, tmp_path, [prose(seed) for seed in range(40)])
    corpus_pipeline.main([sf_dir, f"{sf_dir}/shards"])
    assert spark.read.parquet(f"{sf_dir}/shards").count() == 60
    assert len(list(tmp_path.glob("shards/shard=*"))) > 8
