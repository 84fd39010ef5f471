"""Test per-document queries and pipeline stages on nulls, duplicates, conflicting column names and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from ledgerloom.llm import queries
from tests.helpers import collect_records, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import get_sequence_lengths

PER_DOCUMENT_QUERIES = [
    queries.quality_rules,
    queries.sequence_packing,
    queries.secret_scan,
    queries.source_mix,
    queries.token_counts,
    queries.toxicity,
    queries.line_dedup,
    queries.perplexity_filter,
    queries.jaccard_components,
]
ALL_NULL_ROW = dict.fromkeys(["doc_id", "text", "lang", "source", "n_chars"])
TABLES = {
    "empty": [],
    "null": [ALL_NULL_ROW, ALL_NULL_ROW],
    "odd": [
        *EDGE_CASE_TEXTS,
        ALL_NULL_ROW,
        ALL_NULL_ROW | {"text": generate_text(1, 40)},
        ALL_NULL_ROW | {"text": generate_text(2, 40)},
        *[{"doc_id": 100, "text": generate_text(3, 40)}] * 3,
        {"doc_id": 100, "text": generate_text(4, 40)},
        {"doc_id": -(2**63), "text": generate_text(5, 40), "source": ""},
        {"doc_id": 2**63 - 1, "text": generate_text(6, 50_000)},
    ],
}


@pytest.fixture(scope="module", params=TABLES)
def odd(request, spark, tmp_path_factory):
    """Run each query and stage in a thread pool and return the input documents and futures keyed by function."""
    data_dir = str(tmp_path_factory.mktemp(request.param))
    with_conflicting_columns(documents(spark, TABLES[request.param])).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    docs = queries.read_table(spark, data_dir, "documents")
    labels = docs.selectExpr(
        "doc_id",
        "int(nullif(doc_id % 3, 2)) quality",
        "int(doc_id % 2) toxic",
        "'' text",
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    args_by_fn = {query: (spark, data_dir) for query in PER_DOCUMENT_QUERIES}
    args_by_fn |= {
        stage: (spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    }
    with ThreadPoolExecutor(4) as executor:
        return docs, {
            fn: executor.submit(lambda fn: fn(*args_by_fn[fn]).toArrow(), fn)
            for fn in args_by_fn
        }


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_query_returns_result_for_every_input_row(odd, query):
    docs, futures = odd
    result = [
        row for row in futures[query].result().to_pylist() if not row.get("piece")
    ]
    assert Counter(row["doc_id"] for row in result) == Counter(
        row["doc_id"] for row in collect_records(docs)
    )
    nullable_columns = {"doc_id", "component_id", "text", "lang", "source", "threshold"}
    assert {
        name for row in result for name, value in row.items() if value is None
    } <= nullable_columns


@pytest.mark.parametrize(
    ("stage", "null_rows", "odd_rows"),
    [
        (corpus_pipeline.quality_rules, 0, 8),
        (corpus_pipeline.line_dedup, 2, 22),
        (corpus_pipeline.near_duplicates, 1, 20),
    ],
)
def test_filter_stage_preserves_columns_and_row_values(odd, stage, null_rows, odd_rows):
    docs, futures = odd
    input_rows = rows(docs)
    result = futures[stage].result()
    assert result.column_names == docs.columns
    assert set(rows(result)) <= set(input_rows)
    assert len(result) == {0: 0, 2: null_rows, 22: odd_rows}[len(input_rows)]


def test_mixing_stage_samples_non_blank_rows_once_or_twice(odd):
    docs, futures = odd
    input_counts = Counter(rows(docs.filter(r"text rlike '\\S'")))
    mixed = futures[corpus_pipeline.source_mix].result()
    assert mixed.column_names == docs.columns
    assert input_counts <= Counter(rows(mixed)) <= input_counts + input_counts


def test_packing_stage_packs_every_row(odd):
    docs, futures = odd
    pieces = futures[corpus_pipeline.sequence_packing].result().to_pylist()
    assert sum(piece["piece"] == 0 for piece in pieces) == docs.count()
    assert max(get_sequence_lengths(pieces), default=0) <= 1024
