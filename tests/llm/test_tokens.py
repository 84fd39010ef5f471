import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm import queries
from ledgerloom.llm.token_counts import count_tokens, find_single_token_strings
from ledgerloom.llm.vocabularies import (
    ByteLevelBpe,
    load_tokenizer,
    resolve_tokenizer_path,
)
from tests.helpers import assert_same_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def get_reference_token_ids(tokenizer_name, texts):
    path, texts = str(resolve_tokenizer_path(tokenizer_name)), [
        text or "" for text in texts
    ]
    if tokenizer_name == PIECES:
        return SentencePieceProcessor(model_file=path).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def generate_edge_case_texts():
    rng = random.Random(1)
    fragments = [
        *"   \n\r\t\x0b\x1c\x85\xa0 　▁«»'sté1.中😀",
        "the",
        "'ll",
        "<|endoftext|>",
        "<s>",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        " " * 50_000,
        "ab" * 50_000,
        generate_text(1, 100_000),
    ]


@pytest.mark.parametrize("name", [PIECES, BYTES])
def test_token_counts_match_reference_tokenizer(spark, name):
    texts = generate_edge_case_texts()
    counts = count_tokens(documents(spark, texts), resolve_tokenizer_path(name)).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    byte_lengths = [len((text or "").encode()) for text in texts]
    assert_same_rows(
        counts,
        list(
            zip(
                range(len(texts)),
                byte_lengths,
                map(len, get_reference_token_ids(name, texts)),
            )
        ),
    )


def test_token_ids_match_reference_on_edge_cases_and_full_vocabulary():
    tokenizer = ByteLevelBpe(resolve_tokenizer_path(BYTES))
    latin_texts = [
        f"x {chr(code_point)}a a{chr(code_point)}b 1{chr(code_point)}"
        for code_point in range(0x260)
    ]
    vocab_texts = [f"x .{token}. {token}" for token in tokenizer.vocabulary()]
    texts = [
        text or "" for text in [*generate_edge_case_texts(), *latin_texts, *vocab_texts]
    ]
    ids, counts = tokenizer.encode(pa.array(["skipped", *texts]).slice(1))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == get_reference_token_ids(BYTES, texts)


def test_fast_path_only_applies_to_verified_single_token_strings(spark):
    tokenizer = load_tokenizer(resolve_tokenizer_path(BYTES))
    single_token_strings = find_single_token_strings(tokenizer).to_pylist()
    assert set(map(len, get_reference_token_ids(BYTES, single_token_strings))) == {1}
    assert 40_000 < len(single_token_strings) < len(set(tokenizer.vocabulary()))
    counts = count_tokens(
        documents(spark, ["the house of zyxxqw"]), resolve_tokenizer_path(PIECES)
    )
    assert rows(counts, "n_whole") == [(3,)]


def test_rejects_tokenizer_that_normalizes_whitespace():
    with pytest.raises(ValueError, match="pre-tokens"):
        load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_query_matches_reference_on_sample_data(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    counts = map(len, get_reference_token_ids(PIECES, docs["text"]))
    expected = [
        (doc_id, count, count > 4096) for doc_id, count in zip(docs["doc_id"], counts)
    ]
    assert_same_rows(
        queries.token_counts(spark, medium_data).select(
            "doc_id", "n_tokens", "over_limit"
        ),
        expected,
    )
