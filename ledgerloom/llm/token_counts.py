"""Exact token counts with a fast path for single-token strings.

A string in the vocabulary does not always encode to one token: the merges may produce it only in certain contexts.
Every vocabulary string is therefore encoded on its own, once, before the job starts. A pre-token known to encode to a
single token skips BPE merging. The remaining pre-tokens are merged once each per batch. No shuffle is needed.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerloom.llm.documents import compute_text_metrics
from ledgerloom.llm.vocabularies import (
    ByteLevelBpe,
    SentencePieceBpe,
    load_tokenizer,
    pre_tokenize,
)
from ledgerloom.llm.words import segment_sums


def find_single_token_strings(tokenizer: ByteLevelBpe | SentencePieceBpe) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own."""
    strings = pa.array(tokenizer.vocabulary()).unique()
    return strings.filter(tokenizer.count(strings) == 1)


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `n_whole` (tokens that skipped merging) for each row of `docs`.

    Counts match the tokenizer's own library, without BOS/EOS tokens or truncation. An empty text has no tokens.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    single_token_strings = find_single_token_strings(tokenizer)

    def count_batch(texts: pa.Array) -> dict[str, object]:
        pre_tokens, pre_token_counts = pre_tokenize(tokenizer.prepare(texts))
        distinct = pre_tokens.dictionary
        codes = pre_tokens.indices.to_numpy()
        is_single_token = pc.is_in(distinct, single_token_strings).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(distinct), np.int64)
        token_counts[~is_single_token] = tokenizer.count(
            distinct.filter(~is_single_token)
        )
        return {
            "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": segment_sums(token_counts[codes], pre_token_counts),
            "n_whole": segment_sums(
                is_single_token.astype(np.int64)[codes], pre_token_counts
            ),
        }

    return compute_text_metrics(
        docs.select("doc_id", "text"),
        count_batch,
        "n_bytes long, n_tokens long, n_whole long",
    )
