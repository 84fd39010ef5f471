"""Exact tokenisation that encodes each distinct pre-token once instead of once per occurrence.

A *pre-token* here is the text between two safe split points: text is split before each space that follows a visible
character. Neither byte-level nor SentencePiece BPE merges across such a boundary, so a text's tokens are the
concatenated tokens of its pre-tokens.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from ledgerloom.llm.words import counts_to_offsets, concat_ranges, get_utf8_buffers

# The regex that byte-level BPE uses to split text before merging.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The symbol that SentencePiece uses to represent a space.
SPACE_MARK = "\u2581"

_SHORT_LATIN_PATTERN = r"^ [\x00-\x{24F}]{0,63}[\x21-\x7E\x{C0}-\x{24F}]$"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of vocabulary file `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pre-tokens of `texts` in order, and the number of pre-tokens per text."""
    content, text_offsets = get_utf8_buffers(texts)
    padded = np.pad(content, (3, 1))
    byte = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # All non-ASCII whitespace and the space mark start with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    is_boundary = (
        (byte == 0x20)
        & (prev1 > 0x20)
        & (prev2 != 0xC2)
        & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pre_tokens = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    return pre_tokens.dictionary_encode(), np.diff(
        np.searchsorted(boundaries, text_offsets)
    )


class ByteLevelBpe:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file. Its definition is serialised with each task."""

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        splits_at_spaces = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        spans_boundaries = any(
            " " in added["content"] or added["rstrip"]
            for added in config["added_tokens"]
        )
        if (
            not splits_at_spaces
            or modifies_text
            or spans_boundaries
            or model["type"] != "BPE"
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE that keeps pre-tokens apart."
            )

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    def vocabulary(self) -> list[str]:
        """Return the decoded text of every token."""
        return self._library.decode_batch(
            [[token_id] for token_id in range(self._library.get_vocab_size())], False
        )

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Return the texts unchanged, as byte-level BPE needs no preprocessing."""
        return texts

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._merged(pre_tokens).value_lengths().to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the number of tokens per text."""
        pre_tokens, counts = pre_tokenize(texts)
        encoded = self._merged(pre_tokens.dictionary)
        codes = pre_tokens.indices.to_numpy()
        lengths = encoded.value_lengths().to_numpy()[codes]
        ids = encoded.values.to_numpy()[
            concat_ranges(encoded.offsets.to_numpy()[codes], lengths)
        ]
        return ids, np.diff(counts_to_offsets(lengths)[counts_to_offsets(counts)])

    def _merged(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token.

        tiktoken applies the same merges several times faster. It is used only for short Latin-script pre-tokens, where
        differences between the two libraries' Unicode tables or special tokens cannot affect the result.
        """
        use_fast_path = (
            pc.match_substring_regex(pre_tokens, _SHORT_LATIN_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._ranked_by_id
        )
        for added in self._library.get_added_tokens_decoder().values():
            use_fast_path &= ~pc.match_substring(pre_tokens, added.content).to_numpy(
                zero_copy_only=False
            )
        fast_inputs = pre_tokens.filter(use_fast_path)
        fallback_inputs = pre_tokens.filter(~use_fast_path)

        encoding, token_lengths = self._fast_merges
        fast_ids = np.array(
            encoding.encode_ordinary(
                "".join(fast_inputs.to_numpy(zero_copy_only=False))
            ),
            np.int32,
        )
        offsets = np.searchsorted(
            counts_to_offsets(token_lengths[fast_ids]),
            counts_to_offsets(pc.binary_length(fast_inputs).to_numpy()),
        )
        fallback_ids = [
            self._library.encode(pre_token, add_special_tokens=False).ids
            for pre_token in fallback_inputs.to_pylist()
        ]
        encoded = pa.concat_arrays(
            [
                pa.ListArray.from_arrays(offsets, fast_ids),
                pa.array(fallback_ids, pa.list_(pa.int32())),
            ]
        )
        return encoded.take(
            np.where(
                use_fast_path,
                np.cumsum(use_fast_path),
                len(fast_inputs) + np.cumsum(~use_fast_path),
            )
            - 1
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> dict:
        return json.loads(self._definition)["model"]

    @cached_property
    def _ranked_by_id(self) -> bool:
        """Whether token ids increase in merge order, which tiktoken requires because it ranks merges by id."""
        merged_ids = [
            self._model["vocab"]["".join(merge).replace(" ", "")]
            for merge in self._model["merges"]
        ]
        return bool(np.all(np.diff(merged_ids) > 0))

    @cached_property
    def _fast_merges(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """The vocabulary as a tiktoken encoding, and the byte length of each token."""
        # The vocabulary stores printable bytes as themselves and maps the rest to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 256)
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in self._model["vocab"].items()
        }
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        encoding = tiktoken.Encoding(
            "merges",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return encoding, token_lengths


class SentencePieceBpe:
    """A SentencePiece BPE model that does not normalise text or whitespace. Its definition is serialised with each task."""

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_bytes()
        probe = " A  \ufb01\n "
        preserves_text = self._library.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        if not preserves_text or any(
            " " in token.lstrip(" ") for token in self._tokens()
        ):
            raise ValueError(
                f"{path} normalises text, or has tokens that span a space."
            )

    def __getstate__(self) -> dict[str, bytes]:
        return {"_definition": self._definition}

    def vocabulary(self) -> list[str]:
        """Return the text of every token that could be a pre-token, i.e. that starts with a space."""
        return [token for token in self._tokens() if token.startswith(" ")]

    def prepare(self, texts: pa.Array) -> pa.Array:
        """Prepend a space to each non-empty text, as SentencePiece does before merging."""
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token.

        The leading space is stripped because SentencePiece adds it back. A lone space counts as one token.
        """
        stripped = (
            pc.utf8_slice_codeunits(pre_tokens, 1)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        return np.fromiter(
            map(len, self._library.encode(stripped, num_threads=1)),
            np.int64,
            len(pre_tokens),
        ).clip(min=1)

    def _tokens(self) -> list[str]:
        return [
            piece.replace(SPACE_MARK, " ")
            for piece in self._library.id_to_piece(list(range(len(self._library))))
        ]

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._definition)


def load_tokenizer(path: str | Path) -> ByteLevelBpe | SentencePieceBpe:
    """Load a tokenizer from a SentencePiece `.model` file or a `tokenizers` `.json` file."""
    return (
        SentencePieceBpe(path) if Path(path).suffix == ".model" else ByteLevelBpe(path)
    )
