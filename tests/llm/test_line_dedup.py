import random
from unittest.mock import patch

import pytest

from ledgerloom.llm.line_dedup import (
    dedup_lines,
    drop_duplicate_lines,
    find_duplicate_lines,
)
from ledgerloom.scratch import ScratchDir
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def is_within_one_edit(left, right):
    left, right = sorted([left, right], key=len)
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b), len(left)
    )
    return right[prefix_len + 1 :] in (left[prefix_len:], left[prefix_len + 1 :])


def reference_deduplicate_lines(texts, min_fuzzy_chars):
    seen, results = [], []
    for text in texts:
        kept_lines = []
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip(" \t\r\x0b\x0c")
            fuzzy_matches = (
                min(len(line), len(other)) >= min_fuzzy_chars
                and is_within_one_edit(line, other)
                for other in seen
            )
            if not line or not (line in seen or any(fuzzy_matches)):
                kept_lines.append(raw_line)
            seen += [line] * bool(line)
        results.append(None if text is None else "\n".join(kept_lines))
    return results


@pytest.mark.parametrize("min_fuzzy_chars", [1, 10])
def test_matches_brute_force_reference(spark, min_fuzzy_chars):
    rng = random.Random(min_fuzzy_chars)
    alphabet = "ab é😀"
    lines = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(1, 25), 64, 65, 200] * 2
    ]
    for _ in range(900):
        line = rng.choice(lines)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
    ]
    actual = dict(
        rows(
            dedup_lines(documents(spark, texts), min_fuzzy_chars),
            "row.doc_id",
            "row.text",
        )
    )
    assert actual == dict(
        enumerate(reference_deduplicate_lines(texts, min_fuzzy_chars))
    )


def test_detects_single_edit_at_every_position(spark):
    edits = [
        (pos, inserted, n_deleted)
        for pos in range(41)
        for inserted, n_deleted in [("#", 0), ("#", 1), ("", 1)]
        if pos + n_deleted <= 40
    ]
    lines = [
        generate_text(seed, 20).replace(" ", "-")[:40] for seed in range(len(edits))
    ]
    texts = [
        f"{line}\n{line[:pos]}{inserted}{line[pos + n_deleted :]}"
        for line, (pos, inserted, n_deleted) in zip(lines, edits)
    ]
    assert rows(
        find_duplicate_lines(documents(spark, texts)), "number", "distance"
    ) == [(1, 1)] * len(edits)


def test_handles_long_lines_and_high_line_counts(spark):
    line = generate_text(1, 60_000)
    texts = [
        line,
        line[:250_000] + line[250_001:],
        f"#{line}#",
        "again\n" * 100_000 + "the end",
    ]
    actual = rows(
        dedup_lines(documents(spark, texts)),
        "row.doc_id",
        "row.n_chars",
        "n_exact",
        "n_near",
    )
    assert actual == [
        (0, len(line), 0, 0),
        (1, 0, 0, 1),
        (2, len(line) + 2, 0, 0),
        (3, 13, 99_999, 0),
    ]


def test_drops_only_documents_emptied_by_deduplication(spark):
    first_doc = {"doc_id": 1, "text": "a line of its own\nshared by both of them"}
    later_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(["shared by both of then\n ", " ", None], 2)
    ]
    actual = rows(
        drop_duplicate_lines(documents(spark, [*later_docs, first_doc, first_doc])),
        "doc_id",
        "text",
    )
    assert actual == [
        (1, first_doc["text"]),
        (1, first_doc["text"]),
        (3, " "),
        (4, None),
    ]


def test_plans_have_no_python_udfs_or_cross_joins(spark):
    with patch.object(
        ScratchDir, "store", autospec=True, side_effect=ScratchDir.store
    ) as mock_store:
        dfs = [dedup_lines(documents(spark, ["the first line", "the first lime"]))]
    dfs += [call.args[1] for call in mock_store.call_args_list]
    plans = " ".join(df._jdf.queryExecution().executedPlan().toString() for df in dfs)
    assert "levenshtein" in plans
    assert not any(
        node in plans
        for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
