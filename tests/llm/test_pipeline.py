from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerloom.llm.vocabularies import resolve_tokenizer_path
from tests.helpers import collect_records
from tests.llm.corpus import documents, generate_text
from tests.llm.test_packing import get_sequence_lengths


def test_pipeline_applies_every_stage_end_to_end(spark, tmp_path):
    articles = [generate_text(seed, 100) for seed in range(20)]
    footer = "Subscribe to our newsletter"
    quotation = generate_text("quotation", 12)
    texts = [f"{article}\n{footer}" for article in articles]
    texts[0] += f"\n{quotation}"
    texts[1] += f"\n{quotation}!"
    texts += [
        "too short",
        "spam " * 50,
        articles[2],
        f"Reposted from elsewhere: {articles[3]}",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    pieces = collect_records(corpus_pipeline.run(spark, str(tmp_path)))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    decoded = {
        piece["doc_id"]: tokenizer.decode(
            np.frombuffer(piece["ids"], "<u4")[:-1].tolist()
        )
        for piece in pieces
    }
    assert decoded == dict(enumerate(articles)) | {0: f"{articles[0]}\n{quotation}"}
    assert Counter(Counter(piece["doc_id"] for piece in pieces).values()) == {
        1: 10,
        2: 10,
    }
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and len(lengths) == 10
