"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa

from ledgerloom import llm
from tests.helpers import collect_records

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "row",
    "document",
    "text_hash",
    "host",
    "hash",
    "key",
    "line",
    "number",
    "numbers",
    "count",
    "size",
    "copies",
    "rows",
    "from",
    "block",
    "member",
    "kept",
    "score",
    "length",
    "item",
    "blob",
    "n_words",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "one",
    "trailing space ",
    "  two  spaces   and\ttabs\r\nand a hard space   　x \x85 y \x1c z",
    "▁ marks ▁▁ of▁ space ▁",
    "ÉCOLE École école İstanbul ſtraße ﬁne",
    "中文 句子 без пробелов 😀 emoji😀 é",
    "<s> </s> <unk> <0x0A> <|endoftext|> x<|endoftext|>y <|endof",
    "it's we'll 'tis 12345 3.14 \x00 nul",
]


def documents(spark, rows, **defaults):
    """Build a `documents` DataFrame from strings or dicts. IDs start at 0 unless provided."""
    records = []
    for doc_id, row in enumerate(rows):
        fields = row if isinstance(row, dict) else {"text": row}
        n_chars = None if fields["text"] is None else len(fields["text"])
        records.append(
            {
                "doc_id": doc_id,
                "lang": "en",
                "source": "web",
                "n_chars": n_chars,
                **defaults,
                **fields,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed, count, vocab_size=5000):
    """Generate a text of `count` random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdklm")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(count)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_records(df)}


def run_reference_sql(data_dir, name):
    """Run the reference SQL file `name` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        return connection.sql(
            (Path(llm.__file__).parent / "sql" / f"{name}.sql").read_text()
        ).to_arrow_table()
