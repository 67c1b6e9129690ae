"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "it's they'll I'M 'd 12ab 3.14 ½ Ⅷ",
    "no break em 　 wide\u0085 next \n line \x1c sep\x00nul",
    "İstanbul ÉCOLE Straße ǅ 日本語のテキスト。 🚀🚀 👩‍🚀 é",
    "ends with spaces   ",
    "\n\n\nline\nline\nline\r\nline\r\n \n \n",
    "<|endoftext|> is only text",
    "a" * 30_000,
    "again and " * 5_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "fingerprint component_id score kept label key size shard slot token_ids item_id node _key_hash"
).split()

_SYLLABLES = "ba co di fe gu ha ji ko lu me ni po ra su ti vo wé xa yu zö".split()
_COMMON_WORDS = "the of and to in a is that for it".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words, is_sentence_start = [], True
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else synthetic_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).rstrip()


def junk(seed: int) -> str:
    """Generate low-quality text by appending symbols to every word."""
    return " ".join(word + "#$&"[len(word) % 3] * 3 for word in prose(seed).split())


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions. Arrow input avoids a Python worker per action."""
    columns = {
        name: pa.array([row[index] for row in rows], column_types[name])
        for index, name in enumerate(column_types)
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def make_labels_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, label)`` rows."""
    return table(spark, rows, doc_id=pa.int64(), label=pa.int32())


def documents_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return make_documents_df(spark, list(enumerate(texts)))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string())
    return docs_df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def read_column(
    data_dir: str, table_name: str, key_column: str, value_column: str
) -> dict:
    """Read a sample table as a dict mapping ``key_column`` to ``value_column``."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return dict(zip(columns[key_column], columns[value_column], strict=True))


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the sample tables and return the sorted rows."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return sorted(connection.sql(sql).fetchall())
