"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerhound.llm.documents import SCHEMAS

SYLLABLES = ["ka", "lo", "mi", "né", "tu", "ra", "sö", "vi", "an", "est", "or", "ul"]
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
ZIPF = list(accumulate(1 / rank for rank in range(5, len(VOCABULARY) + 5)))
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " padded\t\r\n",
    "Çé 確認 😀",
    "nul\0byte",
    "no\u00a0break",
    "x" * 3000,
]

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = """document key digest place lines deleted spans result count counts group limits identity copy
    score predicted n_lines n_bytes class_id n_tokens token_ids kept n_words epoch domain rest cell""".split()


def prose(seed: int, words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, cum_weights=ZIPF, k=words))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace `num_edits` randomly chosen words with unique placeholders."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, name_or_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with a named corpus table's schema or a DDL schema. Missing trailing values are null."""
    schema = StructType.fromDDL(SCHEMAS.get(name_or_ddl, name_or_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and a fixed language and source."""
    return table(
        spark,
        "documents",
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("theirs") for name in [*CLASHING_NAMES, "with.dot"]}
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))
