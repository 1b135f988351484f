"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Covers null, blank, no letters, mixed scripts and case, unusual whitespace, and very long texts with and without spaces.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 345 !?",
    "\x00a\x00 \x1c\x1f",
    "It's WE'LL  don't\n\n 'Re ''s",
    "İstanbul ΟΔΟΣ ẞ ﬁn e\u0301 \u0301x 中文字 😀👍🏽 ½²٣",
    "a\u00a0  b\u2003\u2003 c\u0085 \nd \uffff",
    "<|endoftext|>x <|startoftext|>  <|endoftext|><|ENDOFTEXT|> <|endoftext",
    "a" * 3001 + " " + "abcde" * 2000,
    " ".join(f"w{i}" for i in range(30_000)),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with at most three partitions, padding short rows with nulls to match the schema."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each set to its own name, to test for collisions with an operator's columns."""
    return df.withColumns({name: lit(name) for name in names})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ta re mi so lu ne ka vo"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
