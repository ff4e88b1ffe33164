"""Small synthetic corpora, including edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.sources.storage import materialize

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row record key id size turn start length place count hash chunk range copies guess spans payload".split()


def prose(seed: int, words: int) -> str:
    """Generate sentences of random words. Texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(10**6):x}{rng.choice(['.'] + [''] * 9)}" for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return `text` with up to `num_replacements` randomly chosen words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), min(num_replacements, len(words))):
        words[index] = f"x{rng.randrange(10**9):x}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


VERY_LONG_TEXT = prose(-1, 400_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "  one ",
    "Été İstanbul \u212a",
    "été i\u0307stanbul k",
    "no\u00a0break \u2003 wide\u3000gap \x1c\x85 \u2028 end",
    "\U0001f3b5 音楽 \x00 null byte \\ \"quoted\" it's  'll <|endoftext|> a\n\n <|endoftext|>",
    "...\n\n...",
    VERY_LONG_TEXT,
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Materialize `rows` as a DataFrame, with extra columns whose names may collide with operators' internal ones."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return materialize(
        df.withColumns(
            {
                name: lit("extra")
                for name in CONFLICTING_COLUMN_NAMES
                if name not in schema.names
            }
        )
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, lang, source) rows. Trailing fields may be omitted."""
    return table(spark, "doc_id bigint, text string, lang string, source string", rows)
