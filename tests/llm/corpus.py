"""Small synthetic corpora for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Edge cases for tokenizers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "a",
    "It's  HERE,\tisn't it?\r\n\n  1,234.5",
    "Ñandú\xa0ÉTÉ\u2003 \u3000x",
    "🙂 日本語 \x00\x1c\x85 \uffff",
    " '''ll 's",
    "z" * 3_000,
    "ends in space ",
    "\nstarts anew",
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row id text_hash lines kept firsts starts sketch node spans item_ids n_words n_tokens toxic "
    "grade score shard section document decoded tile place"
).split()


def prose(seed: int, n_words: int, n_distinct: int = 5_000) -> str:
    """Generate reproducible random text from a vocabulary of `n_distinct` words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def documents(spark: SparkSession, texts, first_id: int = 0) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at `first_id`."""
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts, start=first_id))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns to test for name collisions, each holding its own name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def tokenize_words(
    text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(word_pattern, (text or "").translate(ASCII_LOWER))
