"""Small synthetic test corpora generated from nonsense syllables."""

import random
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import frame

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ke mi no su ta ri lo ve da pe gu".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  It's 12:30,\n\n  isn't it?!  ",
    "ÉCOLE École école İstanbul ΟΔΟΣ. ß",
    "a  b  c\x1c d!\x1f\x85 ́e \x00f",
    "日本語のテキスト、句読点。 \U0001f600\U0001f600 <|endoftext|> end.",
    "x" * 5_000,
]


def words(rng: random.Random, n: int) -> list[str]:
    """Sample `n` words from the vocabulary with a Zipf distribution."""
    return rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n)


def generate_text(rng: random.Random, n: int) -> str:
    """Generate a random text of `n` words."""
    return " ".join(words(rng, n))


def make_docs(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index in `texts` as its doc_id."""
    return frame(spark, list(enumerate(texts)), DOCS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose space-separated `names` collide with an operator's own columns."""
    return df.withColumns({name: F.lit("extra") for name in names.split()})
