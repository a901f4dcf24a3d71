"""Helpers for building small DataFrames in the corpus tests. All texts and pages are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id long, text string"

# Alphabets for three synthetic languages.
ALPHABETS = {"aa": "aeiklmnst", "bb": "ouäbdgrwz", "cc": "aiéoçpqvx"}


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame that can be scanned without Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def words(seed: object, num_words: int, language: str = "aa") -> list[str]:
    """Generate seeded random words with very few duplicates."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(ALPHABETS[language], k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def prose(seed: object, num_words: int = 60, language: str = "aa") -> str:
    """Generate a clean text of ``num_words`` space-separated random words."""
    return " ".join(words(seed, num_words, language))


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
