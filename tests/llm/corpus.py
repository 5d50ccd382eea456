"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.runtime import create_literal_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    *(
        "row",
        "key",
        "block",
        "bits",
        "count",
        "size",
        "tokens",
        "set",
        "fingerprint",
        "label",
        "evidence",
        "score",
    ),
    *(
        "kept",
        "spans",
        "weight",
        "target",
        "band",
        "shard",
        "load",
        "copy",
        "host",
        "measures",
        "odd.name",
    ),
)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return create_literal_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, num_words: int, alphabet: str = "abcdefgh") -> str:
    """Generate a string of ``num_words`` random words."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
