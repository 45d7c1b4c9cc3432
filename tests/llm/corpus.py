"""Small corpora that the tests build; all texts are made up for them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns that operators must ignore have the names they use inside; made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, part string, token string"


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple[int, str | None]]) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, t, "en" if i is not None and i % 2 else None, None, 0, 7, "x", None) for i, t in rows], SCHEMA
    ).repartition(3)


def sentences(seed: int, n: int, vocabulary: int = 400) -> str:
    """``n`` words drawn from an invented vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(n))
