"""Small made-up texts for the corpus tests: prose, copies, shared passages and odd rows."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ["the", "re", "on", "ing", "ed", "stra", "élan", "über", "ca", "lo", "mi", "ne", "qua", "ru"]


def prose(rng: random.Random, n_words: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)]
    return "".join(w + rng.choice([" ", " ", " ", " ", "\n", "  ", "\t"]) for w in words)


def made_up_texts(seed: int = 3, n: int = 120) -> list[str | None]:
    """Prose of mixed lengths; some texts copy, nearly copy or quote earlier ones, and some are odd."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " \n\t ", "one", "one", "two words", "word " * 300, "a b " * 90]
    passage = prose(rng, 70)
    while len(texts) < n:
        kind, earlier = rng.random(), [t for t in texts[8:] if t]
        if kind < 0.15 and earlier:
            texts.append(rng.choice(earlier))
        elif kind < 0.35 and earlier:
            words = rng.choice(earlier).split(" ")
            for _ in range(rng.randint(1, 3)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind < 0.55:
            texts.append(prose(rng, rng.randint(0, 60)) + passage + prose(rng, rng.randint(0, 60)))
        else:
            texts.append(prose(rng, rng.choice([3, 40, 60, 150, 400])))
    return texts


def frame(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Texts as documents with ids that don't follow their order, and columns whose names clash with results."""
    rows = [((i * 37) % 1009, text, "x", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n long").repartition(5)


def stored_texts(spark: SparkSession, name: str = "odd") -> DataFrame | None:
    """The documents of a stored data set, or None where it is not there."""
    path = os.path.join(os.environ.get("TEST_DATA_DIR", ""), name, "documents.parquet")
    return spark.read.parquet(path) if os.environ.get("TEST_DATA_DIR") and os.path.exists(path) else None
