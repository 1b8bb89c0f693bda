"""Small synthetic corpora and DataFrame helpers for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelworks.sources.literals import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
EDGE_CASE_FRAGMENTS = [
    *"a b the ing aaaaaaa 's 'll ' 'S 1 23 ! .. </w> ² ٣ é İ Σ ß Ж 中文 😀".split(),
    *[" ", " ", "  ", "\n", "\t", "\x00", "\x1c", "\x85", "\xa0", " ", "​", "é"],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
# Column names that the operators use internally, plus one that differs from an input column only in case.
CONFLICTING_COLUMN_NAMES = "key tag salt count score kept shard slot bucket name value node ids c0 c1 range TEXT".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_prose(num_words: int, seed: int) -> str:
    return " ".join(
        word + "." * (index % 12 == 11)
        for index, word in enumerate(words(num_words, seed))
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    tokens = text.split()
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(num_edits, seed + 10**6),
    ):
        tokens[index] = word
    return " ".join(tokens)


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(count)
    ]


LONG_TEXT = generate_prose(150_000, seed=-1)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_prose(40, 4)),
    (4, generate_prose(40, 4)),
    (4, generate_prose(40, 5)),
    (None, generate_prose(40, 4)),
    (None, generate_prose(40, 6)),
    (None, None),
    (-(2**63), "one"),
    (2**63 - 1, LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_small_df(spark, rows, schema).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(f"'x' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES),
        "map('k', 1) AS `a.b`",
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def collect_ids_and_texts(df: DataFrame) -> Counter:
    return Counter(tuple(row)[:2] for row in df.collect())
