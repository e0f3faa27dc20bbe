"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.tables import constant_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id size key row group digest kept rate copies target score count component place people "
    "n_tokens token_ids host path template end _key_hash"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École école İstanbul ΟΔΟΣ ǅ",
    "ẹ́    x\u0085 y z \x00 \x1c",
    "漢字かな한글 한 👩‍👩‍👧 \U0010ffff",
    "it's we'll !'s <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> 1234",
    "line\r\n\r\n  indented  \n\n\nlast ",
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, filling omitted ``lang`` and ``source`` values with nulls."""
    return constant_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8))) for _ in range(count)
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
