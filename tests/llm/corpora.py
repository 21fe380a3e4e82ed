"""Test corpus builders. All texts, including the toxic and corrupted ones, are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Callable, Hashable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "ÄÖ äö İ ß \N{NO-BREAK SPACE}x\x85y \x1cz",
    "\U0001f600 汉字。没有空格 \x00 nul",
    "line\r\nline\r\n\nline",
    "x" * 3000,
)

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "doc row node root value size score kept lines line first bucket weight stratum draw rank target copies found"
    " matches chunks phrases recipe label fetched count _salt"
).split()


def generate_prose(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [word(int(vocabulary ** rng.random())) for _ in range(num_words)]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def word(number: int) -> str:
    rng = random.Random(number)
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = word(rng.randrange(10**6))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples. The source defaults to "web"."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return spark.createDataFrame(
        padded_rows, "doc_id bigint, text string, source string"
    ).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in CONFLICTING_COLUMN_NAMES}
    )


# Edge-case and very long texts, null and extreme IDs, an ID with two texts, a duplicate row and a null source.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_prose(50_000, 1)),
    (None, generate_prose(30, 2), None),
    (None, generate_prose(30, 3)),
    (21, generate_prose(30, 4)),
    (21, generate_prose(30, 5)),
    *[(22, generate_prose(30, 6), "books")] * 2,
    (2**63 - 1, generate_prose(30, 7)),
    (-(2**63), generate_prose(30, 7)),
]


def write_tables(
    spark: SparkSession,
    output_dir: Path,
    rows: Sequence[tuple],
    labels: Sequence[tuple] = (),
) -> None:
    """Write the input tables with conflicting columns added. By default, a few documents are labelled high quality."""
    labels = labels or [
        (20, 1, 0),
        (21, 1, 1),
        (22, 1, 0),
        (22, 1, 0),
        (0, None, None),
        (None, 0, 1),
    ]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        ),
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, generate_prose(30, 3)), (None, None)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(output_dir / f"{name}.parquet"))


def brute_force_components[Node: Hashable](
    nodes: Sequence[Node], has_edge: Callable[[Node, Node], bool]
) -> dict[Node, Node]:
    """Map each node to the first node of its connected component, using all-pairs comparison."""
    roots: dict[Node, Node] = {}
    for start in nodes:
        frontier = [] if start in roots else [start]
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            frontier = [
                node
                for node in nodes
                if node not in roots
                and any(has_edge(node, other) for other in frontier)
            ]
    return roots
