"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def prose(seed: object, num_words: int, alphabet: str = string.ascii_lowercase) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: object, num_edits: int) -> str:
    """Apply ``num_edits`` random word substitutions, insertions and deletions to the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = [prose(rng.random(), 1)] * num_added
    return " ".join(words)


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` from a mapping or an iterable of pairs."""
    rows = list(texts.items() if isinstance(texts, Mapping) else texts)
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, plus one whose name needs quoting."""
    return df.select(
        "*", *(lit("theirs").alias(name) for name in (*names, "_fields", "a.b c"))
    )


def brute_force_components(
    ids: Iterable[int], edges: set[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to (smallest id in its connected component, degree), by brute force."""
    roots = {node: node for node in ids}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return {
        node: (root, sum(node in edge for edge in edges))
        for node, root in roots.items()
    }
