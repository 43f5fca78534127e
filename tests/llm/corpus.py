"""Small test corpora. All text is synthetic, including any credentials in it."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bestiary.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es".split(),
    "bb": "ción la que mi do ñez ra so te bo ll ue".split(),
    "cc": "ка ро ми на то ле вы за су дом".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random sentences in a synthetic language."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." if index % 9 == 8 else word for index, word in enumerate(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: Iterable[str] = ()
) -> DataFrame:
    """Build a three-partition DataFrame from (doc_id, text[, lang[, source]]) rows.

    `clashing` names extra columns to add, for testing column name collisions.
    """
    padded_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    df = create_small_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(3)
    return df.withColumns({name: F.lit("own") for name in clashing})


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    edges = list(edges)
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels
