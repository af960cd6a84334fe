"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staycast.sources.small import create_local_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """key size start score evidence site fingerprint group item tile shard slot offset piece rank digest payload
    record_id title node root label_ _key0 _salt0 _part0 _earlier0 _copy0 _page0 _rank0 _slots0 _site0 _sums0
    _evidence0 _posterior0 _epochs0 _parts0 a.b""".split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an er in".split()
_STOP_WORDS = "the of and to in a is that for it".split()


def prose(seed: object, words: int) -> str:
    """Generate deterministic sentences of pseudo-words and stop words."""
    rng, tokens = random.Random(str(seed)), []
    for i in range(words):
        word = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        tokens.append(word.capitalize() if i % 11 == 0 else word + "." * (i % 11 == 10))
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame and add any missing ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    df = create_local_df(spark, rows, schema)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
