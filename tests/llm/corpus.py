"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row node first copies position fingerprint component_id n_links kept vector length shard size offset block "
    "name target taken lane draw label score lang_pred found terms spans ids n_tokens start hash content payload"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  spaces\n\n and a\ttab ",
    "Ünïcödé ΣΊΣΥΦΟΣ 日本語のテキスト 🎲🎲 é     x　 \u0085 y",
    "nul\x00inside \x1c \x7f",
    "12345 !!! ???",
    "it's we're <|endoftext|>  <|endoftext|> <s> </s>",
    "a" * 3000,
    " " * 300 + "x",
]


def generate_text(
    seed,
    num_words,
    syllables=("ka", "lo", "mi", "ne", "sur", "tan", "vo", "xi", "pe", "dra"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) tuples, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
