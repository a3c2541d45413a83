"""Documents for the corpus tests. All texts defined here are synthetic."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "One",
    "two Words",
    "It's 12,345.6 -- isn't it?!  We'll  see...\n\n  Indented,\r\nthen a tab\tand blanks  ",
    "Ünïcödé façade. ×, é\u0301 \u0301x ΟΔΟΣ. "
    "no\u00a0break\u2003 wide\u3000 \u0085 next \x1c \x1f sep \x00 nul",
    "日本語のテキスト、そして 😀😀 emoji 🇩🇪. Привет, мир!",
    "a special <|endoftext|> marker",
    "x" * 3000 + " " + "=" * 700 + "ab" * 100,
    " ".join(f"word{n % 997}" for n in range(40_000)),
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "identity document shard slot size file row node digest found score start piece bucket rank "
    "first kept repeat _salt _chunk _metadata a.b"
).split()

text_strategy = st.lists(
    st.sampled_from(
        [*"aZs1 .,!'\n\r\t-é×ß\u0301\u00a0\u2028\u3000\x1c中😀", "  ", "'ll", " the"]
    ),
    max_size=30,
).map("".join)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus rows with null, negative and duplicate IDs."""
    text_rows = [(1000 + 7 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicates = [(2000, "the same row twice")] * 2
    return [
        *text_rows,
        *duplicates,
        (2000, "its id again"),
        (None, "no id at all"),
        (-5, "below zero"),
    ]


def read_sample_rows(data_dir: str) -> list[tuple[int, str]]:
    """Read the sample documents table as ``(doc_id, text)`` tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to check that operators handle column name collisions."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    df = create_df(spark, "doc_id long, text string", rows)
    return with_conflicting_columns(df.coalesce(partitions))


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]
