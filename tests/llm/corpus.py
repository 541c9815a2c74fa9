"""Small test corpora and helpers. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = ["ka", "lo", "mi", "ne", "tu", "ra", "shi", "ven", "dor", "é", "an", "pe"]
_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "  leading and trailing  ",
    "no break here and　there",
    "ÉCOLE école 𝒳 😀 漢字のテキスト",
    "nul\0byte it's  we'll\n\n\n  x <|endoftext|> y  <|endoftext|>",
    "!!! ??? ...",
    "x" * 30_000,
]

# Names that the operators use for temporary columns.
COLLIDING_COLUMNS = "id size node group weight draw mix copy score bucket depth bytes row value term slot _score".split()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_word(rng: random.Random, n_syllables: int | None = None) -> str:
    return "".join(
        rng.choices(_SYLLABLES, k=n_syllables or rng.choice([1, 1, 2, 2, 3, 3, 4]))
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    words = [generate_word(rng) for _ in range(n_words)]
    for end in range(rng.randint(5, 9), n_words, 9):
        words[end - 1], words[end] = words[end - 1] + ".", words[end].capitalize()
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = tokenize(text)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [
            generate_word(rng, 5)
        ] * rng.randint(0, 1)
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row, strict=False)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering unusual and very long texts, a duplicate row, an ID with two texts, and null IDs."""
    rng = random.Random(0)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(rng, 20_000), generate_text(rng, 40)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(rng, 30)),
        (None, generate_text(rng, 25)),
        (None, None),
        (-first_id, "one"),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in COLLIDING_COLUMNS})


def preserves_colliding_columns(df: DataFrame) -> bool:
    return df.select(*COLLIDING_COLUMNS).distinct().collect() == [
        ("theirs",) * len(COLLIDING_COLUMNS)
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def find_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int | None, int]]:
    """Return ``(lowest ID in the component, degree)`` for each node. Edges are pairs of indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    degrees = Counter()
    for src, dst in edges:
        degrees.update([src, dst])
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst].copy():
                components[node] = components[src]
    return [
        (min({ids[i] for i in component} - {None}, default=None), degrees[n])
        for n, component in enumerate(components)
    ]


def run_corpus_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(query).to_arrow_table()
