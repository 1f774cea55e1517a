"""Small synthetic corpora and helpers for converting them to and from DataFrames."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bytes doc spans gaps carried left kept ids start end digest signature n_shingles component_id tile weight "
    "n_tokens n_words shard offset part perplexity segment keys vector score rank body written canonical_url original"
).split()

_FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\r", "\t", "\x00", "\x1c", "\x85", " ", " ", "▁", "�"),
    *(
        "a",
        "the",
        "ing",
        "A",
        "é",
        "ß",
        "中",
        "😀",
        "\U00020000",
        "1",
        "23",
        ".",
        ";",
        "'s",
        "<s>",
        "<|endoftext|>",
    ),
]


def make_edge_case_texts(n: int = 400) -> list[str | None]:
    """Generate texts covering null, empty and very long values, unusual whitespace, special tokens and out-of-vocabulary characters."""
    rng = random.Random(1)
    fixed_cases = [
        None,
        "",
        " ",
        " " * 3000,
        "a" * 5000,
        "ab" * 2000,
        "word and more words, " * 20_000,
        "<0x41>",
    ]
    return fixed_cases + [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(1, 14))) for _ in range(n)
    ]


def random_words(rng: random.Random, n_words: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def make_corpus(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    id_col: str = "doc_id",
) -> DataFrame:
    """Build a three-partition DataFrame from (ID, text) rows, with extra columns to test name collisions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({id_col: ids, "text": texts})).repartition(3)
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(zip(*df.select(*columns or "*").toArrow().to_pydict().values()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
