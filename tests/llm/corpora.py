"""Small synthetic test corpora. All text is generated from random syllables."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staycast.sources.tables import create_small_df

SYLLABLES = "an ble co dé er fu gi ho in ja kö lu mi no pa ßa ti vo".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "words",
    "spans",
    "tokens",
    "row",
    "id",
    "count",
    "score",
    "size",
    "start",
    "item_id",
    "a.b",
]


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def replace_words(text: str, positions: Iterable[int], seed: int) -> str:
    """Replace the words at the given positions with tokens unique to the seed and position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def with_edge_case_rows(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Add noise that must not affect results: duplicate rows, null IDs, duplicate IDs with null content, and extra columns."""
    nulled_dfs = [
        df.withColumn(name, lit(None).cast(df.schema[name].dataType))
        for name in (id_column, content_column)
    ]
    extra_columns = {
        name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns
    }
    return (
        df.union(nulled_dfs[0])
        .union(df)
        .union(nulled_dfs[1])
        .withColumns(extra_columns)
    )


def run_in_duckdb(query: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(query))
