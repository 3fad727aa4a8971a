"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.definitions import load_sql_definition
from ordermart.operators.frames import create_small_df
from tests.support import assert_same_table, collect_rows, run_sql

# Column names that collide with the operators' intermediate or output columns.
CLASHING_NAMES = (
    *(
        "id",
        "a",
        "b",
        "s",
        "doc",
        "key",
        "row",
        "size",
        "count",
        "line",
        "lines",
        "words",
    ),
    *(
        "score",
        "kept",
        "rank",
        "host",
        "language",
        "vector",
        "copies",
        "text_hash",
        "odd.name",
    ),
)


def random_text(
    seed: Hashable, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def random_sentences(seed: Hashable, count: int) -> str:
    return "\n".join(
        f"{random_text((seed, line), 12).capitalize()}." for line in range(count)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_NAMES)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add the clashing columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    df = create_small_df(
        spark, padded, "doc_id long, text string, lang string, source string"
    )
    return with_clashing_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    )


def rows_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_rows(df)}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(df: DataFrame, definition: str, data_dir: str) -> None:
    """Assert that the leading columns of ``df`` match the result of a SQL definition."""
    expected = run_sql(load_sql_definition(definition), data_dir)
    assert_same_table(df.select(df.columns[: expected.num_columns]).toArrow(), expected)


def brute_force_components(sets: Mapping, threshold: Fraction = Fraction(4, 5)) -> dict:
    """Map each key to its connected component's minimum key, using all-pairs Jaccard similarity."""
    labels = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            roots = (labels[left], labels[right])
            labels = {
                key: min(roots) if label in roots else label
                for key, label in labels.items()
            }
    return labels
