"""Synthetic test data generators, shared reference implementations and test helpers."""

import random
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from closecast.batches import spark_to_arrow_schema

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = "ba ke lo mi nu pra sté tö vin zu".split()
_FUNCTION_WORDS = "the a is was of and to in".split()


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    arrow_schema = spark_to_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudowords mixed with English function words."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudoword
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with up to `num_edits` words replaced at random."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(_SYLLABLES)
    return " ".join(words)


def make_duplicate_texts() -> list[str]:
    """Generate texts with exact duplicates, star- and chain-shaped near-duplicate clusters, and a shared passage."""
    shared_passage = generate_prose(1, 40)
    star_centre = generate_prose(2, 120)
    chain = [generate_prose(3, 150)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [f"{generate_prose(100 + n, n)} {shared_passage}" for n in range(1, 30)]
    texts += (
        [replace_random_words(star_centre, n, n % 7) for n in range(80)]
        + chain
        + [generate_prose(200 + n, 60) for n in range(20)] * 2
    )
    random.Random(0).shuffle(texts)
    return texts


def brute_force_similar_pairs(
    sets: Mapping[int, set], threshold_percent: int
) -> set[tuple[int, int]]:
    """Compare all pairs and return the id pairs whose non-empty sets meet the Jaccard similarity threshold."""
    return {
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
    }


def smallest_reachable(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def index_by_id(
    df: DataFrame,
    value_fn: Callable[[dict], object] = lambda row: row,
    key: str = "doc_id",
) -> dict:
    """Collect the DataFrame into a dict keyed by the `key` column, asserting that keys are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: value_fn(row) for row in rows}


def run_sql(data_dir: str, tables: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables.split():
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan
        for keyword in ("Python", "Pandas", "Arrow", "CartesianProduct", "NestedLoop")
    )
