"""Small synthetic corpora and reference implementations for the tests."""

import random
from collections.abc import Hashable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stillwell.plain_sql import load_query
from tests.support.frames import make_df

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "a b bloom_hash bucket content doc doc_key group host ids kept label length line new_text node offset parts piece "
    "place removed root row score seed sequence_id shard size slot spans start words "
    "block candidates components counts id is_anchor item key one rank terms vector window"
).split()

_SYLLABLES = "ba de fi go ku la mé no pi ru sa tö ve wi zu".split()


def generate_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_random_text(rng, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, unusual Unicode, a duplicate row and null IDs."""
    rng = random.Random(1)
    duplicate_text = generate_random_text(rng, 30)
    long_text = "\n".join(
        generate_random_text(rng, num_words) for num_words in (20_000, 5, 10_000)
    )
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r\n",
        "one",
        "Ünï code  ▁澄川 😀\x00\x85 İ ΟΔΟΣ. é,",
        long_text,
    ]
    return [
        *enumerate(texts, 9_000),
        (9_100, duplicate_text),
        (9_100, duplicate_text),
        (None, generate_random_text(rng, 25)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``doc_id``, ``text`` and optional ``source`` values, plus the ``CONFLICTING_COLUMN_NAMES`` columns."""
    base_df = make_df(spark, rows, "doc_id long, text string, source string")
    return base_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def run_corpus_sql(query_name: str, folder: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return pa.table(connection.sql(load_query(query_name)))


def cluster_by_jaccard(
    sets: dict[Hashable, set], threshold_percent: int
) -> dict[Hashable, Hashable]:
    """Map each key to the smallest key in its connected component, linking all pairs that meet the Jaccard threshold."""
    keys_by_size = sorted(
        (key for key in sets if sets[key]), key=lambda key: len(sets[key])
    )
    edges = []
    for i, left in enumerate(keys_by_size):
        for right in keys_by_size[i + 1 :]:
            if 100 * len(sets[left]) < threshold_percent * len(sets[right]):
                break
            overlap = len(sets[left] & sets[right])
            if 100 * overlap >= threshold_percent * (
                len(sets[left]) + len(sets[right]) - overlap
            ):
                edges.append((left, right))
    return least_reachable(sets, edges)


def least_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
