"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from skyledger.session import create_small_df

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

_SYLLABLES = "ba ke mi no pu ra se ti vo wu ça ñe ßo".split()

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row row_key copies content range run size group shard slot offset position fingerprint "
    "found score label host path features spans start length ids rank stratum rate tokens repeat "
    "_range _group a.b"
).split()


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\r\n\x0b\x0c", "en", "a", 6),
    (4, "one", "en", "", 3),
    (5, "Twice the same row", "en", "b", 18),
    (5, "Twice the same row", "en", "b", 18),
    (5, "The same id with another text", "de", "b", 29),
    (6, "Twice  the\nsame row", "en", "a", 19),
    (None, "one", "en", "a", 3),
    (None, "No id at all", None, "a", 12),
    (
        -7,
        "É 北京 \U0001f327 e\u0301 \x00\x01 <|endoftext|> İΣ it's",
        "fr",
        "\U0001f327",
        1,
    ),
    (2**63 - 1, random_text(0, 30_000), "en", None, None),
]


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition DataFrame of documents. Rows may omit trailing columns."""
    return create_small_df(spark, rows, COLUMNS).repartition(3)


def corpus_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return corpus(spark, enumerate(texts))


def edge_case_corpus(
    spark: SparkSession, rows: Iterable[Sequence] = EDGE_CASE_ROWS
) -> DataFrame:
    return corpus(spark, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def make_labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id bigint, label int")


def min_doc_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprint = (
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
        if fingerprint not in fingerprints:
            fingerprints.append(fingerprint)
    return [to_signed_int64(fingerprint) for fingerprint in fingerprints]


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> set[frozenset[int]]:
    """Compute connected components by brute force."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
