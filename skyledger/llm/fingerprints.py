"""SimHash document fingerprints and nearest-neighbour search within a Hamming radius.

The search follows Manku, Jain and Das Sarma (2007). The 64 bits are split into blocks, and two
fingerprints within the radius differ in at most ``radius`` blocks. One hash table is built for each
combination of blocks that may match, keyed on those bits, so near-duplicate fingerprints collide in
at least one table. Only built-in SQL functions are used.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    inline_outer,
    least,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.expressions import complex_lit, let, extract_terms, text_or_empty
from skyledger.operators.lookup import Lookup
from skyledger.storage import materialize

BITS = 64
DEFAULT_RADIUS = 3
# With radius 3 this gives 20 tables with keys of about 32 bits, which suits billions of documents.
DEFAULT_KEY_BLOCKS = 3
CHUNK_ROWS = 128

# Long words tend to be rare, so length is a corpus-independent proxy for term rarity.
_FULL_WEIGHT_LENGTH = 10


def fingerprint_texts(
    df: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and the 64-bit SimHash ``fingerprint`` of each row's full ``text``.

    Each distinct term adds its weight to the bits set in its hash and subtracts it from the rest.
    A fingerprint bit is set only if its sum is strictly positive. Weights grow with term length and
    log term frequency, so a fingerprint depends only on its text and is comparable across corpora
    and runs.

    Null text and text without letters or digits have fingerprint 0. Rows are deduplicated on text
    and ``keep_cols``, which may contain nulls. Other columns are ignored, and empty input returns
    an empty result.
    """
    passthrough_cols = [name for name in keep_cols if name != "fingerprint"]
    keys = [f"key{i}" for i in range(len(passthrough_cols))]
    term_hashes = df.select(
        *(col(name).alias(key) for name, key in zip(passthrough_cols, keys)),
        xxhash64(text_or_empty()).alias("content"),
        "text",
    ).select(*keys, "content", inline_outer(_weighted_hashes(text_or_empty())))
    bit_sums = [
        expr(f"sum(if(bit_get(hash, {bit}) = 1, weight, -weight)) AS bit{bit}")
        for bit in range(BITS)
    ]
    bits = (expr(f"if(bit{bit} > 0, shiftleft(1L, {bit}), 0L)") for bit in range(BITS))
    totals = term_hashes.groupBy(*keys, "content").agg(*bit_sums)
    return totals.select(*keys, reduce(Column.bitwiseOR, bits)).toDF(
        *passthrough_cols, "fingerprint"
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    left, right = (
        col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def find_neighbours(
    fingerprints: DataFrame,
    radius: int = DEFAULT_RADIUS,
    key_blocks: int = DEFAULT_KEY_BLOCKS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Annotate ``doc_id`` and ``fingerprint`` rows with their neighbours within ``radius`` bits.

    Rows with equal fingerprints form an equivalence class whose ``class_id`` is its smallest id.
    ``n_links`` counts all other rows within the radius. Only the class representative lists the
    neighbouring classes in ``near_classes``, so duplicates are never expanded into pairs.

    Other columns pass through unless an output column overwrites them. Duplicate rows link to each
    other. The input is read twice, so it should be materialized.
    """
    if radius < 0 or not 1 <= key_blocks <= BITS - radius:
        raise ValueError(
            "The radius and the key blocks must share the bits of a fingerprint"
        )
    classes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("class_id"), count("*").alias("rows")
    )
    classes = materialize(classes, "classes")
    neighbours = (
        _probe_tables(classes, radius, _table_masks(radius, key_blocks), chunk_rows)
        .groupBy("fingerprint")
        .agg(flatten(collect_list("near")).alias("near"))
    )
    matches = coalesce("near", array())
    class_links = classes.join(neighbours, "fingerprint", "left").select(
        "fingerprint",
        "class_id",
        aggregate(matches["rows"], col("rows") - 1, lambda acc, x: acc + x).alias(
            "n_links"
        ),
        sort_array(matches["class_id"]).alias("near_classes"),
        "rows",
    )
    packed = fingerprints.select("fingerprint", struct("*").alias("row"))
    is_representative = col("row.doc_id").eqNullSafe(col("class_id"))
    row = (
        col("row")
        .withField("class_id", col("class_id"))
        .withField("n_links", col("n_links"))
        .withField("near_classes", when(is_representative, col("near_classes")))
    )
    joined = Lookup(class_links, ["fingerprint"], weight="rows").attach(packed)
    return joined.select(row.alias("row")).select("row.*")


def _weighted_hashes(text: Column) -> Column:
    """Return each distinct term's ``hash`` and ``weight``, counting runs of sorted tokens."""

    def hash_sorted_tokens(tokens: Column) -> Column:
        def hash_term(run_ends: Column, end: Column, i: Column) -> Column:
            term_count = end - coalesce(get(run_ends, i - 1), lit(-1))
            length = least(F.length(tokens[end]), lit(_FULL_WEIGHT_LENGTH))
            weight = F.round(length * (1 + log(term_count))).cast("bigint")
            return struct(xxhash64(tokens[end]).alias("hash"), weight.alias("weight"))

        run_end_markers = transform(
            tokens, lambda token, i: when(~token.eqNullSafe(get(tokens, i + 1)), i)
        )
        return let(
            array_compact(run_end_markers),
            lambda run_ends: transform(
                run_ends, lambda end, i: hash_term(run_ends, end, i)
            ),
        )

    return let(sort_array(extract_terms(text)), hash_sorted_tokens)


def _table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return each table's key bitmask as a signed integer. Masking replaces bit permutation."""
    num_blocks = radius + key_blocks
    boundaries = [1 << (BITS * block // num_blocks) for block in range(num_blocks + 1)]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    masks = map(sum, combinations(block_masks, key_blocks))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def _probe_tables(
    classes: DataFrame, radius: int, masks: list[int], chunk_rows: int
) -> DataFrame:
    """Return partial lists of the classes ``near`` each ``fingerprint``, without duplicates.

    Skewed buckets are split into chunks so that each pair of chunks can run in a separate task.
    """
    mask_array = complex_lit(masks, "array<bigint>")
    entries = classes.withColumn("mask", explode(mask_array))
    entries = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    buckets = entries.groupBy("mask", "key").count().filter(col("count") > 1)
    buckets = buckets.withColumn("chunks", ceil(col("count") / chunk_rows))
    chunks = (
        Lookup(buckets, ["mask", "key"], weight="count")
        .attach(entries, "inner")
        .groupBy(
            "mask",
            "key",
            "chunks",
            pmod(xxhash64("fingerprint"), "chunks").alias("own"),
        )
        .agg(collect_list(struct(*classes.columns)).alias("members"))
    )
    left_chunks = chunks.withColumn("met", explode(sequence(lit(0), col("chunks") - 1)))
    right_chunks = left_chunks.select("mask", "key", "met", "own", "members")
    right_chunks = right_chunks.toDF("mask", "key", "own", "met", "guests")

    def is_new_neighbour(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(col("fingerprint"))
        first_matching_mask = F.filter(
            mask_array, lambda mask: diff_bits.bitwiseAND(mask) == 0
        )[0]
        return bit_count(diff_bits).between(1, radius) & (
            first_matching_mask == col("mask")
        )

    return (
        left_chunks.join(right_chunks.hint("merge"), ["mask", "key", "own", "met"])
        .withColumn("fingerprint", explode("members.fingerprint"))
        .select("fingerprint", F.filter("guests", is_new_neighbour).alias("near"))
    )
