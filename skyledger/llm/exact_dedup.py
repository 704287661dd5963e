"""Exact deduplication using a distributed sort on the full text.

The normalised bytes are range-partitioned using sampled splitters. Spark's external sort makes
equal texts adjacent within a range, and each row is compared in full with the previous one. A
checksum helps assign rows to ranges, but is never used to decide that two texts are equal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    get,
    lag,
    lit,
    regexp_replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
)

from skyledger.llm.corpus import row_key, select_rows_by_key
from skyledger.llm.expressions import text_or_empty
from skyledger.llm.ranges import Splitters, repartition_by_range_id
from skyledger.operators.lookup import Lookup
from skyledger.session import shuffle_partitions
from skyledger.storage import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
_SPLITTER_BYTES = 32


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal after collapsing each whitespace run to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and ``row_key``.

    Null text is treated as empty, and texts are compared in full regardless of length. Exactly one
    row per group is kept, even among identical rows. Null ids sort last. Other columns are ignored,
    and empty input produces empty output.
    """
    runs_df = materialize(_sorted_runs(docs), "runs")
    boundary_lookup = Lookup(
        _merge_boundary_runs(runs_df), ["range", "run"], weight="run_size"
    )
    return boundary_lookup.attach(
        runs_df.drop("run_size"), needed=col("at_border")
    ).select(
        "doc_id",
        coalesce("joined_id", "first_id").alias("keep_id"),
        coalesce("joined_size", "size").alias("group_size"),
        (col("is_first") & coalesce("leads", lit(True))).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    retained_df = (
        find_exact_duplicates(docs).filter("kept").withColumn("copies", lit(1))
    )
    return select_rows_by_key(docs, row_key("text"), retained_df)


def _text_key(content: Column) -> Column:
    """Build a bounded-size key for a text. The checksum avoids skew from shared prefixes."""
    prefix = substring(content, 1, _SPLITTER_BYTES)
    return struct(prefix.alias("opening"), crc32(content).alias("checksum"))


def _range_key(content: Column) -> Column:
    """Build a range partitioning key that sorts equal texts together.

    The document id and input partition id let duplicates spread across adjacent ranges.
    """
    partition_id = spark_partition_id().alias("origin")
    return struct(_text_key(content).alias("text"), col("doc_id"), partition_id)


def _sorted_runs(docs: DataFrame) -> DataFrame:
    """Number the runs of equal texts in each range, and compute each run's size and smallest id."""
    normalised = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE, " ").cast(
        "binary"
    )
    splitters = Splitters.sample(docs, _range_key(normalised))
    content = col("content")
    with_range_df = docs.select(
        "doc_id", row_key("text").alias("row_key"), normalised.alias("content")
    ).withColumn("range", splitters.range_of(_range_key(content)))

    def matches_boundary(splitter_index: Column) -> Column:
        return get(splitters.keys, splitter_index)["text"].eqNullSafe(
            _text_key(content)
        )

    task_id = splitters.task_of(col("range"), shuffle_partitions(docs.sparkSession))
    sort_cols = (content, asc_nulls_last("doc_id"), "row_key")
    ordered_window = Window.partitionBy("range", "task").orderBy(*sort_cols)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy("range", "task", "run")
    return (
        repartition_by_range_id(with_range_df.withColumn("task", task_id), "task")
        .withColumn("is_first", ~content.eqNullSafe(lag(content).over(ordered_window)))
        .withColumn("run", count_if("is_first").over(cumulative_window))
        .withColumn(
            "at_border",
            matches_boundary(col("range") - 1) | matches_boundary(col("range")),
        )
        .withColumn("text_sha256", sha2(content, 256))
        .withColumn("content", when(col("is_first") & col("at_border"), content))
        .withColumn("first_id", F.min("doc_id").over(run_window))
        .withColumn("size", count("*").over(run_window))
        .drop("task")
    )


def _merge_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Merge runs of the same text across range boundaries. A text has at most one run per range."""
    text_window = Window.partitionBy("content")
    rank_window = text_window.orderBy(asc_nulls_last("first_id"), "range")
    return runs_df.filter(col("content").isNotNull()).select(
        "range",
        "run",
        col("size").alias("run_size"),
        F.min("first_id").over(text_window).alias("joined_id"),
        F.sum("size").over(text_window).alias("joined_size"),
        (row_number().over(rank_window) == 1).alias("leads"),
    )
