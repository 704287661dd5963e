"""Corpus table loaders, the training/held-out split, and row keys."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    crc32,
    explode,
    lit,
    row_number,
    struct,
    xxhash64,
)

from skyledger.functions.draws import row_seed, uniform
from skyledger.storage import escape_glob

_FOLDS = 4
_HELD_OUT_FOLD = 2


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet"))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id`` and ``label_col``, aliased to ``label``, for the training split."""
    labels_df = spark.read.parquet(escape_glob(f"{data_dir}/labels.parquet"))
    return labels_df.filter(~is_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )


def is_held_out() -> Column:
    """Check whether a row is in the 25% fold held out from training. False for a null id."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % _FOLDS
    return fold.eqNullSafe(_HELD_OUT_FOLD)


def get_consistent_labels(labels_df: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values and ids with both labels."""
    label = col("label").cast("int")
    return (
        labels_df.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows, selected and ordered by hash for reproducibility.

    A filter first reduces the table to slightly more than ``max_rows`` rows. Without it, every task
    would send its own top ``max_rows`` rows to the global limit.
    """
    random_value = uniform(row_seed(0, *df.columns), "sample")
    fraction = (max_rows + 10 * math.sqrt(max_rows)) / max(df.count(), 1)
    return df.filter(random_value < fraction).orderBy(random_value).limit(max_rows)


def row_key(*columns: str) -> Column:
    """Build a key from ``doc_id`` and a hash of ``columns``, as ids may be null or duplicated."""
    return struct(col("doc_id"), xxhash64(*columns).alias("content"))


def select_rows_by_key(
    docs: DataFrame, key: Column, selected_keys_df: DataFrame
) -> DataFrame:
    """Filter and replicate documents using a narrow key table, shuffling the documents only once.

    ``selected_keys_df`` has ``row_key`` and ``copies`` columns, and ``copies`` is summed per key.
    Documents that share a key are deduplicated, keeping the one whose non-text columns sort first.
    """
    copy_counts_df = selected_keys_df.groupBy("row_key").agg(
        F.sum("copies").cast("int").alias("copies")
    )
    # Cast the join key up front. A cast in the join, even for nullability, would reshuffle the texts.
    join_key = key.cast(selected_keys_df.schema["row_key"].dataType)
    keyed_df = docs.select(join_key.alias("row_key"), struct("*").alias("row"))
    dedup_window = Window.partitionBy("row_key").orderBy(
        col("row").dropFields("text").cast("string")
    )
    return (
        keyed_df.withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
        .join(copy_counts_df.hint("merge"), "row_key")
        .select("row", explode(array_repeat(lit(0), col("copies"))))
        .select("row.*")
    )
