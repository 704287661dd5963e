"""Corpus operators with production settings, each exposed as a function of ``(spark, data_dir)``.

A ``<QUERY>_SQL`` constant is the DuckDB equivalent for the query's columns that SQL can express.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from skyledger.llm.corpus import is_held_out, load_documents, load_training_labels
from skyledger.llm.exact_dedup import find_exact_duplicates
from skyledger.llm.expressions import hex64, text_or_empty
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.mixing import plan_mix
from skyledger.llm.near_dedup import find_near_duplicates
from skyledger.llm.packing import chunk_documents, pack_pieces
from skyledger.llm.pii.model import fit_default_model
from skyledger.llm.pii.redaction import find_pii
from skyledger.llm.quality import score_quality
from skyledger.llm.sharding import assign_shards, add_size_and_group
from skyledger.llm.toxicity import fit_toxicity, score_toxicity
from skyledger.storage import materialize

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
MAX_PADDING = 0.02


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon learned from the training labels."""
    docs = load_documents(spark, data_dir)
    model = fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic"))
    return _with_held_out(score_toxicity(docs, model))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    pii_df = find_pii(load_documents(spark, data_dir), fit_default_model(spark))
    base_spans = F.filter("spans", lambda span: span.is_base)
    return pii_df.select(
        "doc_id",
        *map(count_spans, ["email", "ip", "card", "phone"]),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    plan = plan_mix(load_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of eight shards of roughly equal byte size."""
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sized_docs = add_size_and_group(load_documents(spark, data_dir))
    sizes_df = materialize(
        sized_docs.select("doc_id", "size", "group", checksum), "sizes"
    )
    return assign_shards(sizes_df).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses detected in each document."""
    return scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        "containment",
    )


EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id) = 1 AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(load_documents(spark, data_dir)).drop("row_key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. There are no URLs, so source and language act as host and path."""
    labels = load_training_labels(spark, data_dir, "quality")
    docs = load_documents(spark, data_dir)
    return _with_held_out(
        score_quality(docs, labels, host=col("source"), path=col("lang"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(load_documents(spark, data_dir))
    return clusters.select(
        "doc_id", hex64("fingerprint").alias("fingerprint"), "component_id"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    return pack_documents(load_documents(spark, data_dir), keep_ids=False)


def pack_documents(
    docs: DataFrame, keep_ids: bool = True, tokenizer_dir: str | None = None
) -> DataFrame:
    """Chunk, checksum and pack token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = chunk_documents(docs, path, END_OF_DOCUMENT_ID, by_word=True)
    metadata_cols = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    passthrough_cols = [*metadata_cols, "ids"] if keep_ids else metadata_cols
    return pack_pieces(chunks, max_padding=MAX_PADDING, carry=passthrough_cols)


def _with_held_out(scores: DataFrame) -> DataFrame:
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])
