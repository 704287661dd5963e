"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and is materialised before the next one starts, so
losing an executor only recomputes part of one stage.

Every stage treats null text as empty, processes long texts without truncation, and returns empty
output for empty input. Deduplication keeps the smallest id (nulls last) and one of any identical
rows. Extra columns, regardless of name, pass through every stage but the last unchanged.

    spark-submit corpus_pipeline.py --data_dir /data/corpus --output_path /data/sequences
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.corpus import load_documents, load_training_labels
from skyledger.llm.exact_dedup import drop_exact_duplicates
from skyledger.llm.mixing import mix_documents
from skyledger.llm.near_dedup import drop_near_duplicates
from skyledger.llm.packing import assemble_sequences
from skyledger.llm.queries import END_OF_DOCUMENT_ID, SOURCE_WEIGHTS, pack_documents
from skyledger.llm.toxicity import drop_toxic, fit_toxicity
from skyledger.session import session_builder
from skyledger.storage import ManagedFolder, read_parquet, scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the training labels and drop the documents it flags."""
    return drop_toxic(
        docs, fit_toxicity(docs, load_training_labels(spark, sf_dir, "toxic"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalised text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source so that its share of the words matches its weight."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents, including repeats, and pack their chunks and ids into sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``.

    Each stage's output is deleted once the next is written, so at most two exist at a time.
    """
    docs = load_documents(spark, sf_dir)
    scratch_dir = scratch_folder(spark, "pipeline")
    previous_output = None
    for name, stage in STAGES:
        stage_output = ManagedFolder(spark, scratch_dir, name)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(stage_output.path)
        if previous_output:
            previous_output.remove()
        docs = read_parquet(spark, result_df.schema, stage_output.path)
        previous_output = stage_output
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the sequences to Parquet, padded with the end-of-document id."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data_dir", required=True, help="folder of the documents and labels"
    )
    parser.add_argument(
        "--output_path", required=True, help="new folder for the sequences"
    )
    args = parser.parse_args(argv)
    packed_df = run(session_builder().getOrCreate(), args.data_dir)
    assemble_sequences(packed_df, END_OF_DOCUMENT_ID).write.parquet(args.output_path)


if __name__ == "__main__":
    main()
