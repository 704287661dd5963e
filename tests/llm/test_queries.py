"""Test the queries and the pipeline against the sample corpus and synthetic corpora."""

import re
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import concat, lit, sha2, unhex

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.corpus import is_held_out, load_training_labels
from skyledger.session import create_small_df
from skyledger.storage import materialize
from tests.compare import assert_rows, assert_same_rows, explain_plan
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, edge_case_corpus, random_text

JVM_ONLY_QUERIES = [
    queries.personal_data_spans,
    queries.source_mix,
    queries.license_report,
    queries.exact_copies,
]


def write_corpus(data_dir, docs, labels=()) -> str:
    labels = create_small_df(
        docs.sparkSession, labels, "doc_id bigint, quality int, toxic int"
    )
    pq.write_table(docs.toArrow(), data_dir / "documents.parquet")
    pq.write_table(labels.toArrow(), data_dir / "labels.parquet")
    return str(data_dir)


def test_exact_copies_match_reference_sql(spark, medium_archive):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_archive}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_COPIES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, medium_archive).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_predictions_are_accurate_for_both_classes(
    spark, medium_archive, query, label
):
    labels_df = spark.read.parquet(f"{medium_archive}/labels.parquet")
    held_out_df = (
        query(spark, medium_archive).where("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy(label).avg("predicted").collect())
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.9


def test_training_labels_exclude_held_out_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, corpus(spark, []), [(n, 1, 0) for n in range(-20, 20)]
    )
    expected = [(n, 0) for n in range(-20, 20) if zlib.crc32(str(n).encode()) % 4 != 2]
    assert_rows(load_training_labels(spark, data_dir, "toxic"), *expected)
    assert corpus(spark, [(None,)]).select(is_held_out()).first()[0] is False


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, small_archive, monkeypatch, query
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    assert materialize(query(spark, small_archive), "result").count() == 200
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))


def test_pii_spans_are_serialized_and_hashed(spark, tmp_path):
    # The addresses and the password are synthetic test data.
    data_dir = write_corpus(
        tmp_path, corpus(spark, [(1, "é a@b.co 10.0.0.1 password=hunter2024")])
    )
    spans_df = queries.personal_data_spans(spark, data_dir)
    assert_rows(
        spans_df.drop("base_sha256"), (1, 1, 1, 0, 0, "email:2:8,ip:9:17,secret:27:37")
    )
    assert not spans_df.where(
        spans_df.base_sha256 == sha2(lit("email:2:8,ip:9:17"), 256)
    ).isEmpty()


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_rows = [
        (doc_id, random_text(doc_id, 3000), "en", "ab"[doc_id > 1])
        for doc_id in range(7)
    ]
    toxic_row = (10, "you stupid idiot, you moron", "en", "a")
    exact_duplicate = (11, clean_rows[0][1].replace(" ", "\n "), "en", "b")
    near_duplicate = (12, clean_rows[1][1] + " more", "en", "b")
    docs = edge_case_corpus(
        spark, [*clean_rows, toxic_row, exact_duplicate, near_duplicate]
    )
    data_dir = write_corpus(tmp_path, docs)
    columns = docs.columns
    counts_by_stage = []

    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir), name)
        counts_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )

    assert [sorted(id_counts)[7:] for id_counts in counts_by_stage[:3]] == [
        [11, 12],
        [12],
        [],
    ]
    assert (
        counts_by_stage[3][0] + counts_by_stage[3][1],
        counts_by_stage[3].total(),
    ) == (5, 7)
    pieces = docs.collect()
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == counts_by_stage[3]
    )
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, edge_case_corpus(spark, rows))
    )
    expected = {None, -7, 1, 4, 5, 2**63 - 1} if rows else set()
    assert {piece.doc_id for piece in packed_df.collect()} == expected


def test_cli_writes_padded_sequences_from_invalid_utf8(spark, tmp_path):
    # Append synthetic bytes that are not valid UTF-8.
    malformed_text = concat("text", unhex(lit("C328FF")).cast("string"))
    docs = corpus(spark, [(doc_id, random_text(doc_id, 50)) for doc_id in range(3)])
    data_dir = write_corpus(tmp_path, docs.withColumn("text", malformed_text))
    corpus_pipeline.main(
        ["--data_dir", data_dir, "--output_path", f"{data_dir}/sequences"]
    )
    (sequence,) = pq.read_table(f"{data_dir}/sequences").to_pylist()
    assert len(sequence["ids"]) == 4 * 4096 and sequence["length"] > 150
