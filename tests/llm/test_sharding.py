import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.sharding import assign_shards, add_size_and_group, write_shards
from tests.compare import assert_rows, assert_same_frames
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    edge_case_corpus,
    corpus_from_texts,
    random_text,
)


def collect_shards(docs: DataFrame, num_shards: int = 8) -> pd.DataFrame:
    assignments = (
        assign_shards(add_size_and_group(docs), num_shards).toArrow().to_pandas()
    )
    assert assignments.shard.between(0, num_shards - 1).all()
    for _, slots in assignments.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    return assignments


def test_shard_boundaries_round_to_nearest_row_boundary(spark):
    docs = corpus_from_texts(spark, ["x" * (size - 1) for size in (4, 4, 3, 5, 9, 5)])
    input_df = add_size_and_group(docs).withColumn("group", col("doc_id"))
    assignments_df = assign_shards(input_df, 3).select("doc_id", "shard", "slot")
    assert_rows(
        assignments_df, (0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 0), (4, 2, 0), (5, 2, 1)
    )


def test_small_duplicate_groups_stay_in_one_shard(spark):
    assignments = collect_shards(
        corpus_from_texts(spark, [random_text(i // 4, 10) for i in range(2001)])
    )
    sizes = assignments.groupby("shard")["size"].sum()
    assert assignments.groupby("text").shard.nunique().max() == 1
    assert len(sizes) == 8 and sizes.max() < 1.04 * sizes.mean()


def test_skewed_group_is_split_across_shards(spark):
    assignments = collect_shards(
        corpus_from_texts(spark, [random_text(i * (i % 3), 10) for i in range(3000)])
    )
    sizes = assignments.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.04 * sizes.mean()


def test_shard_assignment_is_independent_of_partitioning(spark, configure):
    docs = add_size_and_group(
        corpus_from_texts(spark, [random_text(i, i) for i in range(200)])
    )
    baseline_df = assign_shards(docs)
    configure("spark.sql.shuffle.partitions", "3")
    assert_same_frames(assign_shards(docs.repartition(7)), baseline_df)


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(EDGE_CASE_ROWS, 8), (EDGE_CASE_ROWS, 1), (EDGE_CASE_ROWS[:1], 8), ([], 8)],
)
def test_each_edge_case_row_is_assigned_one_slot(spark, rows, shards):
    assignments = collect_shards(edge_case_corpus(spark, rows), shards)
    assert sorted(assignments["size"]) == sorted(
        len((row[1] or "").encode()) + 1 for row in rows
    )
    assert (assignments.position == "extra").all()


def test_written_shards_contain_all_documents(spark, tmp_path):
    docs = corpus(spark, EDGE_CASE_ROWS[:-1])
    write_shards(docs, str(tmp_path / "shards"), 2)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 2
    assert_same_frames(
        spark.read.parquet(str(tmp_path / "shards")).select(docs.columns), docs
    )
