"""Tests for physical plans and skew handling when a hot key holds a third of all rows."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from skyledger.operators.lookup import Lookup
from skyledger.operators.ordering import with_row_position
from skyledger.queries.catalog import all_queries
from skyledger.sinks.csv_export import export_by_city
from skyledger.sources.input_folder import InputFolder
from tests.archives import observations, reading
from tests.compare import assert_same_frames, explain_plan

ROWS = 24_000


@pytest.fixture
def plan(spark, small_archive):
    return lambda name: explain_plan(all_queries()[name](spark, small_archive))


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame with a third of its rows on one hot key and the rest on 1,000 keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").otherwise((row_id % 1000).cast("string"))
    return spark.range(ROWS, numPartitions=12).select(key.alias("key"))


def count_plan_operators(plan_text: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan_text, re.MULTILINE))


def get_max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("csv_scan_typed", 0),
        ("csv_scan_by_name", 0),
        ("inject_nulls", 0),
        ("city_means", 1),
        ("dry_spells", 1),
        ("seasonal_model_fit", 1),
        ("imputation_audit", 2),
        ("monthly_anomalies", 2),
        ("heat_waves", 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_join(plan, name, shuffles):
    plan_text = plan(name)
    assert (
        count_plan_operators(plan_text, "Scan"),
        count_plan_operators(plan_text, "Exchange"),
    ) == (1, shuffles)
    assert "Join" not in plan_text


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(city,Quorvenhal)" in plan("city_history")
    assert "ReadSchema: struct<obs_date:string,city:string,rainfall:double>" in plan(
        "dry_spells"
    )


@pytest.mark.parametrize("name", ["extreme_days", "review_sample", "stuck_sensor_runs"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    skewed, configure
):
    counts_df = skewed.groupBy("key").count()
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert "SortMergeJoin" not in explain_plan(
        Lookup(counts_df, ["key"]).attach(skewed)
    )

    # Parquet compresses this column to almost nothing, so a file-size estimate would be too low.
    wide_df = counts_df.withColumn("note", lit("x" * 200))
    assert "SortMergeJoin" in explain_plan(
        Lookup(wide_df, ["key"], "count").attach(skewed)
    )


@pytest.mark.parametrize("weight", ["count", None])
def test_shuffle_join_lookup_spreads_hot_key_across_partitions(
    skewed, configure, weight
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    counts_df = skewed.groupBy("key").count()

    joined_df = Lookup(counts_df, ["key"], weight).attach(skewed)

    assert_same_frames(joined_df, skewed.join(counts_df, "key"))
    assert get_max_partition_size(joined_df) < ROWS / 8


def test_row_numbering_avoids_single_partition(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_position(spark.range(ROWS).repartition(5), [desc("id")])
    assert numbered_df.filter(col("row_position") == ROWS - col("id")).count() == ROWS
    assert get_max_partition_size(numbered_df) < ROWS / 4


def test_export_splits_skewed_city_across_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    rows = [reading(date(2020, 1, 1), "Hot", i / 7) for i in range(3000)]
    export_dir = export_by_city(observations(spark, rows).repartition(6), str(tmp_path))
    assert InputFolder(spark, export_dir).count_files() > 1
