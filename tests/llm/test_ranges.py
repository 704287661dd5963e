import random
from collections import Counter
from itertools import accumulate
from operator import add

from pyspark.sql.functions import col

from skyledger.llm.expressions import complex_lit, count_at_most, prefix_scan
from skyledger.llm.ranges import with_prefix_sums
from skyledger.session import create_small_df
from tests.compare import assert_rows
from tests.llm.corpora import max_partition_rows


def test_prefix_sums_restart_per_group_and_avoid_partition_skew(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", str(number % 40)]), number, number % 7)
        for number in range(4000)
    ]
    df = create_small_df(
        spark, rows, "name string, number int, amount bigint"
    ).repartition(5)
    expected, running_totals = [], Counter()
    for name, number, amount in rows:
        expected.append((name, number, amount, running_totals[name]))
        running_totals[name] += amount

    result_df = with_prefix_sums(
        df, ["number"], {"before": col("amount")}, restart="name"
    )

    assert_rows(result_df, *expected)
    assert max_partition_rows(result_df) < len(rows) / 4


def test_prefix_scan_returns_running_sums_for_any_length(spark):
    arrays = [list(range(1, length + 1)) for length in range(19)]
    df = create_small_df(spark, zip(arrays), "numbers array<int>")
    actual = [sums for (sums,) in df.select(prefix_scan(col("numbers"), add)).collect()]
    assert actual == [list(accumulate(array)) for array in arrays]


def test_count_at_most_handles_ties_and_empty_arrays(spark):
    for sorted_values in ([], [2], [1, 1, 3, 3], [0, 1, 2, 3, 4]):
        count = count_at_most(
            complex_lit(sorted_values, "array<bigint>"), len(sorted_values), col("id")
        )
        expected = [
            (value, sum(item <= value for item in sorted_values)) for value in range(5)
        ]
        assert_rows(spark.range(5).withColumn("count", count), *expected)
