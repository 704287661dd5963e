"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from skyledger.storage import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_row_position(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str = "row_position"
) -> DataFrame:
    """Sort a DataFrame by a unique key and add a 1-based row number.

    Rows are numbered within each range partition and offset by the row counts of the preceding
    partitions. Only those counts, one per shuffle partition, are collected to the driver. The
    checkpoint ensures that counting and numbering use the same partition boundaries.
    """
    index_columns = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id() % (1 << _ROW_BITS),
    }
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(index_columns))
    counts = dict(sorted_df.groupBy("_range").count().collect())
    sizes = [
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    ]
    offsets = lit(list(accumulate(sizes, initial=1)))
    position = offsets[col("_range")] + col("_row")
    return sorted_df.select(*df.columns, position.alias(output_column))
