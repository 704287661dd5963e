"""Reshape measures from wide to long format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def unpivot_measures(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    value_column: str = "reading",
) -> DataFrame:
    """Unpivot ``values`` into ``measure`` and ``value_column``, dropping null values."""
    wide = df.select(
        *keys, *(value.alias(measure) for measure, value in values.items())
    )
    return wide.unpivot(list(keys), list(values), "measure", value_column).filter(
        col(value_column).isNotNull()
    )
