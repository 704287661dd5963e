"""Load CSV files with differing headers into one table.

Spark's CSV reader applies the same column order to every file in a scan. This module resolves
column positions from each file's own header instead, and supports any number of distinct headers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, when

from skyledger.functions.csv_text import is_missing, parse_number
from skyledger.schema import MEASURES, READING_COLUMNS
from skyledger.sources.headers import header_positions
from skyledger.sources.input_folder import InputFolder


def read_by_name(input_folder: InputFolder) -> DataFrame:
    """Read the data rows of all input files, mapping columns by each file's header.

    For duplicate column names, the first occurrence is used. Missing columns and tokens such as
    ``NA`` become null. Each task reads the headers of its own files, which avoids a join.
    """
    rows_df = input_folder.data_rows().withColumn(
        "positions", header_positions(col("uri"))
    )
    string_columns = []
    for index, column in enumerate(READING_COLUMNS):
        field = get("fields", col("positions")[index])
        string_columns.append(when(~is_missing(field), field).alias(column))
    numeric_columns = {name: parse_number(col(name)) for name in MEASURES}
    return rows_df.select("file_name", *string_columns).withColumns(numeric_columns)
