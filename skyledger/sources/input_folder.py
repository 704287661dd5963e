"""Batch and streaming reads from a directory of incoming CSV files."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from skyledger import storage
from skyledger.functions.csv_text import (
    is_blank,
    parse_number,
    split_fields,
    strip_carriage_return,
)
from skyledger.schema import EXPORT_FOLDER_KEY, MEASURES, READING_COLUMNS
from skyledger.session import batched_listing
from skyledger.sources.file_stream import file_stream
from skyledger.sources.headers import header_of, is_header

_OPTIONS = {
    "pathGlobFilter": "[!_.]*.csv",
    # Also disables partition discovery, so unrelated subdirectories are not read as partitions.
    "recursiveFileLookup": True,
    # Do not treat a lone carriage return as a line terminator.
    "lineSep": "\n",
    # On a local disk, Hadoop's checksum file lookup fails for names that contain a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

_SCANNED_URI = "_metadata.file_path"


class InputFolder:
    """Reads the ``.csv`` files in a directory, excluding names that start with _ or a dot.

    The per-city partitions of a CSV export are included, so an export can be used as input. Their
    files are identified by relative path. All other subdirectories are ignored.

    A file's first non-blank line is its header, and every later non-blank line is a data row.
    Batch loads, validation and streams all start from the same lines, and large files are split
    across tasks. Every returned DataFrame has ``file_name`` as its first column.

    The file listing is cached on first read, so all steps of a run see the same files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        if not storage.is_folder(spark, path):
            raise FileNotFoundError(f"Input folder {path} does not exist")
        self.spark = spark
        self.path = path
        self._uri = storage.qualified_uri(spark, path)
        self._pattern = storage.escape_glob(path)
        self._listed: DataFrame | None = None

    def list_again(self) -> None:
        """Invalidate the cached file listing so that later reads pick up new files."""
        self._listed = None

    def readings(self) -> DataFrame:
        """Parse data rows into the fixed seven-column schema by position, ignoring the header.

        Missing and empty fields become null, and extra fields are ignored. A non-numeric measure
        becomes null without affecting the rest of the row.
        """
        return _parse_by_position(self.data_rows())

    def stream(self) -> DataFrame:
        """Return the rows of :meth:`readings` as a stream that processes each file once."""
        return _parse_by_position(
            self._data_rows(self._scan("text", file_stream(self.spark)))
        )

    def data_rows(self) -> DataFrame:
        """Return each data row's source file ``uri`` and its ``fields`` as strings."""
        return self._data_rows(self._texts())

    def lines(self) -> DataFrame:
        """Return every non-blank ``line``, including headers.

        ``split_start`` is the byte offset of the line's file split, and ``line_order`` increases
        monotonically within that split.
        """
        return self._filled_lines(self._texts()).select(
            self._name(_SCANNED_URI),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("line_order"),
            _line().alias("line"),
        )

    def headers(self) -> DataFrame:
        """Return each input file's ``header``, or null if it has none. No data rows are read."""
        return self._files().select(
            self._name("uri"), header_of(col("uri")).alias("header")
        )

    def file_names(self) -> DataFrame:
        """Return one row per input file, including the zero-byte files that scans skip."""
        return self._files().select(self._name("uri"))

    def count_files(self) -> int:
        """Return the number of input files."""
        return self._files().count()

    def manifest(self) -> DataFrame:
        """Return each input file's ``size_bytes`` from a fresh listing, without opening files."""
        files_df = self._scan("binaryFile", self.spark.read)
        return (
            files_df.select(col(_SCANNED_URI).alias("uri"), "length")
            .unionByName(storage.listed_files(files_df).withColumn("length", lit(0)))
            .filter(self._is_input("uri"))
            .groupBy(self._name("uri"))
            .agg(F.max("length").alias("size_bytes"))
        )

    def _scan(
        self, file_format: str, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        with batched_listing(self.spark):
            return reader.load(self._pattern, file_format, **_OPTIONS)

    def _texts(self) -> DataFrame:
        if self._listed is None:
            self._listed = self._scan("text", self.spark.read)
        return self._listed

    def _files(self) -> DataFrame:
        return storage.listed_files(self._texts()).filter(self._is_input("uri"))

    def _filled_lines(self, text_df: DataFrame) -> DataFrame:
        return text_df.filter(self._is_input(_SCANNED_URI) & ~is_blank(_line()))

    def _data_rows(self, text_df: DataFrame) -> DataFrame:
        flagged_df = self._filled_lines(text_df).select(
            col(_SCANNED_URI).alias("uri"),
            _line().alias("line"),
            is_header().alias("is_header"),
        )
        fields = split_fields(col("line")).alias("fields")
        return flagged_df.filter(~col("is_header")).select(
            self._name("uri"), "uri", fields
        )

    def _is_input(self, uri: str) -> Column:
        return self._is_direct(uri) | col(uri).startswith(
            f"{self._uri}/{EXPORT_FOLDER_KEY}="
        )

    def _is_direct(self, uri: str) -> Column:
        """Check whether a file is a direct child of the input directory.

        Compares only lengths to stay cheap: Spark pushes this filter down to the file listing but
        also re-evaluates it for each row.
        """
        parent_length = octet_length(uri) - octet_length(substring_index(uri, "/", -1))
        return parent_length == len(self._uri.encode()) + 1

    def _name(self, uri: str) -> Column:
        rel_path = substr(uri, lit(len(self._uri) + 2))
        encoded = when(self._is_direct(uri), substring_index(uri, "/", -1)).otherwise(
            rel_path
        )
        decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
        return (
            when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")
        )


def _line() -> Column:
    return strip_carriage_return(col("value"))


def _parse_by_position(rows_df: DataFrame) -> DataFrame:
    columns = []
    for position, name in enumerate(READING_COLUMNS):
        field = get("fields", position)
        value = parse_number(field) if name in MEASURES else when(field != "", field)
        columns.append(value.alias(name))
    return rows_df.select("file_name", *columns)
