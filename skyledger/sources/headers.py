"""Detect and read CSV headers on the executors, without a shuffle.

Spark's readers cannot stop after one line, and a task reading a later split never sees the start
of the file. Tasks therefore open the file through Arrow and read only as far as the header.
"""

from collections.abc import Iterator
from io import BufferedReader

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, when, xxhash64

from skyledger.functions.csv_text import BYTE_ORDER_MARK, split_fields_py
from skyledger.schema import CSV_HEADER
from skyledger.storage import arrow_uri


def is_header() -> Column:
    """Flag the first row of each file in a text scan with blank lines already filtered out.

    Relies on the scan returning rows in order, file by file. Only one integer per row is sent to
    the Python worker.
    """

    @arrow_udf("boolean")
    def is_first_row(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = [0]
        for batch in batches:
            hashes = np.concatenate([previous_hash, batch.to_numpy()])
            yield pa.array((hashes[1:] != hashes[:-1]) & (hashes[1:] != 0))
            previous_hash = hashes[-1:]

    path_hash = xxhash64("_metadata.file_path").bitwiseOR(1)
    in_first_split = col("_metadata.file_block_start") == 0
    return is_first_row.asNondeterministic()(
        when(in_first_split, path_hash).otherwise(0)
    )


def header_of(uri: Column) -> Column:
    """Return the header of the file at a URI, or null if it has only blank lines."""

    @arrow_udf("string")
    def read_headers(uris: pa.Array) -> pa.Array:
        return pa.array([read_header(uri) for uri in uris.to_pylist()], pa.string())

    return read_headers(uri)


def header_positions(uri: Column) -> Column:
    """Return each ``CSV_HEADER`` name's zero-based index in the file's header, or -1 if absent."""

    @arrow_udf("array<int>")
    def resolve_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = {}
        for batch in batches:
            uris = batch.dictionary_encode()
            cache = {
                uri: cache.get(uri) or _positions(uri)
                for uri in uris.dictionary.to_pylist()
            }
            yield pa.array(cache.values(), pa.list_(pa.int32())).take(uris.indices)

    return resolve_positions(uri)


def read_header(uri: str) -> str | None:
    """Read a file's first non-blank line, regardless of its length or position."""
    filesystem, path = FileSystem.from_uri(arrow_uri(uri))
    with BufferedReader(filesystem.open_input_stream(path, compression=None)) as stream:
        for line_number, raw_line in enumerate(stream):
            line = (
                raw_line.decode(errors="replace").removesuffix("\n").removesuffix("\r")
            )
            if line_number == 0:
                line = line.removeprefix(BYTE_ORDER_MARK)
            if line.strip(" \t"):
                return line
    return None


def _positions(uri: str) -> list[int]:
    column_names = split_fields_py(read_header(uri) or "")
    return [
        column_names.index(name) if name in column_names else -1 for name in CSV_HEADER
    ]
