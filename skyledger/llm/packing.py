"""Pack tokenised documents into training sequences with minimal padding.

Documents longer than a sequence are split into pieces; shorter ones are split only to meet a
padding limit. The minimum bin slack heuristic builds packing patterns from a corpus-wide histogram
of piece lengths. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    make_valid_utf8,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from skyledger.llm.bin_slack import PackingPattern, plan_windows, plan_with_splits
from skyledger.llm.expressions import complex_lit, text_or_empty
from skyledger.llm.ranges import with_prefix_sums
from skyledger.llm.tokens import TextEncoder, WordEncoder
from skyledger.session import create_small_df
from skyledger.storage import materialize

DEFAULT_CAPACITY = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BATCH_BYTES = 4 << 20
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOTS_SCHEMA = (
    "slot_length bigint, first_rank bigint, last_rank bigint, per_window bigint, "
    "first_sequence bigint, first_offset bigint"
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = DEFAULT_CAPACITY,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). ``by_word`` selects the faster
    :class:`WordEncoder`. The tokenizer file is read on the driver.

    Null or empty text yields one piece containing only ``eos_id``, and long text is never
    truncated. Duplicate rows are chunked independently, null document IDs are preserved, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        SimpleNamespace(definition=definition)
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        state = tokenizer_bc.value
        if not hasattr(state, "encoder"):
            state.encoder = (WordEncoder if by_word else TextEncoder)(state.definition)
        for batch in batches:
            for sub_batch in _split_batch(batch):
                yield _build_pieces_batch(
                    sub_batch["doc_id"],
                    state.encoder.encode(sub_batch["text"]),
                    eos_id,
                    capacity,
                )
                pa.default_memory_pool().release_unused()

    text = make_valid_utf8(text_or_empty()).alias("text")
    return docs.select(col("doc_id").cast("bigint"), text).mapInArrow(
        chunk_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    max_padding: float | None = None,
    carry: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Requires ``doc_id``, ``start`` and a ``length`` of at most ``capacity``. If ``max_padding`` (a
    fraction of the token count) is set, ``ids`` is also required, and pieces are re-read and split
    further when packing them whole would exceed it. The ``carry`` columns are evaluated on the
    final pieces and passed through; any named ``sequence_id`` or ``offset`` are overwritten.

    Pieces of equal length, including duplicates, are assigned in hash order of ``doc_id`` and
    ``start``. Only the length histogram is collected, and the broadcast plan has a few rows per
    length. Empty input returns an empty DataFrame.
    """

    def materialize_pieces(df: DataFrame) -> DataFrame:
        projected = df.select(
            "doc_id", "start", "length", struct(*carry).alias("piece")
        )
        return materialize(projected, "pieces")

    materialized = materialize_pieces(pieces)
    histogram = dict(materialized.groupBy("length").count().collect())
    if max_padding is None:
        patterns = plan_windows(histogram, capacity)
    else:
        splits, patterns = plan_with_splits(histogram, capacity, max_padding)
        if splits:
            materialized = materialize_pieces(_split_pieces(pieces, splits, capacity))
    slots = create_small_df(
        pieces.sparkSession, _generate_slots(patterns), _SLOTS_SCHEMA
    )

    sort_keys = [xxhash64("doc_id", "start")]
    ranked = with_prefix_sums(
        materialized, sort_keys, {"rank": lit(1)}, restart="length"
    )
    in_slot = col("rank").between(col("first_rank"), col("last_rank"))
    assigned = ranked.join(
        broadcast(slots), (col("length") == col("slot_length")) & in_slot
    )
    sequence_id = expr("first_sequence + (rank - first_rank) div per_window")
    offset = expr("first_offset + (rank - first_rank) % per_window * length")
    piece = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, unpadded ``length`` and ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", F.hex("ids").alias("digits"))))
    length = F.sum("length")
    pad_length = (
        when(bit_count(length) == 1, 0).otherwise(capacity - length).cast("int")
    )
    padding = repeat(lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    ids = unhex(concat(array_join(pieces["digits"], ""), padding))
    return packed.groupBy("sequence_id").agg(length.alias("length"), ids.alias("ids"))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of bounded text size, not counting each slice's first document."""
    slice_ids = (
        np.cumsum(pc.binary_length(batch["text"]), dtype=np.int64) // _TEXT_BATCH_BYTES
    )
    starts = np.unique(slice_ids, return_index=True)[1].tolist()
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _build_pieces_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    text_tokens = token_ids.value_lengths().to_numpy().astype(np.int64)
    flat_ids = np.insert(token_ids.flatten().to_numpy(), text_tokens.cumsum(), eos_id)
    doc_tokens = text_tokens + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    start = (
        np.arange(len(doc_idx)) - (piece_counts.cumsum() - piece_counts)[doc_idx]
    ) * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    byte_offsets = np.r_[0, length.cumsum() * _TOKEN_ID_DTYPE.itemsize]
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(flat_ids.astype(_TOKEN_ID_DTYPE, copy=False)),
    ]
    binary_ids = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
        pa.binary()
    )
    columns = [doc_ids.take(doc_idx), start, length, doc_tokens[doc_idx], binary_ids]
    return pa.record_batch(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])


def _split_pieces(
    pieces: DataFrame, splits: Mapping[int, list[int]], capacity: int
) -> DataFrame:
    """Split each piece whose length is in ``splits`` into parts of the listed lengths."""

    def get_spans(length: int) -> list[tuple[int, int]]:
        part_lengths = splits.get(length, [length])
        return list(zip(accumulate(part_lengths, initial=0), part_lengths))

    spans_by_length = complex_lit(
        list(map(get_spans, range(capacity + 1))), "array<array<array<bigint>>>"
    )
    span = explode(spans_by_length[col("length").cast("int")]).alias("span")
    piece = col("whole")
    offset = col("span")[0]
    length = col("span")[1]
    ids = substring(
        piece["ids"],
        offset * _TOKEN_ID_DTYPE.itemsize + 1,
        length * _TOKEN_ID_DTYPE.itemsize,
    )
    part = piece.withField("start", piece["start"] + offset).withField("length", length)
    return (
        pieces.select(struct("*").alias("whole"), span)
        .select(part.withField("ids", ids).alias("part"))
        .select("part.*")
    )


def _generate_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and piece length, mapping a rank range to sequence positions."""
    next_rank, sequence_id = Counter(), 0
    for piece_counts, num_windows in patterns:
        offset = 0
        for length, count in sorted(piece_counts.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_windows - 1, count, sequence_id, offset
            next_rank[length] += count * num_windows
            offset += count * length
        sequence_id += num_windows
