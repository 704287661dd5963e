"""Bitmask encoding for sets of days.

``bit_or`` aggregates up to 64 distinct days into one ``bigint`` on the map side, whereas a distinct
count or a window function would have to shuffle every day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bitwise_not,
    call_function,
    getbit,
    lit,
    lpad,
    reverse,
    sequence,
    shiftleft,
    shiftrightunsigned,
)

MASK_BITS = 64


def mask_bit(offset: Column) -> Column:
    """Return a bitmask with only bit ``offset`` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("bigint"), offset)


def mask_text(mask: Column | str) -> Column:
    """Format a bitmask as a 64-character binary string, least significant bit first."""
    return reverse(lpad(F.bin(mask), MASK_BITS, "0"))


def mask_runs(mask: Column) -> Column:
    """Return the runs of consecutive set bits as an array of ``(first, last)`` offsets."""

    def get_set_bit_offsets(bits: Column) -> Column:
        return F.filter(
            sequence(lit(0), lit(MASK_BITS - 1)),
            lambda offset: getbit(bits, offset) == 1,
        )

    run_starts = get_set_bit_offsets(mask.bitwiseAND(bitwise_not(shiftleft(mask, 1))))
    run_ends = get_set_bit_offsets(
        mask.bitwiseAND(bitwise_not(shiftrightunsigned(mask, 1)))
    )
    return arrays_zip(run_starts.alias("first"), run_ends.alias("last"))
