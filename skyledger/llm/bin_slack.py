"""Minimum bin slack packing (Gupta and Ho, 1999; Fleszar and Hindi, 2002) on a length histogram.

Runtime depends on the capacity and barely on the counts, so a plan scales to any number of chunks.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """Chunk counts by length for one context window, and the number of windows packed that way."""

    pieces: Counter[int]
    windows: int


class PackingPlan(NamedTuple):
    """Part lengths for each chunk length that is split, and the packing patterns after splitting."""

    cuts: dict[int, list[int]]
    patterns: list[PackingPattern]


def plan_with_splits(
    histogram: Mapping[int, int], capacity: int, max_padding_ratio: float
) -> PackingPlan:
    """Build a plan with padding of at most ``max_padding_ratio`` of the tokens, last window aside.

    Chunks are split only if packing them whole exceeds that limit. In that case, the longest length
    in each underfilled window is split so that one part equals the window's slack, and the windows
    are replanned.
    """
    if not 0 <= max_padding_ratio < math.inf:
        raise ValueError("The padding must be a finite share that is not negative")
    total_tokens = sum(length * count for length, count in histogram.items())
    max_windows = math.ceil(total_tokens * (1 + max_padding_ratio) / capacity)
    parts_by_length = {length: [length] for length in histogram}
    while True:
        part_counts = Counter()
        for length, count in histogram.items():
            for part in parts_by_length[length]:
                part_counts[part] += count
        patterns = list(plan_windows(part_counts, capacity))
        splits = dict(_closing_splits(patterns, capacity, max_padding_ratio))
        if not splits or sum(pattern.windows for pattern in patterns) <= max_windows:
            return PackingPlan(
                {
                    length: parts
                    for length, parts in parts_by_length.items()
                    if len(parts) > 1
                },
                patterns,
            )
        for length, parts in parts_by_length.items():
            parts_by_length[length] = [
                subpart for part in parts for subpart in splits.get(part, [part])
            ]


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that pack all chunks in a length histogram, minimising each window's slack.

    Each window takes the longest remaining chunk, then the multiset of remaining lengths that
    leaves the least slack. The pattern repeats until one of its lengths has too few chunks left.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        max_length = lengths[-1]
        remaining[max_length] -= 1
        chunk_counts = solve_subset_sum(lengths, remaining, capacity - max_length)
        remaining[max_length] += 1
        chunk_counts[max_length] += 1
        num_windows = min(
            remaining[length] // count for length, count in chunk_counts.items()
        )
        for length, count in chunk_counts.items():
            remaining[length] -= count * num_windows
            if not remaining[length]:
                lengths.remove(length)
        yield PackingPattern(chunk_counts, num_windows)


def solve_subset_sum(
    sorted_lengths: Sequence[int], counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the multiset of lengths with the largest sum not exceeding ``capacity``.

    ``sorted_lengths`` must be ascending. Bit ``s`` of ``reachable_sums`` is set if a subset of the
    lengths tried so far sums to ``s``. Longer lengths are tried first, reserving shorter ones for
    gaps that nothing else can fill.
    """
    capacity_mask = (2 << capacity) - 1
    reachable_sums, history = 1, []
    for length in reversed(sorted_lengths[: bisect_right(sorted_lengths, capacity)]):
        history.append((length, reachable_sums))
        for _ in range(min(counts[length], capacity // length)):
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> capacity:
            break

    selected = Counter()
    remaining_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        while not (previous_sums >> remaining_sum) & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def _closing_splits(
    patterns: Sequence[PackingPattern], capacity: int, max_padding_ratio: float
) -> Iterator[tuple[int, list[int]]]:
    for chunk_counts, _ in patterns:
        used_tokens = sum(length * count for length, count in chunk_counts.items())
        slack = capacity - used_tokens
        max_length = max(chunk_counts)
        if used_tokens * max_padding_ratio < slack < max_length:
            yield max_length, [slack, max_length - slack]
