import hashlib
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from skyledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_rows, assert_same_frames, explain_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    min_doc_id,
    edge_case_corpus,
    random_text,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        keep_id = min_doc_id(ids)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), digest


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_duplicate_groups_match_brute_force(spark, rows):
    assert_rows(
        find_exact_duplicates(edge_case_corpus(spark, rows)).drop("row_key"),
        *brute_force(rows),
    )


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    expected_rows = [EDGE_CASE_ROWS[index] for index in (0, 2, 3, 4, 6, 9, 10, 11)]
    assert_same_frames(
        drop_exact_duplicates(edge_case_corpus(spark)).drop("a.b"),
        edge_case_corpus(spark, expected_rows).drop("a.b"),
    )


def test_dedup_shuffles_documents_once(spark):
    plan = explain_plan(drop_exact_duplicates(edge_case_corpus(spark)))
    assert len(re.findall(r"Exchange\nInput.* row#", plan)) == 1


@pytest.mark.parametrize(
    ("broadcast_limit", "ids"), [("10m", 3000), ("-1", 3000), ("10m", 1)]
)
def test_hot_keys_with_checksum_collision_are_distinguished_without_skew(
    spark, configure, broadcast_limit, ids
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    prefix = "An opening that is longer than a splitter "
    # These two texts collide because they differ by a multiple of the CRC-32 polynomial.
    pair = next(
        [prefix + "@" * 12, prefix + suffix.decode()]
        for factor in range(1, 1 << 12)
        if (suffix := make_checksum_collision(b"@" * 12, factor)).isascii()
        and len(suffix.split()) == 1
    )
    assert zlib.crc32(pair[0].encode()) == zlib.crc32(pair[1].encode())
    texts = [
        pair[n % 3] if n % 3 < 2 else prefix + random_text(n % 900, 5)
        for n in range(3000)
    ]
    rows = [(index % ids, text) for index, text in enumerate(texts)]

    groups_df = find_exact_duplicates(corpus(spark, rows))

    assert_rows(groups_df.drop("row_key"), *brute_force(rows))
    sorted_run_files = [file for file in groups_df.inputFiles() if "-runs-" in file]
    assert (
        max(pq.read_metadata(file).num_rows for file in sorted_run_files)
        < len(rows) / 4
    )


def make_checksum_collision(text: bytes, factor: int) -> bytes:
    bits = int.from_bytes(text, "little")
    for shift in range(factor.bit_length()):
        bits ^= (factor >> shift & 1) * 0x1DB710641 << shift
    return bits.to_bytes(len(text), "little")
