from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from skyledger.operators.file_inventory import (
    find_duplicate_files,
    find_unread_files,
    build_inventory,
)
from tests.archives import ARRIVAL, csv, table
from tests.compare import assert_rows

TWO_ROWS = csv("2020,A", "", "2021,A")

# (file name, age in days, content)
FILES = (
    ("first.csv", 9, TWO_ROWS),
    ("again.csv", 0, TWO_ROWS),
    ("first.csv.tmp", 10, TWO_ROWS),
    ("LOUD.CSV", 7, csv("2020,B")),
    ("_draft.csv", 6, csv("2020,C")),
    ("notes.txt", 0, "one line"),
    ("header.csv", 1, csv()),
    ("header too.csv", 0, csv()),
)


@pytest.fixture(scope="module")
def inventory(spark) -> DataFrame:
    rows = [(name, ARRIVAL - timedelta(days=age), text) for name, age, text in FILES]
    return build_inventory(table(spark, "raw_files", *rows))


def test_only_later_non_empty_input_files_are_flagged_as_duplicates(inventory):
    assert_rows(find_duplicate_files(inventory), ("again.csv", "first.csv", 2))


def test_unread_file_is_marked_lost_unless_an_input_file_has_its_rows(inventory):
    assert_rows(
        find_unread_files(inventory).select(
            "file_name", "reason", "is_stale", "is_lost"
        ),
        ("first.csv.tmp", "unfinished", True, False),
        ("LOUD.CSV", "wrong_case", True, True),
        ("_draft.csv", "hidden", False, True),
        ("notes.txt", "other_type", False, False),
    )
