import re
from pathlib import Path

from skyledger.cli import COMMANDS
from skyledger.queries.catalog import all_queries

ROOT = Path(__file__).resolve().parent.parent


def table_entries(doc_path: str) -> set[str]:
    return set(
        re.findall(r"^\| `([\w-]+)` \|", (ROOT / doc_path).read_text(), re.MULTILINE)
    )


def test_every_query_is_documented():
    assert table_entries("docs/queries.md") == set(all_queries())


def test_every_command_is_documented():
    names = {command.__name__.replace("_", "-") for command in COMMANDS}
    assert names <= table_entries("README.md")
