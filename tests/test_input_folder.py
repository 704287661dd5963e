import io
import logging
from types import SimpleNamespace

import pytest

from skyledger.operators.file_quality import missing_columns
from skyledger.plans.input_checks import list_input, profile_folder
from skyledger.schema import CSV_HEADER
from skyledger.sources import headers
from skyledger.sources.by_name import read_by_name
from skyledger.sources.file_archive import unpack_files
from skyledger.sources.input_folder import InputFolder
from tests.archives import (
    ARRIVAL,
    HEADER,
    INF,
    NAN,
    edge_case_files,
    csv,
    table,
    write_files,
)
from tests.compare import assert_rows, assert_same_rows, explain_plan

NO_MEASURES = (None,) * 5
VALID_LINE = "2020,A,1,2,3,4,5"
VALID_ROW = ("2020", "A", 1, 2, 3, 4, 5)

# Synthetic malformed files and their expected rows when columns are mapped by position.
MALFORMED_FILES = {
    "end mark.csv": (
        csv(*[VALID_LINE] * 40, "\x1a"),
        [*[VALID_ROW] * 40, ("\x1a", None, *NO_MEASURES)],
    ),
    "form feed.csv": (
        "\f\n" + csv(VALID_LINE),
        [("Date", "City", *NO_MEASURES), VALID_ROW],
    ),
    "inner return.csv": (
        csv("2020,B\r,1,2,3,4,5", end="\r\n"),
        [("2020", "B\r", 1, 2, 3, 4, 5)],
    ),
    "wide.csv": (csv(VALID_LINE + "," * 120_000), [VALID_ROW]),
    "feed 12:00.csv": (csv(VALID_LINE), [VALID_ROW]),
}
BY_POSITION = [
    (name, *row) for name, (_, rows) in MALFORMED_FILES.items() for row in rows
]


@pytest.fixture(params=["128m", "500"], ids=["whole", "split"])
def damaged_folder(spark, tmp_path, configure, request) -> InputFolder:
    configure("spark.sql.files.maxPartitionBytes", request.param)
    files = {name: text for name, (text, _) in MALFORMED_FILES.items()}
    return InputFolder(spark, write_files(tmp_path / "in", files))


def test_missing_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        InputFolder(spark, str(tmp_path / "absent"))


def test_folder_without_input_files_logs_warning(spark, tmp_path, caplog):
    folder = InputFolder(spark, write_files(tmp_path, {"notes.txt": "x"}))
    with caplog.at_level(logging.WARNING):
        assert list_input(folder).isEmpty()
    assert "no CSV file" in caplog.text


def test_manifest_lists_only_top_level_csv_files(spark, tmp_path):
    files = {
        "é.csv": "é",
        "zero.csv": "",
        "old/a.csv": "x",
        "year=2020/a.csv": "x",
        "a.CSV": "x",
    }
    folder = InputFolder(
        spark, write_files(tmp_path / "in [1] 100% * é\U0001f327", files)
    )
    assert_rows(folder.manifest(), ("é.csv", 2), ("zero.csv", 0))
    assert folder.count_files() == 2


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    # These malformed lines are synthetic test data.
    text = csv(
        '2020-01-01,"Birch, East",NA,"12,5", 1e2 ,NaN,-Inf',
        "junk,NA,1",
        " \t",
        ',"",1,2,3,4,5,6',
        HEADER,
        header="\ufeffwhatever",
        end="\r\n",
    )
    assert_rows(
        InputFolder(spark, write_files(tmp_path, {"a.csv": text}))
        .readings()
        .drop("file_name"),
        ("2020-01-01", "Birch, East", None, None, 100, NAN, -INF),
        ("junk", "NA", 1, None, None, None, None),
        (None, None, 1, 2, 3, 4, 5),
        ("Date", "City", *NO_MEASURES),
    )


def test_read_by_name_maps_columns_using_per_file_header(spark, tmp_path):
    files = {
        "reversed.csv": csv("5,4,3,2,1,A,2020", header=",".join(reversed(CSV_HEADER))),
        "twice.csv": csv("x,1,2,NA", header='Note,"Rainfall",Rainfall,City'),
        "lower.csv": csv("2020,A,1,2,3,4,5", header=HEADER.lower()),
    }
    assert_rows(
        read_by_name(InputFolder(spark, write_files(tmp_path, files))),
        ("reversed.csv", "2020", "A", 1, 2, 3, 4, 5),
        ("twice.csv", None, None, None, 1, None, None, None),
        ("lower.csv", None, None, *NO_MEASURES),
    )


def test_read_by_name_is_independent_of_file_splits(spark, tmp_path, configure):
    folder = InputFolder(spark, write_files(tmp_path, edge_case_files()))
    unsplit_result = read_by_name(folder).toArrow()
    configure("spark.sql.files.maxPartitionBytes", "300")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    assert_same_rows(read_by_name(folder).toArrow(), unsplit_result)


def test_filter_excluding_header_does_not_drop_data_rows(spark, tmp_path):
    folder = InputFolder(
        spark,
        write_files(tmp_path, {"a.csv": csv(VALID_LINE), "b.csv": csv(VALID_LINE)}),
    )
    for df in (folder.readings(), read_by_name(folder)):
        assert_rows(
            df.filter("city = 'A'").limit(2).select("file_name"), ("a.csv",), ("b.csv",)
        )


def test_malformed_lines_load_by_position_and_match_profile_counts(damaged_folder):
    assert_rows(damaged_folder.readings(), *BY_POSITION)
    counts = [(name, len(rows)) for name, (_, rows) in MALFORMED_FILES.items()]
    assert_rows(
        profile_folder(damaged_folder).select("file_name", "data_rows"), *counts
    )


def test_malformed_lines_load_by_name(damaged_folder):
    mapped_rows = [row for row in BY_POSITION if row[0] != "form feed.csv"]
    unmapped_rows = [("form feed.csv", None, None, *NO_MEASURES)] * 2
    assert_rows(read_by_name(damaged_folder), *mapped_rows, *unmapped_rows)


def test_malformed_lines_load_as_stream(spark, damaged_folder, tmp_path):
    writer = damaged_folder.stream().writeStream.trigger(availableNow=True)
    output_path = str(tmp_path / "out")
    checkpoint_path = str(tmp_path / "checkpoint")
    writer.start(output_path, checkpointLocation=checkpoint_path).awaitTermination()
    assert_rows(spark.read.parquet(output_path), *BY_POSITION)


def test_missing_columns_check_avoids_full_file_scan(spark, tmp_path):
    padded_header = (
        "\ufeff" + " \r\n" * 50_000 + "x" * 200_000 + ",Date,City,Rainfall,Humidity"
    )
    files = {"a.csv": csv(VALID_LINE, header=padded_header), "b.csv": csv(VALID_LINE)}
    missing_df = missing_columns(
        InputFolder(spark, write_files(tmp_path, files)).headers()
    )
    assert_rows(missing_df, ("a.csv", "Temperature"))
    assert "Scan text" not in explain_plan(missing_df)


def test_read_header_does_not_read_entire_file(monkeypatch):
    class NonClosingBytesIO(io.BytesIO):
        def close(self) -> None:
            """Keep the stream open so the test can check the read position."""

    file = NonClosingBytesIO(csv(*[VALID_LINE] * 200_000).encode())
    fake_fs = SimpleNamespace(open_input_stream=lambda path, compression: file)
    monkeypatch.setattr(
        headers, "FileSystem", SimpleNamespace(from_uri=lambda uri: (fake_fs, uri))
    )
    assert headers.read_header("file:/a.csv") == HEADER
    assert file.tell() <= io.DEFAULT_BUFFER_SIZE


def test_unpack_files_preserves_exact_bytes(spark, tmp_path):
    files = {**edge_case_files(), "not compressed.gz": "plain"}
    rows = [(name, ARRIVAL, text) for name, text in files.items()]
    target_dir = tmp_path / "é 100% [1]"
    unpack_files(table(spark, "raw_files", *rows), str(target_dir))
    assert {
        path.name: path.read_bytes().decode() for path in target_dir.iterdir()
    } == files


def test_unpack_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="Not a plain file name"):
        unpack_files(
            table(spark, "raw_files", ("../a.csv", ARRIVAL, "x")), str(tmp_path / "in")
        )
    assert not (tmp_path / "a.csv").exists()
