from pathlib import Path

from skyledger.sinks import csv_export
from skyledger.sinks.csv_export import export_by_city, read_export
from skyledger.sources.input_folder import InputFolder
from tests.archives import csv, observations, reading, write_files
from tests.compare import assert_rows


def test_city_case_variants_export_to_one_file_with_standard_header(spark, tmp_path):
    rows = [
        reading("2020-01-01", "Alder", 1.5, None, 3),
        reading(None, "ALDER"),
        reading("", None),
    ]
    export_path = Path(
        export_by_city(observations(spark, rows).coalesce(1), str(tmp_path))
    )

    (file,) = export_path.rglob("*.csv")
    assert file.parent.name.endswith("weather_alder")
    assert file.read_text() == csv("2020-01-01,Alder,1.5,,3.0,,", ",ALDER,,,,,")


def test_rerun_overwrites_export_and_preserves_sibling_files(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    output_path = write_files(tmp_path, {"other.txt": "stays"})
    for city in ("Alder", "Birch"):
        export_path = export_by_city(
            observations(spark, [reading("2020", city)]), output_path
        )
    assert_rows(
        read_export(spark, export_path).select("file_key", "city"), ("birch", "Birch")
    )
    assert (tmp_path / "other.txt").exists()


def test_large_partition_is_split_into_files_readable_as_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_export, "ROWS_PER_FILE", 4)
    rows = [reading("2020", "Birch, East", i / 3) for i in range(10)]
    folder = InputFolder(
        spark, export_by_city(observations(spark, rows), str(tmp_path))
    )
    assert folder.count_files() == 3
    assert_rows(
        folder.readings().select("city", "temperature"),
        *(("Birch, East", i / 3) for i in range(10)),
    )
