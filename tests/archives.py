"""Small test archives and input folders. All names, values and malformed data are synthetic."""

import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cleaning import filter_valid_readings
from skyledger.schema import CSV_HEADER, MEASURES, MISSING_TOKENS, READING_COLUMNS
from skyledger.session import create_small_df
from skyledger.sources.tables import TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
HEADER = ",".join(CSV_HEADER)
ARRIVAL = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_CITIES = (
    *(None, "", " ", "NA", "null", "ALDER", "alder", " Alder", "Alder ", "Alder\t"),
    *("Åre 北", "\U0001f327", "～", "北" * 120, "北" * 120 + "!", "#1", ".", ".."),
    *(
        "a,b",
        'say "a"',
        '"',
        "a\\",
        "a\nb",
        "a\r\nb",
        "a\r",
        "a/b",
        "a%2Fb",
        "a~2Fb",
        "a+b",
        "a b",
    ),
    *("*", "a=b:c", "__HIVE_DEFAULT_PARTITION__"),
)
EDGE_CASE_DATES = (
    *(
        None,
        "",
        " ",
        "NA",
        "junk " * 900,
        "2021-02-29",
        "20200305",
        "2020/03/05",
        "05-03-2020",
    ),
    *(
        "2020-",
        "2020-03T",
        "2020-13",
        "202-03-05",
        "2020-003-05",
        "２０２０-03-05",
        "2020-03-05x",
    ),
    *(
        "2020",
        "2020-3",
        "2020-3-5",
        " 2020-03-05 ",
        "\t2020-03-05\n",
        "+2020-03-05",
        "02020-03-05",
    ),
    *(
        "2020-02-29",
        "2020-03-05 junk",
        "2020-12-31T23:30:00-04:00",
        '2020-03-05 "a",\nb',
    ),
    *(
        "1500-02-28",
        "1582-10-10",
        "1970-01-01",
        "1998-12-31",
        "1999-01-01",
        "2025-01-01",
    ),
    "2044-1-1",
)
EDGE_CASE_VALUES = (
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -999.0,
    1 / 3,
    1e-300,
    30.0,
    95.0,
    4321.0,
)


def to_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in columns)
    return pa.Table.from_pylist(list(rows), schema)


def write_archive(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every archive table as Parquet. Tables that are not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(to_table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def csv(*lines: str, header: str = HEADER, end: str = "\n") -> str:
    return end.join([header, *lines]) + end


def reading(
    day: date | str | None, city: str | None, *measures: float | None, **other
) -> dict:
    date_str = day.isoformat() if isinstance(day, date) else day
    return {**dict(zip(READING_COLUMNS, (date_str, city, *measures))), **other}


def with_obs_ids(rows: Iterable[Mapping]) -> list[dict]:
    defaults = {"source_file": "file.csv", "arrived_at": ARRIVAL}
    return [
        {"obs_id": obs_id, **defaults, **row}
        for obs_id, row in enumerate(rows, start=1)
    ]


def observations(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    rows = to_table("observations", with_obs_ids(rows))
    return spark.createDataFrame(rows, TABLE_SCHEMAS["observations"])


def valid_observations(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return filter_valid_readings(observations(spark, rows))


def table(spark: SparkSession, name: str, *rows: Sequence) -> DataFrame:
    return create_small_df(spark, rows, TABLE_SCHEMAS[name])


def days(start_date: date, count: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(count)]


def edge_case_tables() -> dict[str, Sequence[Mapping]]:
    """Build archive tables with dirty data and skew: one city has over a third of the rows."""
    rng = random.Random(7)
    rows = [*_histories(rng), *_edge_case_rows(rng)]
    rows += rng.sample(rows, 150)
    rng.shuffle(rows)
    opening_dates = {
        "Alder": None,
        "Birch": date(2022, 2, 15),
        "Cedar": date(1990, 1, 1),
        "": None,
    }
    opening_dates |= {
        "ALDER": date(2024, 12, 31),
        "Silent": date(2024, 2, 1),
        "Future": date(2025, 1, 1),
    }
    runs = [
        (date(2024, 12, 28), datetime(1990, 1, 1)),
        (date(2024, 12, 31), datetime(2024, 6, 2, 12)),
        (date(2024, 12, 30), datetime(2023, 2, 2, 12)),
        (date(2024, 12, 30), datetime(2025, 6, 1)),
    ]
    return {
        "observations": with_obs_ids(rows),
        "raw_files": [
            {
                "file_name": name,
                "modified_at": ARRIVAL + timedelta(days=len(name) % 2),
                "file_text": text,
            }
            for name, text in edge_case_files().items()
        ],
        "cities": [
            {"city": city, "temp_offset": index - 3, "opened_on": opened_on}
            for index, (city, opened_on) in enumerate(opening_dates.items())
        ],
        "daily_runs": [
            {
                "run_id": run_id,
                "execution_date": execution_date,
                "started_at": started_at,
            }
            for run_id, (execution_date, started_at) in enumerate(runs)
        ],
        "later_files": list(_later_files()),
        **_changes(),
        **_partners(rows),
    }


def edge_case_files() -> dict[str, str]:
    valid_lines = [
        f"{day},Alder,{day.day}.5,1,50,5,1000" for day in days(date(2020, 1, 20), 30)
    ]
    numeric_tokens = [
        *MISSING_TOKENS,
        "Inf",
        "-Inf",
        "inf",
        " NaN",
        " 1.5 ",
        "+4",
        "1e2",
        ".5",
        "5.",
        " ",
    ]
    ragged_lines = [
        "2020-01-01",
        "2020-01-01,Birch",
        "2020-01-02,",
        ",,,,,,",
        "2020,Birch,1,2,3,4,5,6,",
    ]
    quoted_lines = [
        '"2020-01-01","Birch, East","1","","12,5","4","5"',
        '2020-01-02,"",1,2,3,4,Inf',
    ]
    return {
        "sound.csv": csv(*valid_lines, "2020-03-01,Alder,,,,,"),
        "copy (1) [a]+%41 é北#.csv": csv(*valid_lines),
        "windows.csv": "\ufeff\r\n \t\r\n"
        + csv(*ragged_lines, "", *quoted_lines, HEADER, end="\r\n"),
        "ragged.csv": csv(
            *ragged_lines, " ", *ragged_lines, *quoted_lines, HEADER, "#2020,Birch"
        ).rstrip("\n"),
        "numbers.csv": csv(
            *(
                f"2020-02-01,Cedar,{token},1,{token},4,{token}"
                for token in numeric_tokens
            )
        ),
        "tokens.csv": csv(
            *valid_lines,
            "NA,Alder,1,1,1,1,1",
            "2020-1-1,NA,1,1,1,1,1",
            "2020, ,Inf,1,1",
        ),
        "reversed.csv": csv(
            "1,2,3,4,5,Birch,2020-05-05", header=",".join(reversed(CSV_HEADER))
        ),
        "wide.csv": csv(
            "x," * 9 + "2020-06-01,Birch,1,2,3", header="Note," * 9 + HEADER
        ),
        "twice.csv": csv(
            "2020-01-01,Birch,1,2,3,,5", header=HEADER.replace("WindSpeed", "Rainfall")
        ),
        "narrow.csv": csv("2020-01-01,1", "2020-01-02,", header='"Date","Temperature"'),
        "lower.csv": csv(*valid_lines, header=HEADER.lower()),
        "spaced.csv": csv(*valid_lines, header=", ".join(CSV_HEADER)),
        "semicolons.csv": csv(*valid_lines).replace(",", ";"),
        "headless.csv": "\n".join([valid_lines[0], *valid_lines]),
        "commas.csv": csv("a,b", header=",,"),
        "lost line ends.csv": csv(" ".join(valid_lines * 120), valid_lines[0]),
        "header only.csv": HEADER,
        "blank.csv": " \n\t\r\n",
        "mark only.csv": "\ufeff",
        "zero.csv": "",
        **{
            name: csv(*valid_lines)
            for name in ("a.CSV", "a.csv.tmp", "_a.csv", "_a=b.csv", ".a.csv")
        },
    }


def _histories(rng: random.Random) -> Iterator[dict]:
    feeds = [
        ("Alder", 0),
        ("Alder", 0),
        ("Alder", 1),
        ("Birch", -6),
        ("Cedar", 4),
        ("Dogwood", 9),
    ]
    for feed_index, (city, offset) in enumerate(feeds):
        outage_end = date.min
        for day in days(date(2021, 11, 20), 1140):
            if rng.random() < 0.01:
                outage_end = day + timedelta(days=rng.choice([1, 2, 7, 8, 70]))
            if day < outage_end:
                continue
            baseline = (
                20 + offset + 10 * math.sin(math.tau * day.timetuple().tm_yday / 365)
            )
            rainfall = rng.choice([0, 0, 0, 0, 0.9, 1, -1, rng.expovariate(0.2)])
            values = [
                rng.gauss(baseline, 3),
                rainfall,
                rng.gauss(60, 15),
                rng.gauss(10, 5),
                1000 + feed_index,
            ]
            values = [
                None if rng.random() < 0.04 else round(value, 1) for value in values
            ]
            if city == "Birch" and abs((day - date(2023, 1, 1)).days) < 4:
                values[0] = 0.0 if day.day % 2 else -0.0
            if city == "Cedar":
                values[2] = None
            if city == "Dogwood" and rng.random() < 0.03:
                values[rng.randrange(len(MEASURES))] = rng.choice(EDGE_CASE_VALUES)
            arrival_date = day.replace(day=2) + timedelta(
                days=rng.choice([31] * 9 + [-9, 95])
            )
            source_file = f"feed{feed_index}_{day:%Y%m}.csv"
            arrived_at = datetime.combine(arrival_date, time(12))
            yield reading(
                day, city, *values, source_file=source_file, arrived_at=arrived_at
            )


def _edge_case_rows(rng: random.Random) -> Iterator[dict]:
    pairs = [
        (date_str, city)
        for date_str in EDGE_CASE_DATES
        for city in ("", None, "Birch, East")
    ]
    pairs += [
        (date_str, city)
        for date_str in ("2020-03-05", "2020-3-5", "junk")
        for city in EDGE_CASE_CITIES
    ]
    for date_str, city in pairs:
        values = rng.choices(EDGE_CASE_VALUES, k=len(MEASURES))
        yield reading(
            date_str, city, *values, source_file=rng.choice(["", "odd.csv", "ODD.csv"])
        )


def _later_files() -> Iterator[dict]:
    for index, (name, text) in enumerate(edge_case_files().items()):
        names = (name, f"again {name}", f"{name}.part")
        texts = (
            text,
            text[: len(text) // 2],
            f"{text}\n2021,Elm\n2021,Elm\r\n2022,{index}",
            "",
        )
        modified_at = ARRIVAL - timedelta(days=index % 5)
        yield {
            "file_name": names[index % 3],
            "modified_at": modified_at,
            "file_text": texts[index % 4],
        }


def _partners(rows: Sequence[Mapping]) -> dict[str, list[dict]]:
    """Build Alder and Birch partner feeds with a +3 degree bias. Cedar's feed is unregistered."""
    source_rows = (
        row for row in rows if row["source_file"].startswith(("feed0", "feed3"))
    )
    partner_rows = [
        {
            **row,
            "temperature": row["temperature"] + 3,
            "source_file": f"p{row['source_file']}",
        }
        for row in source_rows
        if row["temperature"] is not None
    ]
    feeds = ["feed0", "feed1", "feed2", "feed3", "feed5", "pfeed0", "pfeed3", "odd.csv"]
    feed_files = [
        {"source_file": source_file, "feed_id": feeds.index(feed)}
        for source_file in sorted(
            {row["source_file"] for row in (*rows, *partner_rows)}
        )
        if (feed := source_file.partition("_")[0]) in feeds
    ]
    return {
        "partner_observations": with_obs_ids(partner_rows),
        "feed_files": feed_files,
    }


def _changes() -> dict[str, list[dict]]:
    change_events = [
        (1, "odd.csv", 0, True),
        (9, "feed3_202301.csv", 0, True),
        (2, "feed3_202301.csv", 1, False),
        (2, "feed3_202301.csv", 1, False),
        (3, "feed4_202202.csv", 0, False),
        (4, "feed4_202202.csv", 0, True),
        (5, "feed5_202203.csv", 0, False),
        (6, "new.csv", 0, False),
    ]
    reissued_rows = [
        reading("2023-01-05", "Birch", 50.0, None, 1.0),
        reading("2023-01-05", "Birch", 50.0, None, 1.0),
        reading("2010-1", "Elm", NAN, 1.0),
        reading("junk", "Alder", 1.0),
        reading("2023-01-05", None, 1.0),
    ]
    return {
        "file_changes": [
            {
                "change_id": change_id,
                "source_file": source_file,
                "changed_at": ARRIVAL + timedelta(days=delay_days),
                "is_deleted": is_deleted,
            }
            for change_id, source_file, delay_days, is_deleted in change_events
        ],
        "reissued_rows": [
            {"change_id": change_id, **row}
            for change_id in (1, 2, 3, 6, 77)
            for row in reissued_rows
        ],
    }
