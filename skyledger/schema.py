"""Column names, CSV format constants and validation thresholds for weather readings."""

from datetime import date

MEASURES = ("temperature", "rainfall", "humidity", "wind_speed", "pressure")
READING_COLUMNS = ("obs_date", "city", *MEASURES)

# Measures with a symmetric distribution. Rainfall is skewed: most days are close to zero.
SYMMETRIC_MEASURES = ("temperature", "humidity", "wind_speed", "pressure")

# CSV header names for READING_COLUMNS, and the subset required in every file.
CSV_HEADER = (
    "Date",
    "City",
    "Temperature",
    "Rainfall",
    "Humidity",
    "WindSpeed",
    "Pressure",
)
REQUIRED_NAMES = ("Date", "City", "Temperature", "Rainfall", "Humidity")
COLUMN_BY_NAME = dict(zip(CSV_HEADER, READING_COLUMNS))

# CSV exports are partitioned by city into subfolders named ``<EXPORT_FOLDER_KEY>=weather_<city>``.
EXPORT_FOLDER_KEY = "city_file"

# Tokens treated as missing values, in addition to empty fields.
MISSING_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# A required column is flagged when its missing percentage in a file is strictly above this value.
MAX_MISSING_PCT = 10

# Inclusive date range in which cities in the ``cities`` table are expected to report.
FIRST_DAY = date(1999, 1, 1)
LAST_DAY = date(2024, 12, 31)

# Allowed (min, max) for each bounded measure. None means unbounded on that side.
ALLOWED_RANGES = {
    "rainfall": (0.0, None),
    "humidity": (30.0, 95.0),
    "wind_speed": (0.0, None),
}

# Plausible (min, max) readings from a working sensor. Models ignore values outside these ranges.
PLAUSIBLE_RANGES = {
    "temperature": (-90.0, 60.0),
    "rainfall": (0.0, 2000.0),
    "humidity": (0.0, 100.0),
    "wind_speed": (0.0, 400.0),
    "pressure": (850.0, 1100.0),
}

DEFAULT_SEED = 42
