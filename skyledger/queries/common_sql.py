"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The SQL uses straightforward row-level logic wherever the Spark implementation is optimized.
"""

from collections.abc import Iterable

from skyledger.schema import COLUMN_BY_NAME, MEASURES, MISSING_TOKENS, REQUIRED_NAMES


def repeat_sql(
    template: str, names: Iterable[str] = MEASURES, separator: str = ", "
) -> str:
    """Render a SQL template once per name, substituting it for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


MEASURES_SQL = repeat_sql("{0}")
TOKENS_SQL = repeat_sql("'{0}'", ("", *MISSING_TOKENS))
REQUIRED_SQL = f"[{repeat_sql(repr('{0}'), sorted(REQUIRED_NAMES))}]"
CURVE_SQL = "20 + 10 * sin(2 * pi() * dayofyear(obs_day) / 365)"

_DATE_PATTERN = r"(?s)^[\x00-\x20\x7f]*([+-]?\d{4,7})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00-\x20\x7f]*$"


def valid_rows_sql(source: str = "observations") -> str:
    """Build the CTEs ``dated`` (all rows with parsed dates) and ``kept`` (valid rows only)."""
    return f"""
    dated AS (
        SELECT * EXCLUDE (ymd), year(obs_day)::INT AS year, month(obs_day)::INT AS month
        FROM (
            SELECT *, try(make_date(
                ymd.y::INT, coalesce(nullif(ymd.m, '')::INT, 1), coalesce(nullif(ymd.d, '')::INT, 1)
            )) AS obs_day
            FROM (SELECT *, regexp_extract(obs_date, '{_DATE_PATTERN}', ['y', 'm', 'd']) AS ymd
                  FROM {source})
        )
    ),
    kept AS (SELECT * FROM dated WHERE city IS NOT NULL AND obs_day IS NOT NULL)"""


def summary_sql(source: str = "observations", keys: str = "city") -> str:
    """Build the CTEs ``kept``, ``cleaned`` (mean-imputed per key) and the monthly ``summary``."""
    return f"""{valid_rows_sql(source)},
    cleaned AS (
        SELECT * REPLACE ({repeat_sql("coalesce({0}, avg({0}) OVER history) AS {0}")})
        FROM kept WINDOW history AS (PARTITION BY {keys})
    ),
    summary AS (
        SELECT year, month, {keys}, avg(temperature) AS avg_temperature,
               sum(rainfall) AS total_rainfall, avg(humidity) AS avg_humidity
        FROM cleaned GROUP BY ALL
    )"""


def finite_values_sql(source: str = "kept", measures: Iterable[str] = MEASURES) -> str:
    """Build the ``finite_values`` CTE, unpivoting finite values into ``measure`` and ``reading``."""
    select_template = (
        "SELECT *, '{0}' AS measure, {0} AS reading FROM "
        + source
        + " WHERE isfinite({0})"
    )
    return f"finite_values AS ({repeat_sql(select_template, measures, ' UNION ALL ')})"


def number_sql(expr: str) -> str:
    """Build SQL that casts a string expression to a double, or null if it is not numeric."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *|NaN|-?Inf(inity)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN trim({expr})::DOUBLE END"


def _readings_sql(name: str, field_exprs: Iterable[str]) -> str:
    obs_date, city, *measures = field_exprs
    measure_columns = ", ".join(
        f"{number_sql(expr)} AS {alias}" for expr, alias in zip(measures, MEASURES)
    )
    return f"""{name} AS (
        SELECT file_name, {obs_date} AS obs_date, {city} AS city, {measure_columns}, fields FROM data_lines
    )"""


def _named_field_sql(name: str) -> str:
    field = f"fields[list_position(header, '{name}')]"
    return f"CASE WHEN {field} NOT IN ({TOKENS_SQL}) THEN {field} END"


# Defines the CTEs input_files, data_lines and headers, plus the parsed rows by_position and by_name.
FOLDER_SQL = rf"""
    input_files AS (
        SELECT * FROM raw_files WHERE file_name LIKE '%.csv' AND file_name[1] NOT IN ('_', '.')
    ),
    all_lines AS (
        SELECT file_name, regexp_replace(unnest(lines), '\r$', '') AS line,
               generate_subscripts(lines, 1) AS line_number
        FROM (SELECT *, split(regexp_replace(file_text, '^\x{{FEFF}}', ''), chr(10)) AS lines
              FROM input_files)
    ),
    split_lines AS (
        SELECT file_name, line_number = min(line_number) OVER (PARTITION BY file_name) AS is_header,
               [regexp_replace(field, '^"(.*)"$', '\1')
                FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS fields
        FROM all_lines WHERE NOT regexp_full_match(line, '[ \t]*')
    ),
    headers AS (
        SELECT file_name, coalesce(any_value(fields) FILTER (is_header), []) AS header,
               count(*) FILTER (NOT is_header) AS data_rows
        FROM input_files LEFT JOIN split_lines USING (file_name) GROUP BY file_name
    ),
    data_lines AS (SELECT * FROM split_lines JOIN headers USING (file_name) WHERE NOT is_header),
    {_readings_sql("by_position", (f"nullif(fields[{position}], '')" for position in range(1, 8)))},
    {_readings_sql("by_name", map(_named_field_sql, COLUMN_BY_NAME))}"""

# Extends FOLDER_SQL with the CTEs rates (missing-value rates), rate_issues and issues (all issues).
QUALITY_SQL = f"""{FOLDER_SQL},
    lacking AS (
        SELECT *, [name FOR name IN {REQUIRED_SQL} IF NOT list_contains(header, name)] AS names
        FROM headers
    ),
    rates AS (
        SELECT c.file_name, column_name, c.data_rows, count(fields) FILTER (
            coalesce(fields[list_position(c.header, column_name)], '') IN ({TOKENS_SQL})
        ) AS missing_rows
        FROM (SELECT *, unnest({REQUIRED_SQL}) AS column_name FROM headers) AS c
        LEFT JOIN data_lines USING (file_name)
        WHERE list_contains(c.header, column_name) GROUP BY ALL
    ),
    rate_issues AS (
        SELECT file_name, printf('%s: %s has %.1f%% missing values',
                                 file_name, column_name, missing_rows / data_rows * 100) AS issue
        FROM rates WHERE missing_rows * 10 > data_rows
    ),
    issues AS (
        SELECT file_name, file_name || CASE WHEN header = [] THEN ': Empty file'
            ELSE ': Missing columns {{''' || array_to_string(names, ''', ''') || '''}}' END AS issue
        FROM lacking WHERE names <> []
        UNION ALL FROM rate_issues
    )"""
