"""Reports on each city's daily time series."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.return_levels import estimate_return_levels
from skyledger.operators import daily
from skyledger.queries.common_sql import valid_rows_sql, finite_values_sql
from skyledger.queries.inputs import load_valid_observations


def rolling_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 7-day mean temperature and 30-day total rainfall for each reported day.

    Windows are defined in calendar days. A missing day lowers the metric's day count rather than
    extending the window.
    """
    return daily.compute_rolling_metrics(load_valid_observations(spark, data_dir))


ROLLING_CONDITIONS_SQL = f"""
WITH {valid_rows_sql()}
SELECT city, obs_day, avg(warmth) OVER last_7 AS temperature_7d,
       sum(rain) OVER last_30 AS rainfall_30d, count(warmth) OVER last_7::INT AS temperature_days,
       count(rain) OVER last_30::INT AS rainfall_days
FROM (SELECT city, obs_day, avg(temperature) FILTER (isfinite(temperature)) AS warmth,
             avg(rainfall) FILTER (isfinite(rainfall)) AS rain
      FROM kept GROUP BY ALL)
WINDOW last_7 AS (PARTITION BY city ORDER BY obs_day RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY city ORDER BY obs_day RANGE INTERVAL 29 DAYS PRECEDING)
"""


def extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five hottest, coldest, wettest and windiest days.

    All finite values are ranked, so this also exposes sentinel values and misplaced decimal points.
    """
    return daily.find_record_days(load_valid_observations(spark, data_dir))


EXTREME_DAYS_SQL = f"""
WITH {valid_rows_sql()}, {finite_values_sql()},
kinds (kind, measure, direction) AS (
    VALUES ('hottest', 'temperature', 1), ('coldest', 'temperature', -1),
           ('wettest', 'rainfall', 1), ('windiest', 'wind_speed', 1)
)
SELECT city, kind,
       row_number() OVER (PARTITION BY city, kind ORDER BY strength DESC, obs_day)::INT AS place,
       obs_day, strength * direction AS reading
FROM (SELECT city, kind, direction, obs_day, max(reading * direction) AS strength
      FROM finite_values JOIN kinds USING (measure) GROUP BY ALL)
QUALIFY place <= 5
"""


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of dry days and the longest dry spell per city and year.

    A day is dry if its maximum rainfall is below 1 mm. A day without a measurement ends a spell.
    """
    return daily.find_dry_spells(load_valid_observations(spark, data_dir))


DRY_SPELLS_SQL = f"""
WITH {valid_rows_sql()},
days AS (
    SELECT city, year, obs_day, max(rainfall) < 1 AS is_dry
    FROM kept WHERE isfinite(rainfall) AND rainfall >= 0 GROUP BY ALL
),
longest AS (
    SELECT city, year, count(*)::INT AS spell_days, min(obs_day) AS spell_start
    FROM (SELECT *, obs_day - row_number() OVER (PARTITION BY city ORDER BY obs_day)::INT AS run
          FROM days WHERE is_dry)
    GROUP BY city, year, run
    QUALIFY row_number() OVER (PARTITION BY city, year ORDER BY spell_days DESC, spell_start) = 1
)
SELECT city, year, count(*)::INT AS measured_days, count(*) FILTER (is_dry)::INT AS dry_days,
       coalesce(spell_days, 0) AS longest_spell_days, spell_start
FROM days LEFT JOIN longest USING (city, year) GROUP BY ALL
"""


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days with highs above the city's 90th percentile."""
    return daily.find_heat_waves(load_valid_observations(spark, data_dir))


HEAT_WAVES_SQL = f"""
WITH {valid_rows_sql()},
highs AS (
    SELECT city, obs_day, max(temperature) AS high FROM kept WHERE isfinite(temperature)
    GROUP BY ALL
),
thresholds AS (
    SELECT city, list(high ORDER BY high)[(9 * count(*) + 9) // 10] AS threshold
    FROM highs GROUP BY city
)
SELECT city, min(obs_day) AS wave_start, max(obs_day) AS wave_end, count(*)::INT AS wave_days,
       threshold, max(high) AS peak_temperature
FROM (SELECT *, obs_day - row_number() OVER (PARTITION BY city ORDER BY obs_day)::INT AS run
      FROM highs JOIN thresholds USING (city) WHERE high > threshold)
GROUP BY city, threshold, run HAVING count(*) >= 3
"""


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's 2-, 10- and 50-year daily rainfall return levels for drainage design.

    Estimates use annual maxima and require at least five years with 300 or more measured days each.
    """
    return estimate_return_levels(load_valid_observations(spark, data_dir))


RAINFALL_RETURN_LEVELS_SQL = f"""
WITH {valid_rows_sql()},
peaks AS (
    SELECT city, max(rainfall) AS peak FROM kept WHERE isfinite(rainfall) AND rainfall >= 0
    GROUP BY city, year HAVING count(DISTINCT obs_day) >= 300
)
SELECT city, years AS return_years, count(*)::INT AS year_count, max(peak) AS highest_peak,
       avg(peak) - stddev_samp(peak) * sqrt(6) / pi() * (0.5772156649 + ln(ln(years / (years - 1))))
           AS return_level
FROM (SELECT *, unnest([2, 10, 50]) AS years FROM peaks) GROUP BY city, years HAVING count(*) >= 5
"""
