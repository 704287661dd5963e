"""Queries that compare and merge internal and partner feeds, and preview incoming batches."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.calibration import (
    daily_medians_by_feed,
    evaluate_feed_bias,
    merge_feeds,
)
from skyledger.operators.cleaning import filter_valid_readings
from skyledger.operators.redelivery import preview_batch
from skyledger.queries.common_sql import valid_rows_sql
from skyledger.sources.tables import load_table

# Defines the CTEs feed_days (daily medians per feed) and verdicts (calibration status per feed).
_VERDICTS_SQL = f"""{valid_rows_sql("(FROM observations UNION ALL BY NAME FROM partner_observations)")},
feed_days AS (
    SELECT city, obs_day, feed_id, median(round(temperature * 10)) AS tenths
    FROM kept LEFT JOIN feed_files USING (source_file)
    WHERE temperature BETWEEN -90 AND 60 GROUP BY city, obs_day, feed_id
),
distances AS (
    SELECT feed_id, count(*) OVER same AS feeds, tenths - median(tenths) OVER same AS distance
    FROM feed_days WHERE feed_id IS NOT NULL WINDOW same AS (PARTITION BY city, obs_day)
),
figures AS (
    SELECT feed_id, count(*) AS days, count(*) FILTER (feeds > 2) AS voted_days,
           median(distance) FILTER (feeds > 2) / 10 AS bias,
           count(*) FILTER (feeds = 2) AS paired_days,
           median(2 * distance) FILTER (feeds = 2) / 10 AS pair_gap
    FROM distances GROUP BY feed_id
),
verdicts AS (
    SELECT *, CASE WHEN voted_days >= 30 THEN if(abs(bias) >= 1, 'miscalibrated', 'sound')
                   WHEN paired_days >= 30 THEN if(abs(pair_gap) >= 1, 'disputed', 'sound')
                   ELSE 'unchecked' END AS verdict
    FROM figures
)"""


def feed_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's temperature bias relative to the median across its city's feeds."""
    return evaluate_feed_bias(_feed_days(spark, data_dir))


FEED_CALIBRATION_SQL = f"WITH {_VERDICTS_SQL} SELECT * FROM verdicts"


def merged_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge internal and partner feeds into one bias-corrected temperature per city and day."""
    daily_medians = _feed_days(spark, data_dir)
    return merge_feeds(daily_medians, evaluate_feed_bias(daily_medians))


MERGED_DAILY_TEMPERATURE_SQL = f"""
WITH {_VERDICTS_SQL}
SELECT city, obs_day, avg(tenths / 10 - if(verdict = 'miscalibrated', bias, 0)) AS temperature,
       count(*) AS feeds, count(*) FILTER (verdict = 'miscalibrated') AS corrected_feeds,
       count(*) FILTER (verdict = 'disputed') > 0 AS is_disputed
FROM feed_days LEFT JOIN verdicts USING (feed_id) GROUP BY city, obs_day
"""


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each file in the next batch would add, duplicate, leave unchanged or delete."""
    existing_files = load_table(spark, data_dir, "raw_files")
    return preview_batch(existing_files, load_table(spark, data_dir, "later_files"))


BATCH_PREVIEW_SQL = r"""
WITH files AS (
    SELECT *, file_name LIKE '%.csv' AND file_name[1] NOT IN ('_', '.') AS is_input,
           [regexp_replace(line, '\r$', '')
            FOR line IN split(regexp_replace(file_text, '^\x{FEFF}', ''), chr(10))
            IF NOT regexp_full_match(line, '[ \t]*\r?')] AS lines
    FROM (SELECT *, false AS is_later FROM raw_files
          UNION ALL BY NAME SELECT *, true AS is_later FROM later_files)
),
all_rows AS (
    SELECT *, row_number() OVER (PARTITION BY is_later, file_name, line) AS nth
    FROM (SELECT file_name, modified_at, is_input, is_later, unnest(lines[2:]) AS line FROM files)
),
judged AS (
    SELECT file_name, is_later,
           count(*) OVER (PARTITION BY file_name, line, nth) = 2 AS is_unchanged,
           nth = 1 AND (NOT bool_or(is_input) OVER (PARTITION BY line) OR 1 = row_number() OVER (
               PARTITION BY line ORDER BY NOT is_input, is_later, modified_at, file_name, nth
           )) AS is_first
    FROM all_rows
)
SELECT f.file_name, f.is_input, f.file_name IN (SELECT file_name FROM raw_files) AS overwrites,
       count(*) FILTER (r.is_later) AS data_rows,
       count(*) FILTER (r.is_later AND is_unchanged) AS unchanged_rows,
       count(*) FILTER (r.is_later AND NOT is_unchanged AND is_first) AS new_rows,
       count(*) FILTER (r.is_later AND NOT is_unchanged AND NOT is_first) AS repeated_rows,
       count(*) FILTER (NOT r.is_later AND NOT is_unchanged) AS withdrawn_rows
FROM files AS f LEFT JOIN judged AS r ON r.file_name = f.file_name
WHERE f.is_later GROUP BY f.file_name, f.is_input
"""


def _feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    internal_df = load_table(spark, data_dir, "observations")
    readings = internal_df.unionByName(
        load_table(spark, data_dir, "partner_observations")
    )
    return daily_medians_by_feed(
        filter_valid_readings(readings), load_table(spark, data_dir, "feed_files")
    )
