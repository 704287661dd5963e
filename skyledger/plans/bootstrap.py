"""Sample input for a new installation."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from skyledger.operators.generate import generate_readings
from skyledger.schema import DEFAULT_SEED, EXPORT_FOLDER_KEY, FIRST_DAY, LAST_DAY
from skyledger.sinks.csv_export import append_city_folders, with_city_folder
from skyledger.sources.input_folder import InputFolder

logger = logging.getLogger(__name__)


def bootstrap_input(
    folder: InputFolder,
    cities: DataFrame,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    seed: int = DEFAULT_SEED,
) -> bool:
    """Write sample readings if the folder has no input files, and return whether they were written.

    Existing contents are left untouched. Sample data is read like any other input, so its
    subfolders must be deleted before real deliveries start.
    """
    if folder.count_files() > 0:
        return False
    logger.warning("Filling %s with sample readings", folder.path)
    # Compute the folder name once per city, before exploding to one row per day.
    city_folders = with_city_folder(cities)
    readings = generate_readings(
        city_folders, first_day, last_day, seed, keep=[EXPORT_FOLDER_KEY]
    )
    append_city_folders(readings, folder.path)
    folder.list_again()
    return True
