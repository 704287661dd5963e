"""Seasonal temperature curves per city, fitted by harmonic regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    cos,
    count,
    covar_pop,
    greatest,
    lit,
    sin,
    sqrt,
    try_divide,
)

from skyledger.functions.masks import mask_bit
from skyledger.functions.seasons import season_angle
from skyledger.models.temperatures import MONTHS, filter_plausible_temperatures


def fit_seasonal_curves(clean_df: DataFrame) -> DataFrame:
    """Fit ``intercept + sin_weight * sin(x) + cos_weight * cos(x)`` by least squares, per city.

    The closed-form solution needs only means and covariances, which are partially aggregated
    before the shuffle. Cities without values in all twelve calendar months are excluded.
    """
    angle = season_angle("obs_day")
    # s, c and t are the sine, cosine and temperature. Two-letter names are their covariances.
    terms_df = filter_plausible_temperatures(clean_df).withColumns(
        {"s": sin(angle), "c": cos(angle), "t": col("temperature")}
    )
    pairs = ("ss", "cc", "sc", "st", "ct", "tt")
    moments_df = (
        terms_df.groupBy("city")
        .agg(
            count("*").alias("readings"),
            bit_count(bit_or(mask_bit(col("month")))).alias("months"),
            *(avg(term).alias(term) for term in "sct"),
            *(covar_pop(*pair).alias(pair) for pair in pairs),
        )
        .filter(col("months") == len(MONTHS))
    )

    ss, cc, sc, st, ct, tt = map(col, pairs)
    determinant = ss * cc - sc * sc
    sin_weight = try_divide(st * cc - ct * sc, determinant)
    cos_weight = try_divide(ct * ss - st * sc, determinant)
    residual_variance = greatest(tt - sin_weight * st - cos_weight * ct, lit(0.0))
    return moments_df.select(
        "city",
        "readings",
        (col("t") - sin_weight * col("s") - cos_weight * col("c")).alias("intercept"),
        sin_weight.alias("sin_weight"),
        cos_weight.alias("cos_weight"),
        sqrt(residual_variance).alias("rms_error"),
    )
