"""Least absolute deviations (LAD) regression of energy on irradiation, per station."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridshade.analytics.inverter_yield import (
    is_uncurtailed,
    summarize_station_log,
    producing_days,
)
from gridshade.functions.values import all_not_null
from gridshade.schemas import DOUBLE, LONG, STATION_DATE_KEYS, table_schema

ROBUST_LINES = table_schema(
    station_code=LONG,
    free_days=LONG,
    slope=DOUBLE,
    intercept=DOUBLE,
    mean_abs_error=DOUBLE,
)

_MIN_DISTINCT_IRRADIATIONS = 3
_BISECTIONS = 56


def robust_yield_lines(current_history: DataFrame, station_day: DataFrame) -> DataFrame:
    """Fit a line to each station's uncurtailed days that is robust to spikes, outages and snow.

    Inverter energy is first aggregated to one point per station and day, which removes skew from
    large stations. Each task then fits a whole batch of stations at once.
    """
    stations = (
        producing_days(current_history)
        .groupBy(STATION_DATE_KEYS)
        .agg(F.sum("energy").alias("energy"))
        .join(
            summarize_station_log(station_day).where(
                is_uncurtailed() & all_not_null("irradiation")
            ),
            STATION_DATE_KEYS,
        )
        .groupBy("station_code")
        .agg(
            F.sort_array(F.collect_list(F.struct("irradiation", "energy"))).alias(
                "days"
            )
        )
        .select("station_code", "days.irradiation", "days.energy")
        .where(
            F.array_size(F.array_distinct("irradiation")) >= _MIN_DISTINCT_IRRADIATIONS
        )
    )
    column_names = ROBUST_LINES.names

    # Nested so that both are pickled by value and executors don't need this package installed.
    def fit_slopes(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Find each row's LAD slope by bisection. Points in a row must be sorted by x.

        With the median residual as intercept, the error is convex in the slope. It decreases while
        the sum of x for points above the line exceeds the sum for points below it.
        """
        gaps = np.diff(x)
        max_slope = np.ptp(y, axis=1) / np.where(gaps > 0, gaps, np.inf).min(axis=1)
        high = np.arcsinh(np.minimum(max_slope, np.finfo(float).max))
        low, half = -high, x.shape[1] // 2
        for _ in range(_BISECTIONS):
            middle = (low + high) / 2
            residuals = y - np.sinh(middle)[:, None] * x
            x_by_residual = np.take_along_axis(x, np.argsort(residuals), axis=1)
            slope_too_low = x_by_residual[:, -half:].sum(axis=1) > x_by_residual[
                :, :half
            ].sum(axis=1)
            low = np.where(slope_too_low, middle, low)
            high = np.where(slope_too_low, high, middle)
        return np.sinh((low + high) / 2)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            day_counts = batch["energy"].value_lengths().to_numpy().astype(np.int64)
            for count in np.unique(day_counts):
                sub_batch = batch.filter(day_counts == count)
                x = sub_batch["irradiation"].flatten().to_numpy().reshape(-1, count)
                y = sub_batch["energy"].flatten().to_numpy().reshape(-1, count)
                slope = fit_slopes(x, y)
                offsets = y - slope[:, None] * x
                intercept = np.median(offsets, axis=1)
                mae = np.abs(offsets - intercept[:, None]).mean(axis=1)
                num_days = np.full(len(slope), count)
                yield pa.record_batch(
                    [sub_batch["station_code"], num_days, slope, intercept, mae],
                    column_names,
                )

    return stations.mapInArrow(fit, ROBUST_LINES)
