"""Per-station linear regression of daily energy on irradiation, and candidate day scoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridshade.functions.values import relative_deviation
from gridshade.operators.candidates import with_energy
from gridshade.schemas import STATION_AS_OF_KEYS
from gridshade.settings import DEFAULT_SETTINGS, Settings


def fit_yield_lines(
    days: DataFrame, station_energy: DataFrame, sensor_stats: DataFrame
) -> DataFrame:
    """Fit a least-squares regression per station, returning `points`, coefficients and R-squared.

    Each sensor duplicates all of a station's days equally, which does not change the coefficients.
    The fit therefore uses only the uncurtailed `days`, weighted by `copies`, and the sensor count
    only scales `points`. If irradiation or energy is constant, the slope is 0; R-squared is then 1
    for constant energy and 0 otherwise. R-squared is null for a single point.
    """
    moments = _moments(
        with_energy(days, station_energy), x="resource_value", y="energy"
    )
    sensor_counts = sensor_stats.groupBy(STATION_AS_OF_KEYS).agg(
        F.count("today_irradiation").alias("sensors")
    )

    constant_x = F.col("constant_x")
    constant_y = F.col("constant_y")
    point_count = F.col("log_rows") * F.coalesce("sensors", F.lit(1))
    slope = F.when(constant_x | constant_y, 0.0).otherwise(
        F.try_divide("covariance", "variance_x")
    )
    r_square = F.try_divide(slope * F.col("covariance"), "variance_y")
    return moments.join(sensor_counts, STATION_AS_OF_KEYS, "left").select(
        *STATION_AS_OF_KEYS,
        point_count.alias("points"),
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.when(
            point_count > 1, F.when(constant_y, 1.0).otherwise(F.abs(r_square))
        ).alias("r_square"),
    )


def passes_gate(
    min_r_square: Column | float,
    max_power_deviation: Column | float,
    max_irradiation_deviation: Column | float,
) -> Column:
    """Check the R-squared, power deviation and irradiation deviation thresholds. Nulls fail."""
    meets_thresholds = (
        (F.col("r_square") > min_r_square)
        & (F.col("power_deviation") <= max_power_deviation)
        & (F.col("qx_deviation") <= max_irradiation_deviation)
    )
    return F.coalesce(meets_thresholds, F.lit(False))


def score_candidates(
    candidates: DataFrame, models: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the prediction, residual and `passes_gate` flag to candidates of stations in `models`."""
    predicted = F.col("intercept") + F.col("slope") * F.col("resource_value")
    meets_thresholds = passes_gate(
        settings.min_r_square,
        settings.max_power_deviation,
        settings.max_irradiation_deviation,
    )
    return (
        candidates.join(models, STATION_AS_OF_KEYS)
        .withColumns(
            {
                "predict_power": predicted,
                "power_deviation": relative_deviation(predicted, "energy"),
            }
        )
        .withColumn("passes_gate", meets_thresholds)
    )


def with_default_scores(candidates: DataFrame) -> DataFrame:
    """Add the score columns required for baseline selection to candidates that need no model."""
    null_score = F.lit(None).cast("double")
    return candidates.withColumns(
        {
            "r_square": null_score,
            "power_deviation": null_score,
            "passes_gate": F.lit(False),
        }
    )


def _moments(points: DataFrame, x: str, y: str) -> DataFrame:
    """Compute weighted means, variances and covariance per station.

    Spark's numerically stable aggregates do not support weights, so moments are computed for each
    group of equally weighted points, and these few groups are then pooled around the overall mean.
    """

    def alias_exprs(**expressions: str) -> list[Column]:
        return [
            F.expr(f"{expression} AS {name}")
            for name, expression in expressions.items()
        ]

    def weighted_mean(value: str, over: str = "") -> str:
        return f"sum(({value}) * weight) {over} / sum(weight) {over}"

    partial_aggs = alias_exprs(
        weight="sum(copies)",
        x=f"avg({x})",
        y=f"avg({y})",
        xx=f"var_pop({x})",
        yy=f"var_pop({y})",
        xy=f"covar_pop({x}, {y})",
        least=f"struct(min({x}) AS x, min({y}) AS y)",
        most=f"struct(max({x}) AS x, max({y}) AS y)",
    )
    window = f"OVER (PARTITION BY {', '.join(STATION_AS_OF_KEYS)})"
    offsets = alias_exprs(
        dx=f"x - {weighted_mean('x', window)}", dy=f"y - {weighted_mean('y', window)}"
    )
    pooled_aggs = alias_exprs(
        log_rows="sum(weight)",
        mean_x=weighted_mean("x"),
        mean_y=weighted_mean("y"),
        variance_x=weighted_mean("xx + dx * dx"),
        variance_y=weighted_mean("yy + dy * dy"),
        covariance=weighted_mean("xy + dx * dy"),
        constant_x="min(least.x) = max(most.x)",
        constant_y="min(least.y) = max(most.y)",
    )
    partial_moments = points.groupBy(*STATION_AS_OF_KEYS, "copies").agg(*partial_aggs)
    return (
        partial_moments.select("*", *offsets)
        .groupBy(STATION_AS_OF_KEYS)
        .agg(*pooled_aggs)
    )
