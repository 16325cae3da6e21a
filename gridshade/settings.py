"""Thresholds and options for loss estimation."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Settings for station tier classification and baseline day selection.

    Attributes:
        light_max_days: maximum curtailed days for the light tier.
        medium_max_days: maximum curtailed days for the medium tier; anything above is heavy.
        nearest_days: number of baseline slots filled by the nearest-days rule.
        min_r_square: R-squared above which a station's yield regression is accepted.
        max_power_deviation: maximum relative deviation of a day's energy from the regression line.
        max_irradiation_deviation: maximum deviation of a similar day's irradiation from today's.
        inverter_types: registry device type codes that identify inverters.
        pool_benchmarks: in the capacity method, pool the benchmarks before scaling to the station.
            By default each is scaled separately, so two benchmarks roughly double expected energy.
        single_sensor: use only a station's highest sensor reading. By default each day is a
            candidate once per sensor, so one date can fill several baseline slots.
    """

    light_max_days: int = 7
    medium_max_days: int = 30
    nearest_days: int = 7
    min_r_square: float = 0.9
    max_power_deviation: float = 0.05
    max_irradiation_deviation: float = 0.05
    inverter_types: tuple[int, ...] = (201, 206)
    pool_benchmarks: bool = False
    single_sensor: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.light_max_days <= self.medium_max_days:
            raise ValueError(
                "tier limits must satisfy 0 <= light_max_days <= medium_max_days"
            )
        if self.nearest_days < 1:
            raise ValueError("nearest_days must be at least 1")
        if not self.inverter_types:
            raise ValueError("inverter_types must name at least one type")


DEFAULT_SETTINGS = Settings()
