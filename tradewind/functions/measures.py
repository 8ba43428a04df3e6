"""Unit conversions, range checks and derived metrics for temperature, humidity and wind speed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, least, lit, rint, when

ZERO_CELSIUS_IN_KELVIN = 273.15

# Inclusive bounds on physically plausible values, in degrees Celsius, percent and metres per second.
PLAUSIBLE_RANGE = {
    "temperature": (-90, 60),
    "humidity": (0, 100),
    "wind_speed": (0, 120),
}


def to_celsius(kelvin: Column) -> Column:
    """Convert Kelvin to Celsius, rounding half-up to two decimals. Preserves null and NaN; applies no range check."""
    return F.round(kelvin - ZERO_CELSIUS_IN_KELVIN, 2)


def to_kelvin(celsius: Column) -> Column:
    return F.round(celsius + ZERO_CELSIUS_IN_KELVIN, 2)


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal value to integer hundredths so that differences are exact."""
    return rint(value * 100).cast("bigint")


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and +/-infinity with null. Spark orders NaN above infinity, so one comparison covers all three."""
    return when(F.abs(value) < float("inf"), value)


def is_plausible(measure: str, *other_measures: str) -> Column:
    """Check that all given measurements are within their plausible ranges. NaN is out of range; null yields null."""
    in_range = col(measure).between(*PLAUSIBLE_RANGE[measure])
    return in_range & is_plausible(*other_measures) if other_measures else in_range


def plausible_or_null(measure: str) -> Column:
    return when(is_plausible(measure), col(measure))


def apparent_temperature(
    temperature: Column, humidity: Column, wind_speed: Column
) -> Column:
    """Compute the apparent temperature in the shade using the Steadman (1994) formula."""
    vapour_pressure = (
        humidity / 100 * 6.105 * exp(17.27 * temperature / (237.7 + temperature))
    )
    return temperature + 0.33 * vapour_pressure - 0.7 * wind_speed - 4
