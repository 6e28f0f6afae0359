"""Physical weather quantities as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15
# Magnus coefficients over water (degrees Celsius).
MAGNUS_A = 17.625
MAGNUS_B = 243.04
# Value a decoder writes where a field is missing.
FILL_VALUE = 9999.0


def clean(c: Column, fill_value: float | None = FILL_VALUE) -> Column:
    """NaN, and the decoder's fill value, become null."""
    bad = F.isnan(c)
    if fill_value is not None:
        bad = bad | (c == F.lit(fill_value))
    return F.when(c.isNull() | bad, F.lit(None).cast("double")).otherwise(c)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def wind_speed(u: Column, v: Column) -> Column:
    """Wind speed from its two components: sqrt(u^2 + v^2)."""
    return F.hypot(u, v)


def wind_direction(u: Column, v: Column) -> Column:
    """Bearing the wind blows from, in degrees [0, 360); calm gives 180."""
    bearing = F.pmod(F.degrees(F.atan2(-u, -v)) + F.lit(360.0), F.lit(360.0))
    return (F.when(u.isNull() | v.isNull(), F.lit(None).cast("double"))
            .when((u == 0) & (v == 0), F.lit(180.0))
            .otherwise(bearing))


def _magnus(celsius: Column) -> Column:
    return F.exp(F.lit(MAGNUS_A) * celsius / (F.lit(MAGNUS_B) + celsius))


def relative_humidity(temp_k: Column, dewpoint_k: Column) -> Column:
    """Relative humidity in percent from temperature and dew point (Kelvin).

    Uses the Magnus form 100 * g(Td) / g(T), clipped to [0, 100]; null when
    an input is null.
    """
    t = temp_k - F.lit(KELVIN_OFFSET)
    td = dewpoint_k - F.lit(KELVIN_OFFSET)
    rh = F.lit(100.0) * _magnus(td) / _magnus(t)
    return (F.when(temp_k.isNull() | dewpoint_k.isNull(),
                   F.lit(None).cast("double"))
            .when(rh > 100.0, F.lit(100.0))
            .when(rh < 0.0, F.lit(0.0))
            .otherwise(rh))


def with_derived_weather(df, u="u10", v="v10", temp="temp_k",
                         dew="dewpoint_k"):
    """Add wind_speed, wind_deg and humidity_rh from the canonical columns."""
    return df.withColumns({
        "wind_speed": wind_speed(F.col(u), F.col(v)),
        "wind_deg": wind_direction(F.col(u), F.col(v)),
        "humidity_rh": relative_humidity(F.col(temp), F.col(dew)),
    })


def celsius(temp_k: Column) -> Column:
    return temp_k - F.lit(KELVIN_OFFSET)


def heating_degrees(temp_c: Column, base: float = 18.0) -> Column:
    """max(base - T, 0); null when T is null."""
    return F.when(temp_c.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(base) - temp_c, F.lit(0.0)))


def cooling_degrees(temp_c: Column, base: float = 25.0) -> Column:
    """max(T - base, 0); null when T is null."""
    return F.when(temp_c.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(temp_c - F.lit(base), F.lit(0.0)))
