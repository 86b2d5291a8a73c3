"""Display formatting for weather measures."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from roostcast.functions.measures import finite_or_null

MANTISSA_BITS = 53


class DisplayFormat(NamedTuple):
    name: str
    pattern: str
    unit: str


# The display name, number pattern and unit of each measure.
DISPLAY_FORMATS = {
    "temperature_c": DisplayFormat("temperature", "0.0", "°C"),
    "humidity_pct": DisplayFormat("humidity", "0", "%"),
    "wind_speed_kmh": DisplayFormat("wind_speed", "0.0", " km/h"),
    "precipitation_mm": DisplayFormat("precipitation", "0.0", " mm"),
    "pressure_hpa": DisplayFormat("pressure", "0.0", " hPa"),
    "cloud_cover_pct": DisplayFormat("cloud_cover", "0", "%"),
}

# The column headings of the 5-minute table.
WINDOW_HEADINGS = {
    "city": "City",
    "window_start": "Window Start",
    "avg_temperature": "Avg Temp (°C)",
    "avg_humidity": "Avg Humidity (%)",
    "avg_wind_speed": "Avg Wind (km/h)",
    "reading_count": "Readings",
}


def label(value: str, measure: str) -> Column:
    """Format ``value`` using the display format of ``measure``, e.g. '12.5°C'; null if it is not finite.

    ``format_number`` rounds the exact binary value half to even, whereas ``format_string`` would round
    20.25 up to 20.3.
    """
    display_format = DISPLAY_FORMATS[measure]
    number = finite_or_null(value)
    exact_text = F.concat(
        F.when(number < 0, "-").otherwise(""),
        _format_large_double(F.abs(number)),
        F.lit(display_format.pattern[1:]),
    )
    rounded_text = F.call_function(
        "format_number", number, F.lit(display_format.pattern)
    )
    formatted = F.when(F.abs(number) >= 2.0**MANTISSA_BITS, exact_text).otherwise(
        rounded_text
    )
    return F.concat(formatted, F.lit(display_format.unit)).alias(display_format.name)


def _format_large_double(value: Column) -> Column:
    """Return the exact decimal digits of a large double, for which Java would print zeros after the first 17.

    The mantissa is stored in 18-digit limbs, which are doubled with carry propagation once per power of two.
    """
    base = 10**18
    exponent = F.floor(F.log2(value)).cast("int") - MANTISSA_BITS - 1
    mantissa = (value / F.pow(F.lit(2.0), F.greatest(exponent, F.lit(0)))).cast("long")

    def double_limbs(limbs: Column, _: Column) -> Column:
        def double_with_carry(limb: Column, index: Column) -> Column:
            return limb * 2 % base + F.when(
                F.get(limbs, index + 1) >= base // 2, 1
            ).otherwise(0)

        return F.transform(limbs, double_with_carry)

    limbs = F.aggregate(
        F.array_repeat(F.lit(0), exponent),
        F.array(*[F.lit(0)] * 17, mantissa),
        double_limbs,
    )
    return F.ltrim(
        F.array_join(F.transform(limbs, lambda limb: F.lpad(limb, 18, "0")), ""),
        F.lit("0"),
    )
