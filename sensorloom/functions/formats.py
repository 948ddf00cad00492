"""Number formatting for values that downstream consumers display verbatim.

Formatting uses integer arithmetic, so the output is exact and locale-independent.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorloom.functions.vectors import is_finite

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# Rates published when elapsed time is zero: n/0 saturates a 32-bit integer, and 0/0 is zero.
SATURATED_RATE = "21474836.00"
ZERO_RATE = "000.00"

_SECONDS_PATTERN = r"\A[0-9]{3,9}\.[0-9]{2}\z"


def round_float32(value: Column, decimals: int) -> Column:
    """Round to `decimals` places using float32 arithmetic and an int32 intermediate.

    Ties round toward positive infinity, NaN becomes 0, and values that overflow int32 are clamped.
    """
    scale = F.lit(10**decimals).cast("float")
    rounded = F.floor((value.cast("float") * scale).cast("double") + 0.5)
    clamped = F.greatest(F.least(rounded, F.lit(INT32_MAX)), F.lit(INT32_MIN))
    return F.when(value.isNotNull(), (clamped.cast("float") / scale).cast("float"))


def format_reading(value: Column) -> Column:
    """Format a sensor value as ten characters, e.g. ' 01.500000', clamped to +-21.474836."""
    millionths = _to_scaled_integer(F.abs(round_float32(value, 8)), 6)
    digits = F.lpad(millionths.cast("string"), 8, "0")
    return F.concat(_sign_prefix(value), F.overlay(digits, F.lit("."), 3, 0))


def format_unclamped(value: Column) -> Column:
    """Format a sensor value without clamping, e.g. '-1,234.500000'. Return null if not finite."""
    magnitude = F.abs(value).cast("double")
    millionths = _to_scaled_integer(magnitude, 6)
    # Spark prints only the first 17 digits of a double, so format large values as decimals.
    formatted = (
        F.when(magnitude < 1000, _format_fixed_point(millionths, 2, 6))
        .when(
            magnitude < 2.0**40,
            F.format_number(millionths * F.lit(Decimal("0.000001")), 6),
        )
        .when(magnitude < 2.0**62, _format_integral(magnitude, 0))
        .when(magnitude < 2.0**100, _format_integral(magnitude, 38))
        .otherwise(_format_integral(magnitude, 76))
    )
    return F.when(is_finite(value), F.concat(_sign_prefix(value), formatted))


def format_hundredths(hundredths: Column) -> Column:
    """Format hundredths with at least three integer digits, e.g. '006.50' or '-000.51'."""
    return _with_sign(hundredths < 0, _format_fixed_point(F.abs(hundredths), 3, 2))


def format_seconds(seconds: Column) -> Column:
    """Round a non-negative float32 with `round_float32` and format it like `format_hundredths`."""
    return _format_fixed_point(_to_scaled_integer(round_float32(seconds, 2), 2), 3, 2)


def parse_hundredths(text: Column) -> Column:
    """Parse `format_hundredths` output. Return null for a sign, decimal comma or invalid text."""
    return F.when(
        text.rlike(_SECONDS_PATTERN), F.replace(text, F.lit(".")).try_cast("long")
    )


def format_rate(count: Column, elapsed_cs: Column) -> Column:
    """Format records per second with integer arithmetic, rounding ties toward positive infinity."""
    abs_elapsed_cs = F.abs(elapsed_cs)
    is_negative = elapsed_cs < 0

    def scaled_rate(n_records: Column) -> Column:
        return _div(
            n_records * 20_000 + abs_elapsed_cs - is_negative.cast("long"),
            abs_elapsed_cs * 2,
        )

    scaled_quotient = _div(count, abs_elapsed_cs).cast("decimal(19,0)") * 10_000
    digits = (
        F.when(elapsed_cs == 0, F.when(count == 0, ZERO_RATE).otherwise(SATURATED_RATE))
        .when(count < 10**14, _format_fixed_point(scaled_rate(count), 3, 2))
        .otherwise(
            _format_fixed_point(
                scaled_quotient + scaled_rate(count % abs_elapsed_cs), 3, 2
            )
        )
    )
    return _with_sign(
        is_negative & (count > _div(abs_elapsed_cs, F.lit(20_000))), digits
    )


def _with_sign(is_negative: Column, digits: Column) -> Column:
    return F.concat(F.when(is_negative, "-").otherwise(""), digits)


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _sign_prefix(value: Column) -> Column:
    """Return '-' if the value is negative after rounding to eight decimals, otherwise a space."""
    return F.when(value < -5e-9, "-").otherwise(" ")


def _to_scaled_integer(value: Column, decimals: int) -> Column:
    """Scale a float32 by 10**decimals and round half to even. The product is exact in a double."""
    return F.rint(value.cast("double") * 10**decimals).try_cast("long")


def _format_fixed_point(
    scaled_value: Column, integer_digits: int, decimals: int
) -> Column:
    digits = scaled_value.cast("string")
    width = F.greatest(F.length(digits), F.lit(integer_digits + decimals))
    return F.overlay(
        F.lpad(digits, width, "0"), F.lit("."), width - (decimals - 1), F.lit(0)
    )


def _format_integral(magnitude: Column, shift: int) -> Column:
    """Format a float equal to a bigint times 2**shift at full precision.

    The largest floats have 39 digits but a decimal holds 38, so compute the last three separately.
    """
    factor = (magnitude / 2.0**shift).try_cast("long").cast("decimal(19,0)")
    thousands, units = (
        factor * F.lit(Decimal(part)) for part in divmod(2**shift, 1000)
    )
    return F.format_string(
        "%s,%03d.000000",
        F.format_number(thousands + _div(units, F.lit(1000)), 0),
        (units % 1000).cast("int"),
    )
