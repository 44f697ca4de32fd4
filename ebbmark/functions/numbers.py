"""Column expressions for numeric validation, parsing and rounded percent changes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

# Decimal notation with optional surrounding spaces. A plain cast would also accept '1.5d', '0x1p3' and 'NaN'.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
# Fast path for the most common format. Matching values cannot overflow, so validating them needs no cast.
_SIMPLE_DECIMAL_PATTERN = r"\A-?+[0-9]{1,300}+(?:\.[0-9]++)?+\z"

# A standard deviation below this is rounding noise, so the values are treated as constant.
NEGLIGIBLE_DEVIATION = 1e-9


def is_finite(value: str = "value") -> Column:
    """Return true unless the value is null, NaN or infinite (Spark orders NaN above infinity)."""
    return expr(f"{value} > double('-inf') AND {value} < double('inf')")


def finite_or_null(value: str = "value") -> Column:
    return when(is_finite(value), col(value))


def is_number(text: Column | str = "value") -> Column:
    """Check whether a raw string represents a finite double. The missing-value marker '.' does not."""
    column = col(text) if isinstance(text, str) else text
    return column.rlike(_SIMPLE_DECIMAL_PATTERN) | (
        column.rlike(_DECIMAL_PATTERN) & (F.abs(column.try_cast("double")) < math.inf)
    )


def parse_number(text: str = "value") -> Column:
    """Parse a raw string as a double, returning null if it fails :func:`is_number`."""
    return when(is_number(text), col(text).try_cast("double"))


def percent_change(value: str, prior: str) -> Column:
    """Return the percent change from ``prior``, rounded half away from zero to two decimals; null if ``prior`` is 0.

    This rounds the scaled binary value, as SQL engines do for doubles. Spark's ``round(x, 2)`` first
    converts to the shortest decimal representation, which is slower and rounds 1.005 to 1.01.
    """
    scaled = f"(try_divide({value} - {prior}, abs({prior})) * 100 * 100)"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    # Adding zero normalizes -0.0 to 0.0.
    return expr(
        f"IF({is_tie}, {scaled} + sign({scaled}) / 2, rint({scaled})) / 100 + 0D"
    )
