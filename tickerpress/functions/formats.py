"""Number formatting for reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName, as_column


def format_fit_label(name: ColumnOrName, r_squared: ColumnOrName) -> Column:
    """Format a chart label such as ``ACME (R²=0.10)``, using ``NA`` when ``r_squared`` is null."""
    r_squared_text = F.coalesce(
        as_column(r_squared).cast("decimal(12, 2)").cast("string"), F.lit("NA")
    )
    return F.concat(name, F.lit(" (R²="), r_squared_text, F.lit(")"))


def format_p_value(p_value: ColumnOrName) -> Column:
    """Format a p-value with four decimal places, or in scientific notation (``1.23e-05``) below 0.0001.

    The value is first rounded to 10 significant digits, so that floating-point noise does not affect
    half-even rounding of exact ties.
    """
    rounded_text = F.when(
        as_column(p_value).isNotNull(), F.format_string("%.9e", p_value)
    )
    mantissa = F.substring_index(rounded_text, "e", 1).cast("decimal(11, 9)")
    exponent = F.substring_index(rounded_text, "e", -1).cast("int")
    rounded_mantissa = F.bround(mantissa, 2)
    has_carry = rounded_mantissa >= 10
    scientific = F.format_string(
        "%se%+03d",
        F.when(has_carry, F.lit(Decimal("1.00")))
        .otherwise(rounded_mantissa)
        .cast("string"),
        exponent + has_carry.cast("int"),
    )
    fixed_point = F.bround(rounded_text.try_cast("decimal(15, 13)"), 4).cast("string")
    return F.when((exponent < -4) | (mantissa == 0), scientific).otherwise(fixed_point)
