"""Sales measures. Monetary amounts remain exact decimals until presentation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Data type of summed line amounts.
SALES_TYPE = "decimal(38,8)"

# Shipping status labels used in reports.
SHIPPED = "Livré"
NOT_SHIPPED = "Non Livré"


def net_amount() -> Column:
    """Return an order line's exact amount after discount, excluding freight; null if any input is null."""
    return F.expr("CAST(quantity * unitprice * (1 - discount) AS decimal(37,8))")


def subtract_exact(total: Column, other: Column) -> Column:
    """Subtract one sales total from another exactly. At precision 38, Spark would reduce the scale by one."""
    return total.cast("decimal(37,8)") - other.cast("decimal(37,8)")


def multiply_exact(total: Column, multiplier: Column) -> Column:
    """Multiply a sales total by a count, handling the integer and fractional parts separately to preserve scale."""
    fraction = (total % 1).cast("decimal(9,8)")
    return ((total - fraction) * multiplier).cast(
        "decimal(37,8)"
    ) + fraction * multiplier


def zero_if_null(column: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(column, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if ``denominator`` is 0. Decimal division would keep only six decimal places."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(numerator: Column, denominator: Column, places: int) -> Column:
    """Return a percentage with half-even rounding; null if ``denominator`` is 0.

    Scaling before dividing keeps rounding ties exact.
    """
    scale = 10**places
    return F.rint(ratio(numerator.cast("double") * (100 * scale), denominator)) / scale


def shipping_status(shipped_column: str) -> Column:
    """Return the status label for a shipping date or date key."""
    return F.when(F.isnull(shipped_column), NOT_SHIPPED).otherwise(SHIPPED)
