"""Monetary arithmetic. Sums and differences stay exact decimals; only ratios become doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.frames import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

DISCOUNT_CLASSES = ("discount", "none", "surcharge")


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to `AMOUNT_TYPE`, rounding to the nearest cent with ties away from zero."""
    return as_column(amount).cast(AMOUNT_TYPE)


def money_sum(amount: ColumnOrName) -> Column:
    """Sum amounts or subtotals as `TOTAL_TYPE`. Return null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def money_mean(amount: ColumnOrName) -> Column:
    """Return the mean of the non-null amounts, avoiding the six-decimal limit of ``avg`` on decimals."""
    return safe_divide(F.sum(amount), F.count(amount))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles. Return null if either operand is null or the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def money_ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Divide one amount by another using `safe_divide`.

    Both are first converted to whole cents, which doubles represent exactly. Equal fractions such as
    0.10/0.30 and 0.70/2.10 then produce the same double, so they tie when ranked.
    """
    return safe_divide(_to_cents(part), _to_cents(whole))


def percentage_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change as a fraction of the previous amount: 0.5 means a 50% increase."""
    return money_ratio(as_column(current) - as_column(previous), previous)


def abs_diff(
    left: ColumnOrName, right: ColumnOrName, *, null_as_zero: bool = False
) -> Column:
    """Return the absolute difference between two amounts. Nulls propagate unless ``null_as_zero`` is set."""
    if null_as_zero:
        zero = F.lit(Decimal(0))
        left = F.coalesce(left, zero)
        right = F.coalesce(right, zero)
    return F.abs(as_column(left) - as_column(right))


def exceeds_tolerance(
    left: ColumnOrName,
    right: ColumnOrName,
    tolerance: Decimal,
    *,
    null_as_zero: bool = False
) -> Column:
    """Check whether two amounts differ by strictly more than ``tolerance``."""
    return abs_diff(left, right, null_as_zero=null_as_zero) > F.lit(tolerance)


def classify_discount(list_price: ColumnOrName, amount_paid: ColumnOrName) -> Column:
    """Return one of `DISCOUNT_CLASSES`, or null if the list price is null. A null amount paid counts as ``none``."""
    list_price = as_column(list_price)
    amount_paid = as_column(amount_paid)
    return (
        F.when(amount_paid < list_price, "discount")
        .when(amount_paid > list_price, "surcharge")
        .when(list_price.isNotNull(), "none")
    )


def discount_measures(
    list_price: ColumnOrName, amount_paid: ColumnOrName
) -> dict[str, Column]:
    """Return the discount amount, rate and class columns for ``withColumns``. Surcharges are negative."""
    discount_amount = as_column(list_price) - as_column(amount_paid)
    return {
        "discount_amount": discount_amount,
        "discount_rate": money_ratio(discount_amount, list_price),
        "discount_class": classify_discount(list_price, amount_paid),
    }


def _to_cents(amount: ColumnOrName) -> Column:
    return F.rint(as_column(amount).cast("double") * 100)
