"""Retail business rules as expressions over purchase columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    left,
    lit,
    rtrim,
    sha2,
    split,
    when,
)

from tilltape.functions.numbers import finite_or_zero, is_finite, zero_if_null
from tilltape.functions.text import equals_ignoring_case, lower, format_value

# Business constants: the routed departments, the price above which a purchase is logged, the
# employee under audit, the cross-sell window and the two card mask formats.
COFFEE = "coffee"
ELECTRONICS = "electronics"
ROUTED_DEPARTMENTS = (COFFEE, ELECTRONICS)
OTHER_ROUTE = "other"
PRICE_LIMIT = 5.00
AUDITED_EMPLOYEE = "48971"
PAIR_WINDOW = timedelta(minutes=20)
MASK_PREFIX = "xxxx-xxxx-xxxx-"
FULL_MASK = "xxxx"

# A sale is underpriced below this fraction of the item's usual price.
UNDERPRICED_RATIO = 0.5

_CARD_PATTERN = r"\A[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{4}\z"


def card_suffix() -> Column:
    """Extract the card number's fourth dash-separated group, of any length, ignoring trailing dashes."""
    return get(split(rtrim("credit_card_number", lit("-")), "-"), 3)


def masked_card() -> Column:
    """Mask all but the card number's fourth group, or the whole number if there is none. Preserves nulls."""
    masked = coalesce(concat(lit(MASK_PREFIX), card_suffix()), lit(FULL_MASK))
    return when(col("credit_card_number").isNotNull(), masked)


def has_wellformed_card() -> Column:
    """Check whether the card number is exactly four dash-separated groups of four digits."""
    return col("credit_card_number").rlike(_CARD_PATTERN)


def card_digest(secret: str) -> Column:
    """Return a 128-bit keyed hash identifying a card in stored state. Brute-forcing it requires the secret."""
    return left(sha2(concat(lit(secret), "credit_card_number"), 256), lit(32))


def member_name() -> Column:
    """Build the ``last,first`` reward balance key. Customers with the same name share a balance."""
    return concat(format_value("last_name"), lit(","), format_value("first_name"))


def display_name() -> Column:
    """Format the customer's name for display as ``last, first``."""
    return concat(format_value("last_name"), lit(", "), format_value("first_name"))


def purchase_total() -> Column:
    """Compute price times quantity as a double, treating null and non-finite inputs as 0."""
    return finite_or_zero("price") * zero_if_null("quantity")


def reward_points() -> Column:
    """Truncate the total toward zero. Returns null on bigint overflow so an outlier price cannot fail the job."""
    return purchase_total().try_cast("bigint")


def route(departments: Sequence[str] = ROUTED_DEPARTMENTS) -> Column:
    """Return the lowercased department if it is in ``departments``, otherwise ``other``."""
    department = lower("department")
    return when(
        department.isin([name.lower() for name in departments]), department
    ).otherwise(OTHER_ROUTE)


def in_department(name: str) -> Column:
    """Check whether the department equals ``name``, ignoring case and without trimming."""
    return equals_ignoring_case("department", name)


def is_priced_above(threshold: float = PRICE_LIMIT) -> Column:
    """Check whether the unit price is finite and strictly above ``threshold``."""
    return (col("price") > threshold) & is_finite("price")


def is_sold_by(employee_id: str = AUDITED_EMPLOYEE) -> Column:
    """Check whether the purchase's employee ID matches ``employee_id``, ignoring case."""
    if employee_id.isascii() and employee_id.isdigit():
        # Digits have no case, and plain equality allows predicate pushdown.
        return col("employee_id") == employee_id
    return equals_ignoring_case("employee_id", employee_id)
