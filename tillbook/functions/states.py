"""Predicates for order and payment states, and placeholders for missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper-case states in which an order counts as a sale.
COMPLETED_STATES = ("COMPLETED", "DONE", "APPROVED", "PAID")

# Order states requested from the feed.
REQUESTED_STATES = ("COMPLETED", "CANCELLED")

# Placeholders for a missing title, category or state, and for a missing payment method or source.
UNKNOWN = "UNKNOWN"
UNDEFINED = "UNDEFINED"


def is_completed(state_column: str = "order_state") -> Column:
    return F.upper(state_column).isin(*COMPLETED_STATES)


def is_cancelled(state_column: str = "order_state") -> Column:
    """Match any spelling of a cancelled state, including partial cancellations."""
    return F.upper(state_column).contains("CANCEL")


def is_approved() -> Column:
    """Treat any payment that is not cancelled as approved."""
    return ~is_cancelled("state")


def is_unknown(title_column: str) -> Column:
    return F.col(title_column).isin("", UNKNOWN)


def is_undefined_method() -> Column:
    return F.col("payment_method").isin("", UNDEFINED)
