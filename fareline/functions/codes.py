"""Descriptions of coded trip values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payment type codes of the trip record layout and their descriptions.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Description of a missing or unlisted payment code.
PAYMENT_OTHER = "EMPTY"


def payment_description(code: Column) -> Column:
    """Description of an integer payment code; NULL and unlisted codes give ``EMPTY``."""
    expr = None
    for value, text in PAYMENT_TYPES.items():
        expr = F.when(code == value, F.lit(text)) if expr is None else expr.when(code == value, F.lit(text))
    return expr.otherwise(F.lit(PAYMENT_OTHER))
