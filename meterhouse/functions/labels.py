"""Human-readable labels for the codes in trip records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_LABEL = "Unknown"

# Shown in reports when the code is null or has no matching dimension row.
NO_LABEL = "(none)"

# Shown in reports for a rolled-up column in a subtotal or grand total row.
TOTAL_LABEL = "(all)"

# Meter vendor names by vendor code.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc",
}

# Payment type descriptions by payment code.
PAYMENT_DESCRIPTIONS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided Trip",
}

CARD_PAYMENT = 1
CASH_PAYMENT = 2
UNLISTED_PAYMENT = 0

STANDARD_RATE = 1
FLAT_AIRPORT_RATE = 2


def decode_labels(
    code: Column, labels: Mapping[int, str], default: str = UNKNOWN_LABEL
) -> Column:
    """Map a code to its label, returning ``default`` for unmapped codes and null for null codes."""
    decoded = F.when(code.isNull(), F.lit(None))
    for value, label in labels.items():
        decoded = decoded.when(code == value, label)
    return decoded.otherwise(default)
