"""Exact money arithmetic: reading USD amounts and converting them to VND."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.functions.text import strict_decimal


def parse_usd(amount: Column) -> Column:
    """Strip every '$' and ',' and surrounding white space, then read at most two decimals.

    '$1,234.50' is 1234.50; '$-77.00' and '-$77.00' are -77.00; '$abc' and null are null.
    """
    return strict_decimal(F.translate(amount, "$,", ""), 12, 2)


def vnd_value(amount_usd: Column, rate: Column) -> Column:
    """A USD amount at ``rate``, exact, rounded half away from zero to two places."""
    return F.round(amount_usd.cast("decimal(20,2)") * rate.cast("decimal(14,6)"), 2).cast("decimal(20,2)")


def convert_to_vnd(amount: Column, amount_usd: Column, rate: Column) -> Column:
    """VND value of a USD amount at ``rate``, rounded half away from zero to two places.

    Only amounts whose raw text starts with '$' convert; any other text, a leading space
    or a missing amount gives 0.00. A '$' amount that does not parse stays null.
    """
    zero = F.lit(0).cast("decimal(20,2)")
    return F.when(amount.startswith("$"), vnd_value(amount_usd, rate)).otherwise(zero)
