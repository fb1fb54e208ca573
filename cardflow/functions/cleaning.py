"""Missing-value rules for the text and zip fields, and the fraud flag rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts an older encoder wrote for a missing value, exactly as they arrive after parsing:
# the bare word, the word in quotes, and two backslash-escaped variants.
NAN_ARTEFACTS = ["NaN", '"NaN"', '\\NaN""', '\\NaN\\""']

STATE_DEFAULT = ""
ZIP_DEFAULT = 0.0
ERRORS_DEFAULT = "No"
CLEAN_FLAG = "No"


def scrub_nan(c: Column) -> Column:
    """Null for an exact NaN artefact text; other values, 'nan' and ' NaN' included, unchanged."""
    return F.when(c.isin(*NAN_ARTEFACTS), F.lit(None).cast("string")).otherwise(c)


def default_state(c: Column) -> Column:
    return F.coalesce(c, F.lit(STATE_DEFAULT))


def default_zip(c: Column) -> Column:
    return F.when(c.isNull() | F.isnan(c), F.lit(ZIP_DEFAULT)).otherwise(c)


def default_errors(c: Column) -> Column:
    return F.coalesce(c, F.lit(ERRORS_DEFAULT))


def is_clean_flag(flag: Column) -> Column:
    """True only for the exact text 'No'; 'no', 'No ', 'Yes' and null are all false."""
    return F.coalesce(flag == F.lit(CLEAN_FLAG), F.lit(False))
