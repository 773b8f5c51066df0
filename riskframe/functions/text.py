"""Text expressions with Unicode-aware whitespace and case handling."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column, finite_or_null

# All characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " "))


def contains_ignore_case(
    text: Column | str, search_term: str, regex: bool = False
) -> Column:
    """Return whether the text contains ``search_term``, ignoring case. Null text never matches."""
    pattern = search_term if regex else re.escape(search_term)
    return F.coalesce(as_column(text).rlike(f"(?iu){pattern}"), F.lit(False))


def equals_ignore_case(text: Column | str, *choices: str) -> Column:
    return as_column(text).rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, choices))})\z")


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, or return null if invalid. A plain cast would also accept ``nan`` and ``5d``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))
