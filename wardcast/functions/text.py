"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that ``trim_edges`` removes.
EDGE_CHARS = " \t\n\r\f\v\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# A plain decimal number between white space: optional sign, digits with an optional fraction.
DECIMAL_TEXT = rf"^[{EDGE_CHARS}]*([+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+))[{EDGE_CHARS}]*\z"
DIGITS = r"^[0-9]+\z"


def trim_edges(c: Column) -> Column:
    """Remove leading and trailing white space; inner text and null are kept."""
    # Most texts have nothing to trim, which their first and last characters tell at once.
    clean = F.ascii(c).between(33, 126) & F.ascii(F.substring(c, -1, 1)).between(33, 126)
    return F.when(clean, c).otherwise(F.btrim(c, F.lit(EDGE_CHARS)))


def parse_decimal(c: Column) -> Column:
    """Edge-trimmed decimal text as double; anything else (NaN too) is null."""
    # Taking a part out of a text costs far more than telling that it is all digits, as most are.
    return F.when(c.rlike(DIGITS), c).otherwise(F.regexp_extract(c, DECIMAL_TEXT, 1)).try_cast("double")


def encode_binary(c: Column, codes: dict[str, int]) -> Column:
    """Map exact text values to integer flags; any other value is null."""
    expr = None
    for text, flag in codes.items():
        expr = F.when(c == text, F.lit(flag)) if expr is None else expr.when(c == text, F.lit(flag))
    return expr.cast("int")
