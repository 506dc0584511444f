"""Scalar column expressions: text cleaning, number and date conversion, money.

Everything here returns a ``Column`` made of built-in functions, so it stays in
the JVM and inside whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.schemas import MONEY, NET

# White space as Python's str.isspace() defines it: ASCII tab..CR, the
# information separators U+001C..U+001F, space, NEL, no-break space, Ogham
# space mark, U+2000..U+200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.  U+FEFF is not white
# space.
WHITESPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"

# A plain decimal number: optional sign, digits, optional point and decimals.
PLAIN_DECIMAL = "^[+-]?[0-9]+(\\.[0-9]*)?\\z"
# The same with at most four decimals, as the staging files must hold them.
STAGED_DECIMAL = "^[+-]?[0-9]+(\\.[0-9]{0,4})?\\z"
PLAIN_INTEGER = "^[+-]?[0-9]+\\z"
ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"


def valid_utf8_text(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping every invalid byte sequence.

    Valid input is only reinterpreted.  Invalid input is repaired with
    ``make_valid_utf8`` and the replacement characters it inserted are removed.
    Those that the text itself holds are written as a two-character code meanwhile.
    """
    raw = content.cast("string")
    swap = lambda c, old, new: F.replace(c, F.lit(old), F.lit(new))
    coded = swap(swap(raw, "\x1a", "\x1a0"), "\ufffd", "\x1a1")
    repaired = swap(F.make_valid_utf8(coded), "\ufffd", "")
    return F.when(F.is_valid_utf8(raw), raw).otherwise(swap(swap(repaired, "\x1a1", "\ufffd"), "\x1a0", "\x1a"))


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (see ``WHITESPACE``); reads no further into the text than that."""
    return F.btrim(c, F.lit(WHITESPACE))


def empty_to_null(c: Column) -> Column:
    """An exactly empty string becomes NULL; nothing is trimmed."""
    return F.nullif(c, F.lit(""))


def is_plain_decimal(c: Column, max_scale: int | None = None) -> Column:
    pattern = STAGED_DECIMAL if max_scale == 4 else PLAIN_DECIMAL
    return c.rlike(pattern)


def decimal_or_null(c: Column, max_scale: int | None = None) -> Column:
    """Text to DECIMAL(18,4) if it is a plain decimal number that fits, else NULL."""
    return F.when(is_plain_decimal(c, max_scale), c.try_cast(MONEY))


def int_or_null(c: Column) -> Column:
    """Text to INT if it is an optional sign and ASCII digits within range."""
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int"))


def iso_date_or_null(c: Column) -> Column:
    """Text to DATE if it is a valid yyyy-MM-dd calendar date."""
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def edi_date(value: Column) -> Column:
    """EDI date text to DATE; NULL if it is not a valid date.

    Six characters are YYMMDD with years 69-99 in the 1900s and 00-68 in the
    2000s; any other length is YYYYMMDD.  The format qualifier is not used.
    """
    century = F.when(F.substring(value, 1, 2) >= F.lit("69"), F.lit("19")).otherwise(F.lit("20"))
    full = F.when(F.length(value) == 6, F.concat(century, value)).otherwise(value)
    return F.when(full.rlike("^[0-9]{8}$"), F.try_to_date(full, "yyyyMMdd"))


def net_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times price (NULL price counts as 0), rounded half away from zero."""
    q = quantity.cast(MONEY)
    p = F.coalesce(unit_price.cast(MONEY), F.lit(0).cast(MONEY))
    return F.round(q * p, 2).cast(NET)


def utf16_prefix(c: Column, units: int) -> Column:
    """Cut text to at most ``units`` UTF-16 code units without splitting a character.

    Characters outside the Basic Multilingual Plane take two units (four UTF-8
    bytes).  A single left fold counts how many whole characters still fit.
    """
    chars = F.regexp_extract_all(c, F.lit("(?s)(.)"), 1)

    def step(acc: Column, ch: Column) -> Column:
        w = F.when(F.octet_length(ch) == 4, F.lit(2)).otherwise(F.lit(1))
        fits = (~acc["full"]) & (acc["used"] + w <= units)
        return F.struct(
            F.when(fits, acc["used"] + w).otherwise(acc["used"]).alias("used"),
            F.when(fits, acc["keep"] + 1).otherwise(acc["keep"]).alias("keep"),
            (~fits).alias("full"),
        )

    start = F.struct(F.lit(0).alias("used"), F.lit(0).alias("keep"), F.lit(False).alias("full"))
    keep = F.aggregate(chars, start, step)["keep"]
    return F.when(F.length(c) * 2 <= units, c).otherwise(F.substring(c, F.lit(1), keep))
