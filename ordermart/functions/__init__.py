"""Column expressions shared by the operators; all are built-in Spark SQL."""

from ordermart.functions.scalar import (
    WHITESPACE,
    decimal_or_null,
    edi_date,
    empty_to_null,
    int_or_null,
    is_plain_decimal,
    iso_date_or_null,
    net_amount,
    strip_whitespace,
    utf16_prefix,
    valid_utf8_text,
)

__all__ = [
    "WHITESPACE",
    "decimal_or_null",
    "edi_date",
    "empty_to_null",
    "int_or_null",
    "is_plain_decimal",
    "iso_date_or_null",
    "net_amount",
    "strip_whitespace",
    "utf16_prefix",
    "valid_utf8_text",
]
