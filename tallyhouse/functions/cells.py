"""Lenient parsers for string values from spreadsheets, CSV files and request bodies.

Unparseable values become null, regardless of ANSI mode. Spark's casts accept values that are not
valid in accounting data (``NaN``, ``1f``, ``2025-4``), so each cast is guarded by a regex.
Only the ASCII space is treated as padding.
"""

from __future__ import annotations

from tallyhouse.functions.sql import SqlFunction
from tallyhouse.schemas import AMOUNT_TYPE, RATE_TYPE

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_SMALL_EXPONENT = r"[eE][+-]?0*[12]?\d"
_NUMBER_PATTERN = rf"^ *{_MANTISSA}(?:[eE][+-]?\d+)? *\z"
_BOUNDED_NUMBER_PATTERN = rf"^ *{_MANTISSA}(?:{_SMALL_EXPONENT})? *\z"
_PLAIN_INTEGER_PATTERN = r"^ *[+-]?\d++(?:\.0*)? *\z"
_ALT_INTEGER_PATTERN = rf"^ *(?:[+-]?\.0+|{_MANTISSA}{_SMALL_EXPONENT}) *\z"
_ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d(?:[ T]|\z)"


def _cast_to_string(cell: str) -> str:
    return f"CAST({cell} AS STRING)"


@SqlFunction
def to_numeric(cell: str, decimal_type: str) -> str:
    """Parse a number with ``.`` as the decimal separator, rounding half away from zero."""
    text = _cast_to_string(cell)
    # A huge exponent means zero or overflow, and would be very slow in exact arithmetic.
    return f"""CASE
        WHEN {text} RLIKE r'{_BOUNDED_NUMBER_PATTERN}' THEN try_cast({text} AS {decimal_type})
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast(try_cast({text} AS DOUBLE) AS {decimal_type})
    END"""


@SqlFunction
def to_amount(cell: str) -> str:
    """Parse a monetary or tax amount to two decimal places."""
    return to_numeric.sql(cell, AMOUNT_TYPE)


@SqlFunction
def to_rate(cell: str) -> str:
    """Parse a rate or quantity to four decimal places."""
    return to_numeric.sql(cell, RATE_TYPE)


@SqlFunction
def to_days(cell: str) -> str:
    """Parse a finite, possibly fractional number of days."""
    days = f"try_cast({_cast_to_string(cell)} AS DOUBLE)"
    return f"if({_cast_to_string(cell)} RLIKE r'{_NUMBER_PATTERN}' AND abs({days}) < double('inf'), {days}, NULL)"


@SqlFunction
def to_id(cell: str) -> str:
    """Parse an integer id as ``bigint``; ``123``, ``00123`` and ``123.0`` give the same id."""
    text = _cast_to_string(cell)
    as_decimal = f"try_cast({text} AS DECIMAL(38,19))"
    return f"""CASE
        WHEN {text} RLIKE r'{_PLAIN_INTEGER_PATTERN}'
            THEN try_cast(substring_index({text}, '.', 1) AS BIGINT)
        WHEN {text} RLIKE r'{_ALT_INTEGER_PATTERN}' AND {as_decimal} = floor({as_decimal})
            THEN try_cast({as_decimal} AS BIGINT)
    END"""


@SqlFunction
def to_date_lenient(cell: str) -> str:
    """Parse a ``YYYY-MM-DD`` date, ignoring any suffix that starts with a space or ``T``."""
    return f"if({_cast_to_string(cell)} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({_cast_to_string(cell)} AS DATE), NULL)"


@SqlFunction
def normalize_fiscal_code(cell: str) -> str:
    """Strip non-digits from a CFOP or NCM code (``5.102`` to ``5102``); null if no digits remain."""
    text = _cast_to_string(cell)
    return rf"""CASE
        WHEN {text} RLIKE r'^\d++\z' THEN {text}
        WHEN {text} RLIKE r'\d' THEN regexp_replace({text}, r'\D+', '')
    END"""


@SqlFunction
def normalize_label(cell: str) -> str:
    """Trim and uppercase a category or product name; null if blank."""
    return f"upper(nullif(trim({_cast_to_string(cell)}), ''))"


@SqlFunction
def ncm_level(ncm: str, digits: int) -> str:
    """Return the chapter (2 digits) or heading (4) of a normalized 8-digit NCM code, else null."""
    return f"if(length({ncm}) = 8, left({ncm}, {digits}), NULL)"
