"""Validate and extract the fields of a 44-digit invoice access key. Positions are 1-based."""

from __future__ import annotations

from tallyhouse.functions.sql import SqlFunction

_KEY_DIGITS, _TAX_ID_DIGITS = 44, 14


@SqlFunction
def is_well_formed(key: str) -> str:
    """Check that the untrimmed key is exactly 44 digits, which the other functions assume."""
    return rf"{key} RLIKE r'^[0-9]{{{_KEY_DIGITS}}}\z'"


@SqlFunction
def month_in_key(key: str) -> str:
    """Extract digits 3 to 6 as ``20YY-MM``, without validating the month."""
    return f"concat('20', substr({key}, 3, 2), '-', substr({key}, 5, 2))"


@SqlFunction
def issuer_in_key(key: str) -> str:
    """Extract the issuer's tax id (digits 7 to 20)."""
    return f"substr({key}, 7, {_TAX_ID_DIGITS})"


@SqlFunction
def as_in_key(tax_id: str) -> str:
    """Zero-pad a tax id to 14 digits, as an access key does for an individual's shorter id."""
    return f"lpad({tax_id}, greatest(length({tax_id}), {_TAX_ID_DIGITS}), '0')"


@SqlFunction
def has_right_check_digit(key: str) -> str:
    """Validate the modulo-11 check digit, with weights cycling from 2 to 9, right to left."""

    def digit_at(position: int) -> str:
        return f"(ascii(substr({key}, {position}, 1)) - {ord('0')})"

    reversed_positions = enumerate(range(_KEY_DIGITS - 1, 0, -1))
    weighted_sum = " + ".join(
        f"{digit_at(position)} * {2 + i % 8}" for i, position in reversed_positions
    )
    # Remainders 0 and 1 would give 11 and 10, which both map to check digit 0.
    return f"{digit_at(_KEY_DIGITS)} = least(11 - ({weighted_sum}) % 11, 10) % 10"
