"""Exact monetary arithmetic and currency formatting."""

from __future__ import annotations

from tallyhouse.functions.sql import SqlFunction
from tallyhouse.schemas import AMOUNT_TYPE, TOTAL_TYPE


@SqlFunction
def fill_zero(value: str) -> str:
    """Replace null with 0."""
    return f"coalesce({value}, 0)"


@SqlFunction
def round_money(value: str) -> str:
    """Round to cents, half to even."""
    return f"try_cast(bround({value}, 2) AS {AMOUNT_TYPE})"


@SqlFunction
def as_total(value: str) -> str:
    """Cast an amount to ``TOTAL_TYPE``, treating null as 0."""
    return f"CAST({fill_zero.sql(value)} AS {TOTAL_TYPE})"


@SqlFunction
def sum_money(value: str, where: str | None = None) -> str:
    """Aggregate the exact sum over rows matching ``where``; 0 if there are no non-null values."""
    return as_total.sql(
        f"sum(if({where}, {value}, NULL))" if where else f"sum({value})"
    )


@SqlFunction
def ratio(part: str, whole: str) -> str:
    """Divide ``part`` by ``whole`` without rounding; null when ``whole`` is 0."""
    return f"try_divide(double({part}), double({whole}))"


@SqlFunction
def format_brl(amount: str) -> str:
    """Format an amount as Brazilian currency, such as ``R$ 1.234,50``."""
    return f"'R$ ' || translate(format_number({amount}, 2), ',.', '.,')"
