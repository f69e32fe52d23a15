"""Helpers for defining column functions as SQL expression strings.

Every Python ``Column`` operator is a round trip to the JVM, and the cell parsers and payroll rules
use hundreds of them. A SQL string needs only one round trip per expression, which saves seconds
at the start of each job and each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import update_wrapper
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


class SqlFunction:
    """Decorator for functions that build a SQL expression from column names or SQL expressions.

    Calling the decorated function returns a ``Column``. Its ``sql`` method returns the SQL string,
    for nesting in another expression.
    """

    def __init__(self, render: Callable[..., str]):
        update_wrapper(self, render)
        self._render = render

    def sql(self, *args: Any, **options: Any) -> str:
        return f"({self._render(*args, **options)})"

    def __call__(self, *args: Any, **options: Any) -> Column:
        return F.expr(self.sql(*args, **options))


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for ``select`` and ``agg``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def literal(value: str | date | Decimal | Sequence[str]) -> str:
    """Render a Python value as a SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if not isinstance(value, str):
        return f"CAST(array({', '.join(map(literal, value))}) AS ARRAY<STRING>)"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"
