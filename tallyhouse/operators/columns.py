"""Helpers to select, rename and derive columns by name, and to validate required columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import SqlFunction


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns that have no safe default."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(
            f"{source} lacks the required column(s): {', '.join(self.columns)}"
        )


def require_columns(rows: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return ``rows``, or raise ``MissingColumnsError`` listing every missing required column."""
    missing = set(required) - set(rows.columns)
    if missing:
        raise MissingColumnsError(source, missing)
    return rows


def normalize_column_name(name: str) -> str:
    """Trim, lowercase and replace spaces with underscores. Accents and slashes are preserved."""
    return name.strip(" ").lower().replace(" ", "_")


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Apply ``normalize_column_name`` to every column."""
    return rows.toDF(*map(normalize_column_name, rows.columns))


def strip_column_names(rows: DataFrame) -> DataFrame:
    """Trim the spaces that manually maintained spreadsheets leave around column names."""
    names = [name.strip(" ") for name in rows.columns]
    return rows if names == rows.columns else rows.toDF(*names)


def select_optional_columns(
    rows: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Select ``{alias: source column}``, using null if a source is missing and the first if duplicated."""
    input_columns = rows.columns

    def resolve_column(source: str) -> str:
        return (
            f"_{input_columns.index(source)}"
            if source in input_columns
            else "string(NULL)"
        )

    by_position = rows.toDF(*[f"_{position}" for position in range(len(input_columns))])
    return by_position.selectExpr(
        *[f"{resolve_column(src)} AS `{name}`" for name, src in column_mapping.items()]
    )


def derive_columns(rows: DataFrame, **expressions: Column | str) -> DataFrame:
    """Add or replace columns, given as ``Column`` objects or SQL expressions."""
    return rows.withColumns(
        {
            name: F.expr(sql) if isinstance(sql, str) else sql
            for name, sql in expressions.items()
        }
    )


def parse_columns(rows: DataFrame, parsers: Mapping[str, SqlFunction]) -> DataFrame:
    """Parse string columns into typed values, skipping columns missing from the input."""
    input_columns = set(rows.columns)
    return rows.withColumns(
        {name: parse(name) for name, parse in parsers.items() if name in input_columns}
    )


def add_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown so each column is evaluated once, however many filters use it.

    The optimizer inlines an expensive expression into every filter on its column, but cannot do so
    across a generator. This also blocks column pruning, so select the required columns first.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
