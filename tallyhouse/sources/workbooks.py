"""Decode workbooks into a grid of string cells and map columns by heading or by position."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import BinaryIO
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import SqlFunction, literal, alias_columns
from tallyhouse.functions.text import comma_list
from tallyhouse.operators.columns import derive_columns
from tallyhouse.sources.landing import (
    ROWS_PER_BATCH,
    UNPACKING_ERRORS,
    UnreadableFileError,
    buffer_until_complete,
    decode_files,
)
from tallyhouse.sources.xlsx import iter_sheet_rows

_STRING_LIST_TYPE = pa.list_(pa.string())
_GRID_SCHEMA = pa.schema(
    {"row_no": pa.int64(), "cells": _STRING_LIST_TYPE, "header": _STRING_LIST_TYPE}
)


def _iter_grid_rows(
    file: BinaryIO, sheet_no: int, headings: Collection[str] | None
) -> Iterator[tuple]:
    header = []
    try:
        for row_no, cells in iter_sheet_rows(file, sheet_no, headings):
            if row_no == 0:
                header = cells
            yield row_no, cells, header
    except (*UNPACKING_ERRORS, LookupError, ParseError) as error:
        raise UnreadableFileError("unreadable_workbook", repr(error)) from error
    yield None, None, header


def _iter_grid_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        row_nos, cells, headers = zip(*chunk)
        header = pa.repeat(pa.scalar(headers[0], _STRING_LIST_TYPE), len(chunk))
        columns = [
            pa.array(row_nos, pa.int64()),
            pa.array(cells, _STRING_LIST_TYPE),
            header,
        ]
        yield pa.record_batch(columns, _GRID_SCHEMA)


def _decode_sheet(
    file: BinaryIO, sheet_no: int, headings: Collection[str] | None
) -> Iterator[pa.RecordBatch]:
    return buffer_until_complete(
        _iter_grid_batches(_iter_grid_rows(file, sheet_no, headings))
    )


def decode_workbooks(
    files_df: DataFrame, sheet_no: str = "0", headings: Collection[str] | None = None
) -> DataFrame:
    """Decode one sheet per file into ``row_no`` and ``cells``. ``sheet_no`` is a SQL expression.

    Each row includes its sheet's row 0 as ``header``, so columns can be resolved by name
    without a join. Each file also produces one status row with a null ``row_no``.
    Spark cannot prune unused cells, so pass ``headings`` if only a few columns are needed.
    """
    return decode_files(
        files_df, partial(_decode_sheet, headings=headings), _GRID_SCHEMA, [sheet_no]
    )


def scan_workbooks(files_df: DataFrame) -> DataFrame:
    """Apply ``decode_workbooks`` to the files whose names end in ``.xlsx``."""
    return decode_workbooks(files_df.where(F.col("path").rlike(r"(?i)\.xlsx\z")))


def explode_sheet_cells(grid: DataFrame) -> DataFrame:
    """Explode the grid into one row per non-null cell."""
    cells_df = grid.selectExpr("path", "row_no", "posexplode(cells) AS (col_no, value)")
    return cells_df.where("value IS NOT NULL")


@SqlFunction
def cell_under(heading: str) -> str:
    """Return the cell in the first column matching ``heading``, or null if there is no match."""
    return f"get(cells, int(array_position(header, {heading})) - 1)"


def promote_header(grid: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Drop the header row and add a column for each ``{name: heading SQL expression}`` entry."""
    records_df = grid.where("row_no IS DISTINCT FROM 0")
    return records_df.withColumns(
        {name: cell_under(heading) for name, heading in headings.items()}
    )


def add_columns_by_position(
    grid: DataFrame, names: Sequence[str], where: str = "true"
) -> DataFrame:
    """Add sheet columns A, B, ... as ``names``, populated only for rows matching ``where``."""
    column_exprs = {
        name: f"if({where}, get(cells, {index}), NULL)"
        for index, name in enumerate(names)
    }
    return derive_columns(grid, **column_exprs)


@SqlFunction
def in_region(first_row: int, last_row: int | None = None) -> str:
    """Check whether the zero-based ``row_no`` is between ``first_row`` and ``last_row``, inclusive."""
    return f"row_no >= {first_row:d}" + (
        "" if last_row is None else f" AND row_no <= {last_row:d}"
    )


def filter_sheet_region(
    sheet_df: DataFrame, first_row: int, last_row: int | None = None
) -> DataFrame:
    """Filter rows with ``in_region``. Unlike offset and limit, this works on many sheets at once."""
    return sheet_df.where(in_region(first_row, last_row))


@SqlFunction
def missing_headings(required: Sequence[str]) -> str:
    """Return the required headings with no exact match in the sheet, sorted and comma-separated."""
    return comma_list.sql(f"array_except({literal(required)}, header)")


def validate_required_columns(grid: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return an ``ok`` flag and the ``missing`` headings (null if unreadable) for each workbook."""
    missing_expr = missing_headings.sql(required)
    result_columns = alias_columns(ok=f"{missing_expr} <=> ''", missing=missing_expr)
    return grid.where("row_no IS NULL").select("path", *result_columns)
