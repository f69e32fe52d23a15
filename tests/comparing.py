"""Helpers for comparing results as multisets of rows, with a tolerance for doubles only."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    return sorted(map(_normalize_value, df.collect()), key=_sort_key)


def assert_rows(df, expected):
    actual = collect_sorted_rows(df)
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    expected = run_sql(data_dir, sql)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == schema.simpleString()
    assert_rows(df, expected.to_pylist())


def get_physical_plan(df, mode="formatted"):
    """Return the physical plan as text. After an action, this is the final adaptive plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_scanned_rows(df):
    """Count the rows output by the Parquet scan for a simple filter on one table."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(df, column=None):
    """Count the shuffle records written by all exchanges, or only those containing ``column``."""

    def count_subtree(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_subtree(node.plan())
        is_matching_exchange = name == "Exchange" and (
            column is None or column in node.schema().fieldNames()
        )
        n_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_matching_exchange
            else 0
        )
        return n_records + sum(
            count_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())
