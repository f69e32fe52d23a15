"""Builders for small document tables. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparing import run_sql

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size count n token tokens score rank label model component component_id ids sentences rule "
    "verdict address host path digest original selected part is_query set_no stays"
).split()


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("x") for name in CONFLICTING_COLUMN_NAMES})


def table(spark, rows, **types):
    """Build a DataFrame from tuples and Arrow types, adding columns to expose name collisions."""
    columns = {name: [row[i] for row in rows] for i, name in enumerate(types)}
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, pa.schema(types)))
    )


def documents(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def fetch_sql_rows(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def generate_text(
    seed,
    n_words,
    syllables=("ta", "ren", "mi", "sol", "ka", "du", "lo", "ven", "is", "or"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
