import csv
import gzip
import io
import random
from codecs import BOM_UTF8

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyhouse.sources.csv_files import CsvFiles, scan_csv
from tallyhouse.sources.csv_records import iter_line_chunks, measure, parse_records
from tests.comparing import assert_rows, get_physical_plan

# Synthetic fragments for fuzzing; they combine into unbalanced quotes and quoted line breaks.
CSV_FRAGMENTS = [
    "a",
    "é",
    "﻿",
    ",",
    ",",
    '"',
    '""',
    ',"',
    '",',
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    " ",
]


def parse_sequentially(text):
    records = filter(None, csv.reader(io.StringIO(text, newline="")))
    return [[field or None for field in fields] for fields in records]


def ends_in_quotes(text):
    return parse_sequentially(f"{text}\nend")[-1] != ["end"]


def generate_noisy_records(seed, n_records):
    """Return random CSV strings that each contain one complete three-field record."""
    rng, records = random.Random(seed), []
    while len(records) < n_records:
        text = "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(2, 14))) + "\n"
        if [len(fields) for fields in parse_sequentially(text)] == [
            3
        ] and not ends_in_quotes(text):
            records.append(text)
    return records


@hypothesis_settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(CSV_FRAGMENTS + generate_noisy_records(0, 8)), max_size=12
    ),
    st.integers(1, 40),
)
def test_chunked_measure_and_parse_match_sequential_parser(fragments, chunk_size):
    text = "".join(fragments)
    chunks = list(iter_line_chunks(io.BytesIO(text.encode()), chunk_bytes=chunk_size))
    unquoted_stats, quoted_stats = measure(chunks, False, True)
    assert unquoted_stats.in_quotes == ends_in_quotes(text)
    assert quoted_stats.in_quotes == ends_in_quotes(f'"{text}')
    expected = parse_sequentially(text)
    is_readable = len(set(map(len, expected))) <= 1 and not ends_in_quotes(text)
    assert (unquoted_stats.problem is None) == is_readable
    if is_readable:
        batches = parse_records(chunks, unquoted_stats.n_fields)
        assert [
            [*row.values()] for batch in batches for row in batch.to_pylist()
        ] == expected
        assert unquoted_stats.n_records == len(expected)


def test_multi_split_read_matches_sequential_parser(
    spark, tmp_path, settings, many_blocks
):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    multi_split_records = [
        'a,"' + '1,2,""3\n' * 400 + '",c\n',
        "a," + "é" * 2_000 + ",c\n",
    ]
    expected = []
    for name, encode in {
        "a": bytes,
        "b c%": BOM_UTF8.__add__,
        "d.gz": gzip.compress,
    }.items():
        text = "".join(
            [
                "x,y,z\n",
                *generate_noisy_records(name, 400),
                *multi_split_records,
                'a,b,c"',
            ]
        )
        (tmp_path / name).write_bytes(encode(text.encode()))
        expected += parse_sequentially(text)[1:]
    csv_files = CsvFiles.scan(spark, str(tmp_path))
    assert csv_files.stretches.count() > 12
    actual_df = csv_files.select({name: name for name in "xyz"}, "number")
    assert_rows(
        actual_df, [(*fields, seq) for seq, fields in enumerate(expected, start=1)]
    )


def test_parsed_records_are_not_shuffled_or_joined(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    (tmp_path / "a").write_text('x,y\n1,"two\nlines"\n')
    records_df = CsvFiles.scan(spark, str(tmp_path)).select({"cell": "y"}, "number")
    parser_node, *upstream_nodes = get_physical_plan(records_df, "simple").splitlines()[
        2:
    ]
    assert "MapInArrow" in parser_node and not any(
        "cell#" in node for node in upstream_nodes
    )


@pytest.mark.parametrize(
    ("damage", "problem"),
    [
        (b'k,"2\n', "a quote in record 500 is never closed"),
        (
            b'k,"' + b"\n" * 3_000 + b'",3\n',
            "record 0 has 2 fields, but record 500 has 3",
        ),
        (b"k,\xe7\n", "not valid UTF-8"),
    ],
    ids=["unclosed", "ragged across splits", "encoding"],
)
def test_malformed_split_marks_whole_file_unreadable(
    spark, tmp_path, settings, damage, problem
):
    settings({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "bad").write_bytes(
        b"key,n\n" + b"k,1\n" * 499 + damage + b"k,3\n" * 500
    )
    (tmp_path / "good").write_bytes(b"n,key\n1,g")
    csv_files = CsvFiles.scan(spark, str(tmp_path))
    assert_rows(csv_files.unreadable, [(f"file:{tmp_path}/bad", problem)])
    assert_rows(csv_files.select({"key": "key"}, "number"), [("g", 1)])


def test_file_modified_after_scan_fails_job(spark, tmp_path):
    (tmp_path / "a").write_text("x\n1\n2\n")
    csv_files = CsvFiles.scan(spark, str(tmp_path))
    (tmp_path / "a").write_text("x\n1\n")
    with pytest.raises(Exception, match="was changed"):
        csv_files.select({"x": "x"}).collect()


def test_scan_csv_raises_on_field_count_mismatch(spark, tmp_path):
    (tmp_path / "items.csv").write_text("key,description,amount\na,CABO 2,5 MM,10\n")
    with pytest.raises(
        ValueError, match="items.csv: record 0 has 3 fields, but record 1 has 4"
    ):
        scan_csv(spark, str(tmp_path / "items.csv"))
