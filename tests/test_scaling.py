"""Test the properties that let jobs scale to very large and heavily skewed tables."""

import random
import re
import statistics

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.invoice_audits import compute_exact_medians
from tallyhouse.operators.joins import expand_copies, store_copies
from tallyhouse.operators.ordering import (
    OrderedGroups,
    block_lead,
    group_sum,
    number_in_sequence,
    block_lag,
    running_sum,
)
from tallyhouse.operators.vouchers import MOVEMENT_SHEETS
from tallyhouse.plans import (
    audits,
    audits_sql,
    invoices,
    invoices_sql,
    totals,
    totals_sql,
    vouchers,
)
from tallyhouse.sinks import buckets, keyed_copy
from tallyhouse.sinks.invoice_store import InvoiceStore
from tallyhouse.sinks.keyed_copy import BucketedLookupTable
from tests.builders import NOON, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    count_scanned_rows,
)

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "40k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key on about two thirds of the rows and some null keys."""
    rng = random.Random(1)
    keys = rng.choices(["hot", None, *"abcdefgh"], [40, 10, *[1] * 8], k=600)
    rows = [
        (key, position * 1_000, rng.randint(1, 40))
        for position, key in enumerate(keys, -300)
    ]
    return spark.createDataFrame(rows, "key string, place long, value long")


def test_blocked_windows_match_native_windows(skewed, many_blocks):
    ordered_groups = OrderedGroups.of(skewed, ["key"], ["place"])
    assert (
        ordered_groups.blocks.where("key = 'hot'").select("_block").distinct().count()
        >= 4
    )
    blocked_result = ordered_groups.with_columns(
        a=running_sum("value"),
        b=group_sum("value"),
        c=block_lag("value"),
        d=block_lead("value"),
    )
    window = "OVER (PARTITION BY key ORDER BY place)"
    native_exprs = [
        f"{function}(value) {window}" for function in ("sum", "lag", "lead")
    ]
    native_exprs.insert(1, "sum(value) OVER (PARTITION BY key)")
    assert_rows(blocked_result.rows, skewed.selectExpr("*", *native_exprs).collect())


def test_sequence_numbers_match_row_number(skewed):
    non_null_df = skewed.dropna()
    expected_df = non_null_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY place)"
    )
    assert_rows(
        number_in_sequence(non_null_df, "key", "place", "number"), expected_df.collect()
    )


def test_medians_are_exact(skewed, many_blocks):
    values_by_key = {}
    for row in skewed.collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    expected = [
        (key, len(values), float(statistics.median(values)))
        for key, values in values_by_key.items()
    ]
    assert_rows(compute_exact_medians(skewed, "key", "value"), expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (invoices.invoice_version_history, invoices_sql.INVOICE_VERSION_HISTORY),
        (totals.issuer_abc_classes, totals_sql.ISSUER_ABC_CLASSES),
        (audits.invoice_duplicate_suspects, audits_sql.INVOICE_DUPLICATE_SUSPECTS),
    ],
    ids=["versions", "classes", "duplicates"],
)
def test_results_are_independent_of_block_partitioning(
    spark, sample_dir, many_blocks, settings, job, sql
):
    settings({"spark.sql.shuffle.partitions": "40"})
    assert_matches_sql(job(spark, sample_dir), sample_dir, sql)


@pytest.mark.parametrize("expand", [expand_copies, store_copies])
def test_row_expansion_handles_counts_requiring_multiple_steps(spark, expand):
    counts_df = spark.createDataFrame(
        zip("abcde", [1, 64, 65, 65_536, 140_000]), ["key", "n"]
    )
    assert_rows(expand(counts_df, "n").groupBy("key").count(), counts_df.collect())


def test_single_row_expansion_is_distributed_across_partitions(spark):
    expanded_df = expand_copies(spark.sql("SELECT 1 AS key, 1000000L AS n"), "n")
    assert expanded_df.selectExpr("spark_partition_id()").distinct().count() == 8


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory):
    def skewed_key(n):
        return "1" if n % 3 == 0 else str(n)

    row_ids = range(30_000)
    data_dir = tmp_path_factory.mktemp("hot")
    write_tables(
        data_dir,
        invoice_headers=[
            (n, skewed_key(n), "2025-04-01", "", "F", "G", "1", "202504")
            for n in row_ids
        ],
        invoice_items=[
            (n, "lost" if n % 3 == 1 else skewed_key(n), f"item {n}", "1", "1")
            for n in row_ids
        ],
        employees=[(skewed_key(n), "1", f"title {n}", "A SP") for n in row_ids],
        vacations=[(skewed_key(n), "1", NOON) for n in row_ids],
        union_calendar=[(2, "A SP", "22")],
    )
    for table_path in data_dir.iterdir():
        pq.write_table(pq.read_table(table_path), table_path, row_group_size=2_000)
    return str(data_dir)


def documents_of_orphaned_items(spark, data):
    return invoices.invoice_documents(spark, data).selectExpr("get(itens, 0)")


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (totals.invoice_lines, "access_key"),
        (documents_of_orphaned_items, "access_key.*LeftSemi"),
        (vouchers.voucher_day_steps, "employee_id"),
    ],
)
def test_hot_join_keys_trigger_skew_join(spark, hot_dir, settings, job, key):
    settings(SKEW_JOIN_CONF)
    result_df = job(spark, hot_dir)
    assert len(result_df.collect()) == 30_000
    assert re.search(
        rf"Join\(skew=true\) \[coalesce\({key}", get_physical_plan(result_df, "simple")
    )


@pytest.mark.parametrize(
    ("job", "sql", "n_exchanges"),
    [
        (totals.invoice_lines, totals_sql.INVOICE_LINES, 0),
        (totals.sales_total, totals_sql.SALES_TOTAL, 1),
    ],
    ids=["lines", "sales"],
)
def test_bucketed_tables_join_without_shuffle(
    spark, sample_dir, out, settings, monkeypatch, job, sql, n_exchanges
):
    monkeypatch.setattr(buckets, "MOST_ROWS_PER_BUCKET", 600)
    invoices.invoice_month_store(spark, sample_dir, str(out))
    invoices.invoice_month_store(spark, sample_dir, str(out), months=["2025-04", None])
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = job(spark, str(out))
    expected_sql = (
        f"FROM ({sql}) WHERE header_seq IS NOT NULL"
        if "header_seq" in result_df.columns
        else sql
    )
    assert_matches_sql(result_df, sample_dir, expected_sql)
    plan = get_physical_plan(result_df, "simple").partition("Initial Plan")[0]
    assert plan.count("Bucketed: true") == 2 and plan.count("Exchange") == n_exchanges


def test_hot_invoice_key_is_excluded_from_buckets_and_uses_skew_join(
    spark, hot_dir, out, settings
):
    settings(SKEW_JOIN_CONF)
    invoices.invoice_month_store(spark, hot_dir, str(out))
    items = InvoiceStore(out).read().items
    assert_rows(
        items.where("NOT in_bucket").groupBy("access_key").count(), [("1", 10_000)]
    )
    lines = totals.invoice_lines(spark, str(out))
    assert_rows(
        lines,
        totals.invoice_lines(spark, hot_dir).dropna(subset="header_seq").collect(),
    )
    assert re.search(
        r"Join\(skew=true\) \[coalesce\(access_key", get_physical_plan(lines, "simple")
    )


def test_small_batch_lookup_avoids_full_table_scan(spark, out, settings, monkeypatch):
    monkeypatch.setattr(keyed_copy, "ROWS_PER_BUCKET", 20_000)
    df = spark.range(400_000).selectExpr("md5(string(id)) AS key", "id")
    lookup_table = BucketedLookupTable(out, df, "key")
    batch_df = df.where("id % 100000 = 7")
    settings({"spark.sql.adaptive.enabled": "false"})
    for keys_per_filter, max_rows in [(256, 20_000), (2, 82_000)]:
        monkeypatch.setattr(keyed_copy, "_KEYS_PER_FILTER", keys_per_filter)
        assert count_scanned_rows(lookup_table.matching(batch_df)) <= max_rows
        assert_rows(lookup_table.matching(batch_df), batch_df.collect())
    assert lookup_table.matching(batch_df.limit(0)).isEmpty()


def test_large_batch_lookup_does_not_shuffle_bucketed_table(spark, out, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(300_000).selectExpr("id AS key", "id AS payload")
    matched_df = BucketedLookupTable(out, df, "key").matching(
        df.where("key % 30 = 0").select("key")
    )
    plan_before_join, _, plan_after_join = get_physical_plan(
        matched_df, "simple"
    ).partition("LeftSemi")
    assert (
        "Exchange"
        not in plan_before_join + plan_after_join.partition("Bucketed: true")[0]
    )
    assert matched_df.count() == 10_000


def test_lookup_table_is_reused_per_revision_and_isolates_hot_keys(spark, out):
    df = spark.range(9_000).selectExpr("if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id")
    for revision, expected_version in [("a", 1), ("a", 1), ("b", 2), (None, 3)]:
        lookup_table = BucketedLookupTable(out, df, "key", revision)
        assert lookup_table.current_version() == expected_version
    assert lookup_table.bucketed.count() == 5_999
    assert lookup_table.matching(df.where("id < 3")).count() == 3_001


def test_summaries_count_duplicates_without_join_explosion(spark, tmp_path):
    n_copies = 3_000
    data_dir = write_tables(
        tmp_path,
        employees=[("1", "1", "", "A SP")] * n_copies,
        admissions=[("1", "2025-04-22", NOON)] * n_copies,
        terminations=[("1", "2025-05-02", None, NOON)] * n_copies,
    )
    grand_total = (
        vouchers.voucher_cost_rollup(spark, data_dir).where("level = 'all'").first()
    )
    assert grand_total.n_rows == n_copies**3


@pytest.mark.parametrize(
    "job",
    [
        vouchers.voucher_day_steps,
        vouchers.voucher_reasons,
        invoices.invoice_documents,
        invoices.invoice_feed_coverage,
        totals.explain_total,
        totals.compare_periods,
        totals.tax_totals,
        totals.issuer_monthly_trend,
        totals.late_invoice_restatement,
        audits.invoice_missing_information,
        audits.circular_invoicing,
    ],
)
def test_plans_avoid_python_udfs_and_cartesian_joins(spark, sample_dir, job):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(job(spark, sample_dir))
    )


def test_scans_prune_unused_columns(spark, sample_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(totals.sales_total(spark, sample_dir)),
    )
    assert sorted(read_schemas) == [
        "access_key:string,line_amount:string,cfop:string",
        "header_seq:bigint,access_key:string,issued_at:string",
    ]


def test_each_movement_sheet_is_scanned_once(spark, sample_dir):
    plan = get_physical_plan(vouchers.voucher_day_steps(spark, sample_dir))
    scanned_tables = re.findall(r"Location: .*/(\w+)\.parquet", plan)
    assert [scanned_tables.count(sheet) for sheet in MOVEMENT_SHEETS] == [1, 1, 1, 1]


def test_body_is_reparsed_only_on_parse_error(spark, sample_dir):
    plan = get_physical_plan(invoices.invoice_feed_coverage(spark, sample_dir))
    error_guard_pattern = (
        r"if \(isnotnull\(lambda parsed#\d+\.trouble\)\) transform\(array\("
    )
    guards = re.findall(rf"({error_guard_pattern})?from_json\(", plan)
    assert list(map(bool, guards)) == [False, True]


@pytest.mark.parametrize(
    "job", [totals.top_issuers_per_ncm, audits.invoice_audit_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(job(spark, sample_dir), "simple"),
    )
