"""Validate sketches against exact counts and models against held-out data."""

import json
import math
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallyhouse.operators import segments, sketches
from tallyhouse.operators.forecasts import _build_history_features, forecast_sales
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.plans import audits, estimates
from tallyhouse.plans.shared_sql import LINES, total
from tallyhouse.sinks.tables import Table
from tallyhouse.sources.invoices import scan_invoice_tables
from tests.builders import write_tables
from tests.comparing import assert_matches_sql, assert_rows, run_sql


def test_small_recipient_counts_are_exact(spark, sample_dir):
    exact_counts_sql = f"""WITH {LINES}
        SELECT ncm, coalesce(issue_month, 'all') AS issue_month, count(*) AS n_lines,
               count(DISTINCT recipient_tax_id) AS n_recipients
        FROM lines WHERE ncm NOT NULL AND issue_date NOT NULL AND recipient_tax_id NOT NULL
        GROUP BY ncm, ROLLUP (lines.issue_month)"""
    assert_matches_sql(
        estimates.approx_distinct_recipients(spark, sample_dir),
        sample_dir,
        exact_counts_sql,
    )


def test_large_recipient_counts_are_within_tolerance_and_ignore_duplicates(spark):
    invoices = spark.range(150_000).selectExpr(
        "id AS access_key",
        "'2025-0' || (id div 50000 + 1) AS issue_month",
        "string(id % 70000) AS recipient_tax_id",
    )
    items = invoices.selectExpr("access_key", "'1' AS ncm")

    def estimate_counts(items_df):
        sketches_df = sketches.recipient_sketches(InvoiceTables(invoices, items_df))
        monthly_rows = (
            sketches.estimate_monthly_recipients(sketches_df)
            .sort("issue_month")
            .collect()
        )
        range_row = sketches.estimate_recipients_in_range(
            sketches_df, "2025-02", "2025-03"
        ).first()
        return [row.n_recipients for row in (*monthly_rows, range_row)]

    assert estimate_counts(items) == pytest.approx([50_000] * 3 + [70_000], rel=0.05)
    assert estimate_counts(
        items.union(items.where("access_key < 90000"))
    ) == estimate_counts(items)


def test_quantiles_are_input_values_within_rank_error(spark):
    n = 400_000
    max_amount = Decimal("9999999999999999.99")
    uniform_df = spark.range(n).selectExpr(
        "'1' AS ncm", f"(id * 7919) % {n} + 1 AS line_amount"
    )
    edge_cases = [(None, max_amount), ("2", None), ("3", Decimal("-0.07"))]
    items = spark.createDataFrame(edge_cases, "ncm string, line_amount decimal(18,2)")
    quantiles = sketches.amount_quantiles(items.union(uniform_df.to(items.schema)))
    stats_by_ncm = {ncm: stats for ncm, *stats in quantiles.collect()}
    n_lines, *amounts = stats_by_ncm.pop("1")
    assert n_lines == n
    assert list(map(float, amounts)) == pytest.approx(
        [0.5 * n, 0.9 * n, 0.99 * n], abs=0.001 * n
    )
    assert stats_by_ncm == {
        None: [1, *[max_amount] * 3],
        "3": [1, *[Decimal("-0.07")] * 3],
    }


def test_finds_frequent_products_in_long_tail_data(spark):
    injected_counts = {"HOT": 100_000, "EDGE": 400, "RARE": 199}
    n = 400_000
    items = spark.range(n - sum(injected_counts.values())).selectExpr(
        "string(id) AS description"
    )
    for product, count in {**injected_counts, " ": 50_000}.items():
        items = items.union(spark.range(count).selectExpr(f"' {product.lower()}'"))
    estimated_counts = dict(sketches.frequent_products(items.repartition(5)).collect())
    assert estimated_counts == pytest.approx(
        {"HOT": 100_000, "EDGE": 400}, abs=0.0005 * n
    )


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (estimates.category_prediction, "categories"),
        (estimates.ncm_suggestion, "headings"),
    ],
)
def test_held_out_accuracy(spark, data_root, out, job, folder):
    data_dir = data_root / "sf0.01"
    split_flags = run_sql(
        data_dir, f"WITH {LINES} SELECT item_seq, issue_date >= '2025-04-01' FROM lines"
    )
    is_held_out = dict(zip(*split_flags.to_pydict().values()))
    rows = job(spark, str(data_dir), str(out)).collect()
    assert sorted(row.item_seq for row in rows) == sorted(is_held_out)
    is_correct = [
        label == prediction
        for item_seq, label, prediction, *_ in rows
        if label and is_held_out[item_seq]
    ]
    assert np.mean(is_correct) > 0.95
    assert Table(out / folder / "accuracy").read().first().accuracy == pytest.approx(
        np.mean(is_correct)
    )


def test_trains_only_on_labels_before_cutoff(spark, tmp_path):
    lines = [
        ("early", "Café moído", "Alimentos"),
        ("early", "Arroz", "Alimentos"),
        ("early", "Caderno azul", "Papelaria"),
        ("late", "CADERNO VERDE", "Segredo"),
        ("late", "caderno verde", None),
        ("no header", "Bicicleta", "Segredo"),
        ("late", None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        invoice_headers=[(1, "early", "2025-03-31"), (2, "late", "2025-04-01")],
        invoice_items=[
            (n, key, text, *[None] * 4, category)
            for n, (key, text, category) in enumerate(lines)
        ],
    )
    predictions = (
        estimates.category_prediction(spark, data_dir).sort("item_seq").collect()
    )
    expected = ["ALIMENTOS"] * 2 + ["PAPELARIA"] * 3 + ["ALIMENTOS"] * 2
    assert [row.predicted_category for row in predictions] == expected
    assert predictions[3].category == "SEGREDO"
    untrained_df = estimates.ncm_suggestion(spark, data_dir)
    assert_rows(untrained_df, [(n, None, None, True) for n in range(len(lines))])


def test_segments_have_low_inertia_and_correct_centroid_distances(spark, data_root):
    data_dir = data_root / "sf0.01"
    sales_sql = f"""WITH {LINES} SELECT issuer_tax_id, category, sum(line_amount)::DOUBLE AS amount
        FROM lines WHERE issuer_tax_id NOT NULL AND category NOT NULL AND line_amount > 0
        GROUP BY ALL"""
    amounts = (
        run_sql(data_dir, sales_sql)
        .to_pandas()
        .pivot(index="issuer_tax_id", columns="category")
    )
    result = (
        estimates.issuer_segments(spark, str(data_dir)).sort("issuer_tax_id").toPandas()
    )
    assert list(result.issuer_tax_id) == list(amounts.index)
    assert np.allclose(result.total.astype(float), amounts.sum(axis=1))

    profiles = amounts.div(amounts.sum(axis=1), axis=0).fillna(0).to_numpy()
    assert set(result.segment) == set(range(8))
    centroids = np.array(
        [profiles[result.segment == segment].mean(axis=0) for segment in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.segment]
    )
    assert np.mean(distances.argmin(axis=1) == result.segment) >= 0.95
    assert (result.distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_assigns_one_segment_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    sales = [("a", "x", "0.1"), ("a", "y", "0.2"), ("b", "x", "7"), ("b", "y", "14")]
    sales.append(("c", "x", "1"))
    data_dir = write_tables(
        tmp_path,
        invoice_headers=[
            (n, issuer, None, None, issuer) for n, issuer in enumerate("abc")
        ],
        invoice_items=[
            (n, issuer, "", "1", amount, "", "", category)
            for n, (issuer, category, amount) in enumerate(sales)
        ],
    )
    segments_df = estimates.issuer_segments(spark, data_dir).drop("total")
    assert_rows(segments_df, [("a", 0, 0.0), ("b", 0, 0.0), ("c", 1, 0.0)])


def test_rare_categories_distinguish_profiles(spark, tmp_path):
    categories_by_issuer = {
        issuer: [*map(str, range(300)), f"only {issuer}"] for issuer in "abcdefghij"
    }
    sales = [
        (issuer, category)
        for issuer, categories in categories_by_issuer.items()
        for category in categories
    ]
    data_dir = write_tables(
        tmp_path,
        invoice_headers=[
            (n, issuer, None, None, issuer)
            for n, issuer in enumerate(categories_by_issuer)
        ],
        invoice_items=[
            (n, issuer, "", "1", "1", "", "", category)
            for n, (issuer, category) in enumerate(sales)
        ],
    )
    profiles = segments._build_feature_vectors(
        segments.category_shares(scan_invoice_tables(spark, data_dir))
    )
    assert {json.loads(row.profile)["size"] for row in profiles.collect()} == {310}
    assert {
        row.segment for row in estimates.issuer_segments(spark, data_dir).collect()
    } == {*range(8)}


def test_empty_segments_are_filled(spark):
    rows = [([0.1], 0), ([0.2], 0), ([0.3], 0), ([0.3], 0), ([0.9], 3)]
    assignments_df = spark.createDataFrame(rows, "profile array<double>, segment int")
    filled_rows = segments._fill_empty_segments(assignments_df, [1, 2]).collect()
    assert Counter(row.segment for row in filled_rows) == {0: 1, 1: 2, 2: 1, 3: 1}


def test_forecast_outperforms_constant_baseline(spark, data_root, out):
    data_dir = data_root / "sf0.1"
    forecasts = estimates.sales_forecast(spark, str(data_dir), str(out))
    actuals_sql = f"""WITH {LINES}
        SELECT issuer_tax_id, {total("line_amount", "issue_month = '2025-05'")} AS previous_total,
               {total("line_amount", "issue_month = '2025-06'")} AS actual_total
        FROM lines WHERE cfop IN ('5102', '5105') AND issuer_tax_id NOT NULL
        GROUP BY issuer_tax_id HAVING min(issue_date) < '2025-06-01'"""
    assert_matches_sql(forecasts.drop("forecast_total"), data_dir, actuals_sql)

    rows = forecasts.collect()
    assert all(0 <= row.forecast_total < math.inf for row in rows)
    log_actuals = np.log1p([max(float(row.actual_total), 0) for row in rows])
    squared_error = (
        (np.log1p([row.forecast_total for row in rows]) - log_actuals) ** 2
    ).sum()
    assert squared_error < 0.85 * ((log_actuals - log_actuals.mean()) ** 2).sum()
    assert Table(out / "forecast_error").read().first().error == pytest.approx(
        squared_error
    )


def test_forecast_has_no_leakage_from_target_month(spark, sample_dir):
    sales = scan_invoice_tables(spark, sample_dir).sales()
    month = date(2025, 3, 1)
    history_only_forecast = forecast_sales(sales.where(sales.issue_date < month), month)
    expected = history_only_forecast.select("issuer_tax_id", "forecast_total").collect()
    assert_rows(
        forecast_sales(sales, month).select("issuer_tax_id", "forecast_total"), expected
    )


def test_forecast_trains_on_full_history(spark, tmp_path):
    months = list(enumerate(["2024-01-01", "2024-02-01"]))
    data_dir = write_tables(
        tmp_path,
        invoice_headers=[(n, day, day, "", "F1") for n, day in months],
        invoice_items=[(n, day, "", "1", "100", "5102") for n, day in months],
    )
    features_df = _build_history_features(
        scan_invoice_tables(spark, data_dir).sales(), date(2025, 6, 1)
    )
    targets_df = features_df.where("months_back > 0").select(
        "months_back", "actual_total"
    )
    assert_rows(targets_df, [(lag, 100 if lag == 16 else 0) for lag in range(1, 17)])


def test_injected_anomalies_rank_first_with_expected_signal(spark, tmp_path):
    mondays = [date(2025, 1, 6) + timedelta(weeks=n % 20) for n in range(200)]
    inliers = {
        f"u{n}": (f"{day} 10:00", 95 + n % 11, 0.18, "49")
        for n, day in enumerate(mondays)
    }
    anomalies = {
        "amount": ("2025-01-06 10:00", 90_000, 0.18, "49"),
        "tax": ("2025-01-06 10:00", 100, 0.0, "49"),
        "product": ("2025-01-06 10:00", 100, 0.18, "27"),
        "timing": ("2025-01-06 03:00", 100, 0.18, "49"),
    }
    headers, items = [(-1, "blank")], []
    for n, (key, (issued_at, amount, tax_rate, chapter)) in enumerate(
        (inliers | anomalies).items()
    ):
        headers.append((n, key, issued_at, "", "F1", "F2", str(amount)))
        items.append(
            (
                n,
                key,
                "",
                "1",
                str(amount),
                "",
                f"{chapter}019900",
                "",
                str(amount * tax_rate),
            )
        )
    data_dir = write_tables(tmp_path, invoice_headers=headers, invoice_items=items)
    ranked = (
        audits.invoice_anomaly_scores(spark, data_dir)
        .sort("score", ascending=False)
        .collect()
    )
    assert {row.access_key: row.main_signal for row in ranked[:4]} == {
        k: k for k in anomalies
    }
    assert len(ranked) == len(headers)
    assert (ranked[-1].access_key, ranked[-1].score) == ("blank", 0)
