"""Score invoices for anomalies relative to their issuer, to prioritize audits.

All four signals are measured in standard deviations. Each invoice is compared with its issuer's
*other* invoices (leave-one-out), smoothed with a global prior across all issuers, so that a short
issuer history neither masks outliers nor causes false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from tallyhouse.functions.cells import ncm_level
from tallyhouse.functions.days import clamp
from tallyhouse.functions.money import fill_zero, ratio
from tallyhouse.functions.sql import alias_columns
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.operators.joins import deduplicate_with_counts, skew_safe_join
from tallyhouse.schemas import TAXES
from tallyhouse.storage import materialize

_INVOICE_COLUMNS = ("access_key", "issuer_tax_id", "issue_date", "invoice_amount")

# Weight of the global prior, as an equivalent number of the issuer's own invoices.
_PRIOR_WEIGHT = 5
# Standard deviation floors for log amounts and tax rates, so tiny deviations do not score highly.
_MIN_STDDEV = {"amount": 0.1, "tax": 0.005}
_FIRST_BUSINESS_HOUR, _LAST_BUSINESS_HOUR = 6, 21
_SATURDAY = 5


def _build_features(tables: InvoiceTables) -> DataFrame:
    """Compute each invoice's log amount, overall tax rate, NCM chapters and off-hours flag."""
    items = tables.require("issued_at", "ncm", *TAXES).items.selectExpr(
        "access_key",
        "line_amount",
        f"{ncm_level.sql('ncm', 2)} AS chapter",
        f"line_amount IS NOT NULL AND coalesce({', '.join(TAXES)}) IS NOT NULL AS taxed",
        f"{' + '.join(fill_zero.sql(f'double({tax})') for tax in TAXES)} AS taxes",
    )
    tax_rate = ratio.sql("sum(if(taxed, taxes, 0))", "sum(if(taxed, line_amount, 0))")
    # There are only 100 chapters, so collect_set stays small regardless of invoice size.
    aggregates = alias_columns(
        tax=clamp(tax_rate, "-1", "1"), chapters="collect_set(chapter)"
    )
    amount = "double(coalesce(invoice_amount, line_total))"
    hour = r"try_cast(regexp_extract(issued_at, r'\d[ T](\d\d):', 1) AS INT)"
    is_off_hours = (
        f"({hour} NOT BETWEEN {_FIRST_BUSINESS_HOUR} AND {_LAST_BUSINESS_HOUR}) IS TRUE"
    )
    features = alias_columns(
        amount=f"signum({amount}) * log1p(abs({amount}))",
        timing=f"double(weekday(issue_date) >= {_SATURDAY} OR {is_off_hours})",
    )
    per_invoice = InvoiceTables(tables.invoices, items).subtotals(
        *aggregates, how="right"
    )
    return per_invoice.select(*_INVOICE_COLUMNS, "tax", "chapters", *features)


def _moments(feature: str) -> str:
    total = fill_zero.sql(f"sum({feature})")
    sum_squares = fill_zero.sql(f"sum({feature} * {feature})")
    return f"struct(count({feature}) AS n, {total} AS total, {sum_squares} AS squares)"


def _leave_one_out_stats(feature: str, global_moments: Row) -> tuple[str, str]:
    """Return SQL for a feature's mean and variance over the issuer's other invoices and the prior."""
    moments_col = f"{feature}_moments"
    prior = global_moments[f"{feature}_moments"]
    weight = _PRIOR_WEIGHT / max(prior.n, 1)
    n = f"({moments_col}.n - 1 + {_PRIOR_WEIGHT})"
    mean = f"(({moments_col}.total - {feature} + {prior.total * weight:.12e}) / {n})"
    mean_square = f"({moments_col}.squares - {feature} * {feature} + {prior.squares * weight:.12e}) / {n}"
    return mean, f"{mean_square} - pow({mean}, 2)"


def _z_score(feature: str, global_moments: Row) -> str:
    mean, variance = _leave_one_out_stats(feature, global_moments)
    return f"abs({feature} - {mean}) / sqrt(greatest({variance}, pow({_MIN_STDDEV[feature]}, 2)))"


def _frequency_to_z_score(frequency: str) -> str:
    """Return SQL for the z-score at which the normal density is ``frequency`` times its peak."""
    return f"sqrt(abs(2 * ln({clamp.sql(frequency, '1e-12', '1')})))"


def _rarest_chapter_frequency(features: DataFrame) -> DataFrame:
    """Return the frequency of each invoice's rarest chapter, relative to its issuer's most common."""
    join_keys = ["issuer_tax_id", "chapter"]
    invoice_chapters = features.selectExpr(
        "access_key", "issuer_tax_id", "explode(chapters) AS chapter"
    )
    frequencies = derive_columns(
        deduplicate_with_counts(invoice_chapters.select(*join_keys), "n"),
        frequency="n / max(n) OVER (PARTITION BY issuer_tax_id)",
    )
    joined = skew_safe_join(invoice_chapters, frequencies, join_keys, nulls_match=True)
    return joined.groupBy("access_key").agg(
        *alias_columns(chapter_frequency="min(frequency)")
    )


def compute_anomaly_scores(tables: InvoiceTables) -> DataFrame:
    """Compute each invoice's four signal scores, their root sum of squares and the ``main_signal``.

    A signal with insufficient data scores 0.
    """
    features = materialize(_build_features(tables))
    moments = alias_columns(
        **{f"{name}_moments": _moments(name) for name in ("amount", "tax", "timing")}
    )
    global_moments = features.agg(*moments).first()
    issuer_moments = features.groupBy("issuer_tax_id").agg(*moments)

    off_hours_rate, _ = _leave_one_out_stats("timing", global_moments)
    signals = {
        "amount": _z_score("amount", global_moments),
        "tax": _z_score("tax", global_moments),
        "product": _frequency_to_z_score("chapter_frequency"),
        "timing": _frequency_to_z_score(f"1 - abs(timing - {off_hours_rate})"),
    }
    scores = alias_columns(
        **{f"{name}_score": fill_zero(sql) for name, sql in signals.items()}
    )
    score_structs = [
        f"struct({name}_score AS score, '{name}' AS signal)" for name in signals
    ]
    scored = (
        skew_safe_join(features, issuer_moments, ["issuer_tax_id"], nulls_match=True)
        .join(_rarest_chapter_frequency(features), "access_key", "left")
        .select(*_INVOICE_COLUMNS, *scores)
    )
    return derive_columns(
        scored,
        score=f"sqrt({' + '.join(f'pow({name}_score, 2)' for name in signals)})",
        main_signal=f"greatest({', '.join(score_structs)}).signal",
    )
