"""Voucher cost totals, reconciliations and what-if comparisons based on the worksheet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.days import Period, truncate_days
from tallyhouse.functions.money import as_total, round_money, sum_money
from tallyhouse.functions.sql import SqlFunction, literal, alias_columns
from tallyhouse.operators.columns import derive_columns, union_all
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.vouchers import (
    DEFAULT_POLICY,
    BenefitInputs,
    BenefitPolicy,
    build_benefit_worksheet,
    payable_rows,
)
from tallyhouse.storage import materialize

AMOUNT_COLUMNS = ("total_amount", "employer_amount", "employee_amount")

_LEVELS_BY_GROUPING_ID = ("company_state", "company", "state", "all")


@SqlFunction
def sum_payments(amount: str, where: str | None = None) -> str:
    """Sum ``amount`` weighted by ``copies``, the number of report rows per worksheet row."""
    return sum_money.sql(f"({amount}) * copies", where)


def _report_total_aggs() -> list[Column]:
    return alias_columns(
        n_rows="sum(copies)",
        n_paid="sum(if(total_amount > 0, copies, 0))",
        final_days="sum(final_days * copies)",
        **{name: sum_payments(name) for name in AMOUNT_COLUMNS},
    )


def amounts_per_employee(worksheet: DataFrame) -> DataFrame:
    """Aggregate the report's row counts, days and amounts per company and employee."""
    grouped = payable_rows(worksheet).groupBy("company", "employee_id")
    return grouped.agg(*_report_total_aggs()).drop("n_paid")


def cost_rollup(worksheet: DataFrame) -> DataFrame:
    """Compute totals per company and state, per company, per state and overall, tagged by ``level``.

    ``n_paid`` counts rows with a positive amount, and ``n_employees`` counts distinct ids.
    """
    aggs = alias_columns(
        level=f"{literal(_LEVELS_BY_GROUPING_ID)}[int(grouping_id())]",
        n_employees="count(DISTINCT employee_id)",
    )
    totals = (
        payable_rows(worksheet)
        .cube("company", "state")
        .agg(*aggs, *_report_total_aggs())
    )
    return totals.select(
        "level",
        "company",
        "state",
        "n_rows",
        "n_paid",
        "n_employees",
        "final_days",
        *AMOUNT_COLUMNS,
    )


def cost_bridge(worksheet: DataFrame) -> DataFrame:
    """Return each company's full-month cost and the deduction due to each rule."""
    full_amount, after_vacation, after_hire = (
        round_money.sql(f"{truncate_days.sql(days)} * daily_rate")
        for days in ("greatest(working_days, 0)", "initial_days", "admitted_days")
    )
    aggs = alias_columns(
        full_amount=sum_payments(full_amount),
        vacation_cut=sum_payments(f"{full_amount} - {after_vacation}"),
        hire_cut=sum_payments(f"{after_vacation} - {after_hire}"),
        termination_cut=sum_payments(f"{after_hire} - total_amount"),
        total_amount=sum_payments("total_amount"),
    )
    return payable_rows(worksheet).groupBy("company").agg(*aggs)


def compare_policy(
    worksheet: DataFrame, rate_increase: Decimal, employer_share: Decimal
) -> DataFrame:
    """Compare current costs with a proposed rate increase and split, per company and state."""
    factor, share = (
        literal(Decimal(str(value))) for value in (1 + rate_increase, employer_share)
    )
    proposed_total = round_money.sql(f"final_days * bround(daily_rate * {factor}, 4)")
    aggs = alias_columns(
        current_total=sum_payments("total_amount"),
        proposed_total=sum_payments(proposed_total),
        current_employer=sum_payments("employer_amount"),
        proposed_employer=sum_payments(round_money.sql(f"{proposed_total} * {share}")),
    )
    comparison = payable_rows(worksheet).groupBy("company", "state").agg(*aggs)
    return derive_columns(
        comparison, employer_change=as_total("proposed_employer - current_employer")
    )


def budget_periods(
    inputs: BenefitInputs,
    periods: Sequence[Period],
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast each company's cost per period. Vacations have no dates, so they are not deducted.

    The per-period query plans share one scan and one shuffle of the active employee list.
    """
    if not periods:
        raise ValueError("Name at least one period to budget")
    forecast_inputs = replace(inputs, vacations=inputs.vacations.where("false"))

    def compute_budget(period: Period) -> DataFrame:
        payable = payable_rows(
            build_benefit_worksheet(forecast_inputs, replace(policy, period=period))
        )
        totals = (
            payable.groupBy("company")
            .agg(*_report_total_aggs())
            .drop("employee_amount")
        )
        return totals.selectExpr(f"{literal(period.start)} AS period_start", "*")

    return union_all(compute_budget(Period(*period)) for period in periods)


def late_adjustments(
    inputs: BenefitInputs, closed_at: datetime, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute adjustments per company and employee for records received since ``closed_at``.

    Only employees with a late-arriving record can differ, so only they are calculated twice.
    """
    is_on_time = f"received_at < TIMESTAMP_NTZ '{closed_at.isoformat()}'"
    late_inputs = inputs.with_movements_where(f"NOT {is_on_time}")
    affected_keys = union_all(
        sheet.select(*inputs.person) for sheet in late_inputs.movement_sheets
    ).distinct()
    affected_employees = materialize(
        skew_safe_join(inputs.employees, affected_keys, inputs.person, "semi")
    )
    affected_inputs = replace(inputs, employees=affected_employees)

    def amounts_with_sign(snapshot: BenefitInputs, sign: int) -> DataFrame:
        return payable_rows(build_benefit_worksheet(snapshot, policy)).selectExpr(
            "company", "employee_id", "copies", *AMOUNT_COLUMNS, f"{sign} AS sign"
        )

    aggs = alias_columns(
        closing_amount=sum_payments("total_amount", where="sign < 0"),
        current_amount=sum_payments("total_amount", where="sign > 0"),
        adjustment=sum_payments("sign * total_amount"),
        employee_adjustment=sum_payments("sign * employee_amount"),
    )
    combined = union_all(
        [
            amounts_with_sign(affected_inputs.with_movements_where(is_on_time), -1),
            amounts_with_sign(affected_inputs, 1),
        ]
    )
    return (
        combined.groupBy("company", "employee_id").agg(*aggs).where("adjustment != 0")
    )
