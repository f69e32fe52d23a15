"""Audits of the voucher calculation and data quality checks on its payroll input sheets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.days import Period
from tallyhouse.functions.money import as_total, fill_zero, sum_money
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.functions.text import comma_list, labels_that_apply
from tallyhouse.functions.unions import state_from_union, union_key
from tallyhouse.operators.columns import derive_columns, union_all
from tallyhouse.operators.joins import (
    deduplicate_with_counts,
    expand_copies,
    skew_safe_join,
)
from tallyhouse.operators.voucher_costs import sum_payments
from tallyhouse.operators.vouchers import (
    DEFAULT_POLICY,
    BenefitPolicy,
    mark_eligibility,
    payable_rows,
    union_exclusions,
)


def evaluate_eligibility(
    employees: DataFrame,
    exclusion_lists: DataFrame,
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the exclusion lists, job title check and eligibility for each active employee row."""
    with_exclusions = skew_safe_join(
        employees, union_exclusions([exclusion_lists]), ["employee_id"]
    )
    lists_expr = f"coalesce({comma_list.sql('lists')}, '') AS lists"
    return mark_eligibility(with_exclusions, policy).selectExpr(
        "employee_id", "company", "job_title", lists_expr, "excluded_title", "eligible"
    )


def day_count_breakdown(worksheet: DataFrame) -> DataFrame:
    """Return each report row's day count after each rule is applied."""
    day_counts = payable_rows(worksheet).select(
        "employee_id",
        "company",
        "working_days",
        "vacation_days",
        "initial_days",
        "hire_weekdays",
        "admitted_days",
        "termination_weekdays",
        "final_days",
        "copies",
    )
    return expand_copies(day_counts, "copies")


def find_duplicate_payments(worksheet: DataFrame) -> DataFrame:
    """Find employees with multiple positive payments, and the excess over their largest one."""
    company_aggs = alias_columns(
        n="sum(copies)", paid=sum_payments("total_amount"), top="max(total_amount)"
    )
    employee_aggs = alias_columns(
        n_payments="sum(n)",
        n_companies="count(company)",
        paid_amount=sum_money("paid"),
        largest_amount="max(top)",
        excess_amount=as_total("sum(paid) - max(top)"),
    )
    return (
        payable_rows(worksheet)
        .where("employee_id IS NOT NULL AND total_amount > 0")
        .groupBy("employee_id", "company")
        .agg(*company_aggs)
        .groupBy("employee_id")
        .agg(*employee_aggs)
        .where("n_payments > 1")
    )


def find_unmatched_records(
    employees: DataFrame, movements: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize movement records with no matching active employee, per sheet and employee id."""
    records = union_all(
        sheet.selectExpr(f"{literal(name)} AS table_name", "employee_id", "received_at")
        for name, sheet in movements.items()
    )
    aggs = alias_columns(
        n_rows="count(*)",
        first_received_at="min(received_at)",
        last_received_at="max(received_at)",
    )
    per_employee = records.groupBy("table_name", "employee_id").agg(*aggs)
    active_ids = employees.select("employee_id").distinct()
    return per_employee.join(active_ids, "employee_id", "anti").select(
        *per_employee.columns
    )


def find_conflicting_records(
    sheets: Mapping[str, DataFrame], period: Period
) -> DataFrame:
    """Find employees with inconsistent records across sheets, with the codes in ``conflicts``."""

    def has_multiple_values(column: str) -> str:
        return f"min({column}) != max({column})"

    period_days = (period.end - period.start).days
    conflicts = {
        "several_companies": has_multiple_values("company"),
        "several_hire_dates": has_multiple_values("admission_date"),
        "several_termination_dates": has_multiple_values("termination_date"),
        "left_before_hired": "min(termination_date) < min(admission_date)",
        "impossible_vacation": f"min(vacation_days) < 0 OR sum(vacation_days) > {period_days}",
    }
    return (
        union_all(sheets.values())
        .where("employee_id IS NOT NULL")
        .groupBy("employee_id")
        .agg(*alias_columns(conflicts=labels_that_apply(conflicts)))
        .where("conflicts != ''")
    )


def resolve_unions(
    employees: DataFrame,
    union_calendar: DataFrame,
    state_rates: DataFrame,
    policy: BenefitPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each union name's key, state, lookup match counts and uniquely matched values."""

    def join_lookup(df: DataFrame, lookup: DataFrame, count_col: str) -> DataFrame:
        join_key, value_col = lookup.columns
        aggs = {
            count_col: "count(*)",
            value_col: f"if(count(*) = 1, max({value_col}), NULL)",
        }
        joined = skew_safe_join(
            df, lookup.groupBy(join_key).agg(*alias_columns(**aggs)), [join_key]
        )
        return joined.withColumn(count_col, fill_zero(count_col))

    key_expr = union_key("union_name")
    unions = derive_columns(
        deduplicate_with_counts(employees.select("union_name"), "n_employees"),
        union_key=key_expr,
        state=state_from_union("union_name", policy.states),
    )
    calendar = union_calendar.select(key_expr.alias("union_key"), "working_days")
    with_days = join_lookup(unions, calendar, "n_calendar_rows")
    return join_lookup(
        with_days, state_rates.select("state", "daily_rate"), "n_rate_rows"
    )
