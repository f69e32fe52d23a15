"""Meal-voucher business rules: eligibility, payable days and daily rates.

Duplicate sheet rows fan out an employee's report rows. Identical admissions and terminations are
counted rather than joined individually, so each worksheet row represents ``copies`` report rows.
Aggregations use that count as a weight, and detail outputs explode it as their last step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from tallyhouse.functions.days import (
    Period,
    business_days,
    clamp,
    prorate,
    truncate_days,
)
from tallyhouse.functions.money import fill_zero, round_money
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.functions.unions import state_from_union, union_key
from tallyhouse.operators.columns import derive_columns, union_all
from tallyhouse.operators.joins import skew_safe_join, store_copies
from tallyhouse.schemas import RATE_TYPE, REPORT_HEADINGS, STATES

# Master data applies to the whole period; movement sheets record per-employee events.
MASTER_DATA_SHEETS = ("employees", "union_calendar", "state_rates")
MOVEMENT_SHEETS = ("admissions", "vacations", "terminations", "exclusion_lists")

_COPY_COUNT_COLUMN = "n_copies"
_PERSON_KEY = ("employee_id",)
_TERMINATION_COLUMNS = (
    "termination_date",
    "termination_notice",
    "unreadable_termination_date",
)
_EXCLUSION_AGGS = {
    "listed": "bool_or(list_name IS NOT NULL)",
    "lists": "collect_set(list_name)",
}


@dataclass(frozen=True)
class BenefitPolicy:
    """Configuration for one voucher run. ``rate_rows`` is the first and last row of valid rates."""

    period: Period = Period(date(2025, 4, 15), date(2025, 5, 15))
    employer_share: Decimal = Decimal("0.80")
    employee_share: Decimal = Decimal("0.20")
    excluded_title: str = "DIRETOR"
    states: Sequence[tuple[str, str]] = STATES
    rate_rows: tuple[int, int] = (1, 4)

    def __post_init__(self) -> None:
        if self.period.end < self.period.start:
            raise ValueError(f"The period ends before it starts: {self.period}")
        shares = (self.employer_share, self.employee_share)
        if not all(isinstance(share, Decimal) for share in shares):
            raise TypeError(
                "Shares must be Decimal values, so that cents come out exactly"
            )
        if min(shares) < 0 or sum(shares) != 1:
            raise ValueError(
                f"The shares {shares[0]} and {shares[1]} do not split the whole cost"
            )


DEFAULT_POLICY = BenefitPolicy()


@dataclass(frozen=True)
class BenefitInputs:
    """The typed payroll sheets. IDs and lookups are valid only within the ``scope`` columns."""

    employees: DataFrame
    admissions: DataFrame
    vacations: DataFrame
    terminations: DataFrame
    exclusion_lists: DataFrame
    union_calendar: DataFrame
    state_rates: DataFrame
    scope: tuple[str, ...] = ()

    @property
    def person(self) -> list[str]:
        """The key columns that identify a person."""
        return [*self.scope, "employee_id"]

    @property
    def movement_sheets(self) -> list[DataFrame]:
        return [getattr(self, name) for name in MOVEMENT_SHEETS]

    def with_movements_where(self, condition: str) -> BenefitInputs:
        """Return a copy with every movement sheet filtered by ``condition``."""
        filtered_sheets = {
            name: getattr(self, name).where(condition) for name in MOVEMENT_SHEETS
        }
        return replace(self, **filtered_sheets)


def _drop_null_employee_ids(df: DataFrame) -> DataFrame:
    return df.where("employee_id IS NOT NULL")


def _over_clause(partition_keys: Sequence[str], order_by: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(partition_keys)} {order_by})"


def union_exclusions(
    exclusion_dfs: Sequence[DataFrame], person: Sequence[str] = _PERSON_KEY
) -> DataFrame:
    """Union the exclusion sheets into one row per person, with ``listed`` and ``lists`` columns.

    Only rows with a ``list_name`` count as exclusions. Rows with a null employee ID are dropped.
    """
    return (
        _drop_null_employee_ids(union_all(exclusion_dfs))
        .groupBy(*person)
        .agg(*alias_columns(**_EXCLUSION_AGGS))
    )


def sum_vacation_days(
    df: DataFrame, group_keys: Sequence[str] = _PERSON_KEY
) -> DataFrame:
    """Sum vacation days per person, or by finer ``group_keys``, with a row count in ``n_rows``."""
    weight = _COPY_COUNT_COLUMN if _COPY_COUNT_COLUMN in df.columns else "1"
    aggs = alias_columns(
        vacation_days=f"sum(vacation_days * {weight})", n_rows=f"sum({weight})"
    )
    return _drop_null_employee_ids(df).groupBy(*group_keys).agg(*aggs)


def admissions_in_period(admissions: DataFrame, period: Period) -> DataFrame:
    """Filter to admissions within the period, inclusive. Other admissions cause no proration."""
    return admissions.where(period.holds("admission_date"))


def union_movements(inputs: BenefitInputs, period: Period) -> DataFrame:
    """Union the four movement sheets, collapsing each person's duplicates into an ``n_rows`` count.

    Pre-aggregated sheets carry their duplicate counts in ``n_copies``.
    """
    common_cols = [
        *inputs.person,
        *{_COPY_COUNT_COLUMN}.intersection(inputs.vacations.columns),
    ]
    unioned_df = union_all(
        [
            inputs.exclusion_lists.select(*common_cols, "list_name"),
            inputs.vacations.select(*common_cols, "vacation_days"),
            admissions_in_period(inputs.admissions, period).select(
                *common_cols, "admission_date"
            ),
            inputs.terminations.selectExpr(
                *common_cols, *_TERMINATION_COLUMNS, "true AS is_termination"
            ),
        ]
    )
    return sum_vacation_days(
        unioned_df, unioned_df.drop("vacation_days", _COPY_COUNT_COLUMN).columns
    )


def join_exclusions(
    movements: DataFrame, person: Sequence[str] = _PERSON_KEY
) -> DataFrame:
    """Add the person's ``listed`` flag and exclusion ``lists`` to each movement row."""
    return derive_columns(
        movements,
        **{
            name: f"{expr} {_over_clause(person)}"
            for name, expr in _EXCLUSION_AGGS.items()
        },
    )


def join_vacation(
    movements: DataFrame, person: Sequence[str] = _PERSON_KEY
) -> DataFrame:
    """Set ``vacation_days`` on each movement row to the person's total."""
    return derive_columns(
        movements, vacation_days=f"sum(vacation_days) {_over_clause(person)}"
    )


def join_admissions(
    movements: DataFrame, person: Sequence[str] = _PERSON_KEY
) -> DataFrame:
    """Explode each movement row by the person's ``admission_date`` values, adding ``n_admissions``.

    The fan-out is bounded: a person has at most one such date for each day of the period.
    """
    admission_expr = "if(admission_date IS NULL, NULL, struct(admission_date, n_rows AS n_admissions))"
    collected_df = derive_columns(
        movements, hires=f"collect_list({admission_expr}) {_over_clause(person)}"
    )
    return (
        collected_df.drop("admission_date")
        .selectExpr("*", "inline_outer(hires)")
        .drop("hires")
    )


def join_terminations(
    movements: DataFrame, person: Sequence[str] = _PERSON_KEY
) -> DataFrame:
    """Keep each distinct termination per person and admission, with its ``n_terminations`` count.

    Groups without a termination keep a single row.
    """
    window_clause = _over_clause(
        [*person, "admission_date"], "ORDER BY is_termination NULLS LAST"
    )
    ranked_df = derive_columns(
        movements,
        place=f"row_number() {window_clause}",
        n_terminations="if(is_termination, n_rows, NULL)",
    )
    return ranked_df.where("is_termination OR place = 1").drop(
        "place", "is_termination"
    )


def aggregate_movements_by_person(inputs: BenefitInputs, period: Period) -> DataFrame:
    """Combine the four movement sheets, so the much larger employee table is joined only once.

    Each sheet is read once, and all steps share one shuffle on the person key.
    """
    return (
        union_movements(inputs, period)
        .transform(join_exclusions, inputs.person)
        .transform(join_vacation, inputs.person)
        .transform(join_admissions, inputs.person)
        .transform(join_terminations, inputs.person)
        .drop("list_name", "n_rows")
    )


def join_working_days(
    df: DataFrame, calendar: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join ``working_days`` from every calendar row with the same normalized ``union_name``."""
    join_key = union_key("union_name").alias("union_key")
    working_days_df = calendar.select(*scope, join_key, "working_days")
    return skew_safe_join(
        df.select("*", join_key), working_days_df, [*scope, "union_key"]
    )


def join_daily_rate(
    df: DataFrame, rates: DataFrame, policy: BenefitPolicy, scope: Sequence[str] = ()
) -> DataFrame:
    """Add the union's ``state`` and ``daily_rate``. The rate is 0 when ``rate_known`` is false."""
    with_state_df = derive_columns(
        df, state=state_from_union("union_name", policy.states)
    )
    return derive_columns(
        skew_safe_join(
            with_state_df,
            rates.select(*scope, "state", "daily_rate"),
            [*scope, "state"],
        ),
        rate_known="daily_rate IS NOT NULL",
        daily_rate=fill_zero("daily_rate").cast(RATE_TYPE),
    )


def build_union_lookup(inputs: BenefitInputs, policy: BenefitPolicy) -> DataFrame:
    """Look up working days and rate once per distinct union name, as many employees share one."""
    union_names_df = inputs.employees.select(*inputs.scope, "union_name").distinct()
    with_days_df = join_working_days(
        union_names_df, inputs.union_calendar, inputs.scope
    )
    return join_daily_rate(with_days_df, inputs.state_rates, policy, inputs.scope)


def mark_eligibility(staff: DataFrame, policy: BenefitPolicy) -> DataFrame:
    """Add ``excluded_title`` and ``eligible`` to employees joined with ``union_exclusions``.

    The title check is a case-insensitive substring match, so it also matches inside longer words.
    """
    title_match = (
        f"(contains(upper(job_title), upper({literal(policy.excluded_title)})) IS TRUE)"
    )
    return derive_columns(
        staff,
        excluded_title=title_match,
        eligible=f"NOT {title_match} AND listed IS NOT TRUE",
    )


def _period_weekdays_sql(period: Period) -> str:
    return business_days.sql(literal(period.start), literal(period.end))


def deduct_vacation(staff: DataFrame) -> DataFrame:
    """Add ``initial_days``: the union's working days minus vacation days, floored at 0."""
    vacation_days = fill_zero.sql("vacation_days")
    remaining_days = f"greatest({fill_zero.sql('working_days')} - {vacation_days}, 0)"
    return derive_columns(
        staff, vacation_days=vacation_days, initial_days=remaining_days
    )


def prorate_admission(staff: DataFrame, period: Period) -> DataFrame:
    """Add ``admitted_days``, prorating new hires by the weekdays remaining in the period."""
    staff = derive_columns(
        staff, hire_weekdays=business_days("admission_date", literal(period.end))
    )
    prorated_days = prorate.sql(
        "initial_days", "hire_weekdays", _period_weekdays_sql(period)
    )
    return derive_columns(
        staff, admitted_days=f"coalesce({prorated_days}, initial_days)"
    )


def apply_termination(staff: DataFrame, period: Period) -> DataFrame:
    """Add ``final_days``: 0 for terminations with confirmed notice, else prorated by days worked."""
    start, end = map(literal, period)
    notice_confirmed = f"upper(termination_notice) = 'OK' AND termination_date <= {end}"
    staff = derive_columns(
        staff,
        termination_weekdays=business_days(
            start, clamp.sql("termination_date", high=end)
        ),
        left_with_notice=f"({notice_confirmed}) IS TRUE",
    )
    prorated_days = prorate.sql(
        "admitted_days", "termination_weekdays", _period_weekdays_sql(period)
    )
    final_days_expr = f"""CASE
        WHEN termination_date IS NULL THEN admitted_days
        WHEN left_with_notice THEN 0
        ELSE least(admitted_days, {prorated_days})
    END"""
    return derive_columns(staff, final_days=truncate_days(final_days_expr))


def benefit_amount(staff: DataFrame) -> DataFrame:
    """Add ``total_amount``."""
    return derive_columns(staff, total_amount=round_money("final_days * daily_rate"))


def split_cost(staff: DataFrame, policy: BenefitPolicy) -> DataFrame:
    """Add the employer and employee amounts, each rounded independently."""
    return derive_columns(
        staff,
        employer_amount=round_money(f"total_amount * {literal(policy.employer_share)}"),
        employee_amount=round_money(f"total_amount * {literal(policy.employee_share)}"),
    )


def build_benefit_worksheet(
    inputs: BenefitInputs, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Calculate the benefit, with all intermediate columns, for every active employee, paid or not."""
    staff = inputs.employees.select(
        *inputs.person, "company", "job_title", "union_name"
    )
    staff = derive_columns(
        skew_safe_join(
            staff, aggregate_movements_by_person(inputs, policy.period), inputs.person
        ),
        copies="coalesce(n_admissions, 1) * coalesce(n_terminations, 1)",
        withheld="unreadable_termination_date IS NOT NULL",
    )
    return (
        skew_safe_join(
            staff,
            build_union_lookup(inputs, policy),
            [*inputs.scope, "union_name"],
            nulls_match=True,
        )
        .transform(mark_eligibility, policy)
        .transform(deduct_vacation)
        .transform(prorate_admission, policy.period)
        .transform(apply_termination, policy.period)
        .transform(benefit_amount)
        .transform(split_cost, policy)
    )


def exclude_ineligible(worksheet: DataFrame) -> DataFrame:
    """Drop employees who are on an exclusion list or have the excluded title."""
    return worksheet.where("eligible")


def payable_rows(worksheet: DataFrame) -> DataFrame:
    """Return the worksheet rows that go into the report, including those with zero days."""
    return exclude_ineligible(worksheet).where("NOT withheld")


def compute_entitlements(
    inputs: BenefitInputs, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Materialize one row per payment due, including those with an unparseable termination date."""
    eligible_df = exclude_ineligible(build_benefit_worksheet(inputs, policy))
    columns = [*inputs.scope, *REPORT_HEADINGS, "unreadable_termination_date", "copies"]
    return store_copies(eligible_df.selectExpr(*columns), "copies")


def project_benefit_report(entitlements: DataFrame) -> DataFrame:
    """Return the payable rows of ``compute_entitlements``, with the report's 15 columns."""
    return entitlements.where("unreadable_termination_date IS NULL").drop(
        "unreadable_termination_date"
    )


def withheld_rows(entitlements: DataFrame) -> DataFrame:
    """Return the entitlements and amounts withheld until payroll corrects the termination date."""
    return entitlements.where("unreadable_termination_date IS NOT NULL").drop(
        "termination_date"
    )


def monthly_benefit(
    inputs: BenefitInputs, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the payout report for one period, materialized to avoid recomputation."""
    return project_benefit_report(compute_entitlements(inputs, policy))
