"""Incremental voucher updates from a stream of hires, vacations, terminations and exclusions."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import literal
from tallyhouse.operators.columns import derive_columns, strip_column_names, union_all
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.voucher_costs import amounts_per_employee
from tallyhouse.operators.vouchers import (
    DEFAULT_POLICY,
    MOVEMENT_SHEETS,
    BenefitInputs,
    BenefitPolicy,
    build_benefit_worksheet,
)
from tallyhouse.sinks.keyed_copy import BucketedLookupTable
from tallyhouse.sinks.tables import UpsertTable
from tallyhouse.sources.payroll import parse_movements
from tallyhouse.storage import SharedPath, materialized
from tallyhouse.streaming.job import StreamingJob
from tallyhouse.streaming.state import reduce_by_key

_PAYEE_COLUMNS = ("employee_id", "company")
_MOVEMENT_COLUMNS = (
    "sheet",
    "list_name",
    "vacation_days",
    "admission_date",
    "termination_date",
    "termination_notice",
    "unreadable_termination_date",
)


def build_movement_feed(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union raw movement sheets or streams, tagging each row with its source ``sheet``."""
    return union_all(
        strip_column_names(df).withColumn("sheet", F.lit(name))
        for name, df in sheets.items()
    )


def _merge_movement_counts(tallies: list[str]) -> str:
    """Sum JSON objects that map each distinct movement to its occurrence count."""
    counts = Counter()
    for counts_json in tallies:
        counts.update(json.loads(counts_json))
    return json.dumps(counts)


class VoucherRefresh(StreamingJob):
    """Recalculate an employee's ``amounts`` whenever a ``build_movement_feed`` row references them.

    A new movement changes the effect of the same employee's earlier ones, so the state keeps a
    count of each distinct movement per employee. The active employee table is copied into the job's
    folder once per ``revision``.
    """

    def __init__(
        self,
        folder: SharedPath,
        employees: DataFrame,
        union_calendar: DataFrame,
        state_rates: DataFrame,
        policy: BenefitPolicy = DEFAULT_POLICY,
        revision: str | None = None,
    ):
        super().__init__(folder)
        self.employees = employees
        self.by_id = BucketedLookupTable(
            folder / "employees", employees, "employee_id", revision
        )
        self.lookups = {"union_calendar": union_calendar, "state_rates": state_rates}
        self.policy = policy
        self.amounts = UpsertTable(folder / "amounts", _PAYEE_COLUMNS, ["batch_no"])

    def _calculate(self, employees: DataFrame, movements: DataFrame) -> DataFrame:
        sheets = {
            name: movements.where(f"sheet = '{name}'") for name in MOVEMENT_SHEETS
        }
        inputs = BenefitInputs(employees, **sheets, **self.lookups)
        return amounts_per_employee(build_benefit_worksheet(inputs, self.policy))

    def prepare(self, stream: DataFrame) -> DataFrame:
        movements_df = parse_movements(stream).where("employee_id IS NOT NULL")
        if not self.amounts.exists():
            empty_df = self.folder.spark.createDataFrame([], movements_df.schema).where(
                "false"
            )
            self.amounts.replace(
                derive_columns(
                    self._calculate(self.employees, empty_df), batch_no="-1L"
                )
            )
        schema_ddl = literal(
            movements_df.select(*_MOVEMENT_COLUMNS).schema.toNullable().toDDL()
        )
        count_expr = f"to_json(map(to_json(struct({', '.join(_MOVEMENT_COLUMNS)})), 1))"
        return (
            reduce_by_key(
                movements_df, "employee_id", count_expr, _merge_movement_counts
            )
            .selectExpr("employee_id", "explode(from_json(after, 'map<string, long>'))")
            .selectExpr(
                "employee_id",
                "value n_copies",
                f"inline(array(from_json(key, {schema_ddl})))",
            )
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with (
            materialized(batch, self.folder.spark) as movements_df,
            materialized(self.by_id.matching(movements_df)) as employees_df,
        ):
            amounts_df = self._calculate(employees_df, movements_df)
            # Employees who are no longer paid get a tombstone row of nulls, superseding old amounts.
            payees_df = skew_safe_join(
                employees_df.select(*_PAYEE_COLUMNS).distinct(),
                amounts_df,
                _PAYEE_COLUMNS,
                nulls_match=True,
            )
            updates_df = derive_columns(
                payees_df.select(*amounts_df.columns), batch_no=f"{batch_id}L"
            )
            self.amounts.append(updates_df, batch_id)

    def result(self) -> DataFrame:
        return self.amounts.read().where("n_rows IS NOT NULL").drop("batch_no")
