"""Explanations of each voucher amount: reason codes for payroll and messages for employees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import format_brl
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.functions.text import (
    brazilian_date,
    brazilian_number,
    labels_that_apply,
    sentence,
)
from tallyhouse.operators.joins import expand_copies, skew_safe_join
from tallyhouse.operators.vouchers import (
    DEFAULT_POLICY,
    BenefitInputs,
    BenefitPolicy,
    build_benefit_worksheet,
)
from tallyhouse.schemas import EXCLUSION_LISTS
from tallyhouse.storage import materialize

_EXCLUSION_SENTENCES = {
    "apprentice": "Você consta na lista de aprendizes.",
    "intern": "Você consta na lista de estagiários.",
    "on_leave": "Você consta na lista de afastamentos.",
    "abroad": "Você consta na lista de pessoal no exterior.",
    "excluded_title": "O seu cargo não tem direito ao benefício.",
}

_CALCULATION_SENTENCES = {
    "unknown_union": literal(
        "Não há dias úteis cadastrados para o seu sindicato; procure o RH."
    ),
    "vacation": sentence.sql(
        "Descontamos {} dia(s) de férias e restaram {}.",
        brazilian_number.sql("vacation_days"),
        brazilian_number.sql("initial_days"),
    ),
    "hire_prorated": sentence.sql(
        "Pela admissão em {}, vale a proporção de {} dia(s) útil(eis), que dá {} dia(s).",
        brazilian_date.sql("admission_date"),
        "hire_weekdays",
        brazilian_number.sql("admitted_days"),
    ),
    "termination_notice": sentence.sql(
        "O desligamento em {} já foi comunicado, por isso nenhum dia é pago.",
        brazilian_date.sql("termination_date"),
    ),
    "termination_prorated": sentence.sql(
        "Pelo desligamento em {}, vale a proporção de {} dia(s) útil(eis).",
        brazilian_date.sql("termination_date"),
        "termination_weekdays",
    ),
    "unknown_rate": literal(
        "Não há valor diário para o estado do seu sindicato; procure o RH."
    ),
    "repeated_id": sentence.sql(
        "A sua matrícula aparece em {} linhas do cálculo; confira com o RH.",
        "n_repeats",
    ),
}


def _reason_conditions(policy: BenefitPolicy) -> dict[str, str]:
    """Map reason codes to the SQL conditions that can exclude an employee or reduce a voucher."""
    terminated_early = f"termination_date < {literal(policy.period.end)}"
    return {
        **{name: f"array_contains(lists, {literal(name)})" for name in EXCLUSION_LISTS},
        "excluded_title": "excluded_title",
        "unknown_union": "working_days IS NULL",
        "vacation": "vacation_days > 0",
        "hire_prorated": "admission_date IS NOT NULL",
        "termination_notice": "left_with_notice",
        "termination_prorated": f"{terminated_early} AND NOT left_with_notice",
        "unknown_rate": "NOT rate_known",
        "repeated_id": "n_repeats IS NOT NULL",
        "bad_termination_date": "withheld",
    }


def _if_payable_sql(column: str) -> str:
    return f"if(eligible AND NOT withheld, {column}, NULL)"


def _build_explanations(
    inputs: BenefitInputs, policy: BenefitPolicy, **extra_cols: str
) -> DataFrame:
    worksheet = materialize(build_benefit_worksheet(inputs, policy))
    row_counts = worksheet.groupBy(*inputs.person).agg(
        *alias_columns(n_repeats="sum(copies)")
    )
    with_counts = skew_safe_join(
        worksheet, row_counts.where("n_repeats > 1"), inputs.person
    )
    explanation_cols = alias_columns(
        final_days=_if_payable_sql("final_days"),
        reasons=labels_that_apply(_reason_conditions(policy)),
        **extra_cols,
    )
    return expand_copies(
        with_counts.select(*inputs.person, "company", *explanation_cols, "copies"),
        "copies",
    )


def explain_benefit(
    inputs: BenefitInputs, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the reason codes that apply to each row. Excluded and withheld rows have null days."""
    return _build_explanations(inputs, policy)


def _message_sql(policy: BenefitPolicy) -> str:
    conditions = _reason_conditions(policy)
    period_text = (
        f"período de {policy.period.start:%d/%m/%Y} a {policy.period.end:%d/%m/%Y}"
    )
    exclusions = {text: conditions[code] for code, text in _EXCLUSION_SENTENCES.items()}
    ineligible_message = sentence.sql(
        f"Você não recebe vale-refeição no {period_text}. {{}}",
        labels_that_apply.sql(exclusions, " "),
    )
    withheld_message = sentence.sql(
        f"O seu vale-refeição do {period_text} está retido até que o RH corrija a data de "
        'desligamento, informada como "{}".',
        "unreadable_termination_date",
    )
    cost_split_message = sentence.sql(
        "O valor diário ({}) é de R$ {}. A empresa paga {} e a sua parte é de {}.",
        "state",
        brazilian_number.sql("daily_rate", "0.00##"),
        format_brl.sql("employer_amount"),
        format_brl.sql("employee_amount"),
    )
    calculation_parts = [
        sentence.sql(
            f"No {period_text} você recebe {{}} por {{}} dia(s).",
            format_brl.sql("total_amount"),
            "final_days",
        ),
        sentence.sql(
            "O calendário do seu sindicato tem {} dias úteis.",
            brazilian_number.sql("working_days"),
        ),
        *[
            f"if({conditions[code]}, {text}, NULL)"
            for code, text in _CALCULATION_SENTENCES.items()
        ],
        f"if(total_amount > 0, {cost_split_message}, NULL)",
    ]
    return f"""CASE
        WHEN NOT eligible THEN {ineligible_message}
        WHEN withheld THEN {withheld_message}
        ELSE concat_ws(' ', {", ".join(calculation_parts)})
    END"""


def explain_benefit_as_text(
    inputs: BenefitInputs, policy: BenefitPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Extend ``explain_benefit`` with the amount and a Portuguese ``explanation`` for the employee.

    The message templates are populated from the worksheet, so they always match the payout.
    """
    amount = _if_payable_sql("total_amount")
    return _build_explanations(
        inputs, policy, total_amount=amount, explanation=_message_sql(policy)
    )
