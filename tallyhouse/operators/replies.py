"""Generate Portuguese replies to questions about totals, with reasoning and missing information.

All values in a reply come from ``sum_terms``, so replies are exact and deterministic. A question
that cannot be fully parsed gets no numeric result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import as_total, format_brl, sum_money
from tallyhouse.functions.sql import literal, alias_columns
from tallyhouse.functions.text import (
    brazilian_date,
    brazilian_period,
    sentence,
    without_accents,
)
from tallyhouse.operators.columns import derive_columns
from tallyhouse.operators.invoices import InvoiceTables
from tallyhouse.operators.joins import skew_safe_join
from tallyhouse.operators.questions import (
    FILTERS,
    asked_category,
    asked_codes,
    sum_terms,
)
from tallyhouse.operators.wordings import as_asked, parse_questions
from tallyhouse.schemas import ALL_TAXES
from tallyhouse.storage import materialize

_USAGE_HINT = "Peça um total e, se quiser, o imposto, período, CFOP, NCM, empresa, categoria ou agrupamento."
# Display name of the summed taxes; null when the measure is the line amount.
_TAX_NAME = (
    f"decode(measure, 'line_amount', NULL, '{ALL_TAXES}', 'impostos', upper(measure))"
)


def parse_requests(questions: DataFrame, ignore_accents: bool = False) -> DataFrame:
    """Parse each question into a request. Explicit filters override those parsed from the text."""
    explicit_filters = {
        name: name if name in questions.columns else "NULL" for name in FILTERS
    }
    explicit_filters["cfops"] = (
        f"if(array_size({explicit_filters['cfops']}) > 0, {explicit_filters['cfops']}, NULL)"
    )
    explicit_filters["ncms"] = "nvl2({0}, array({0}), NULL)".format(
        explicit_filters.pop("ncm")
    )
    has_explicit_filter = " OR ".join(
        f"{value} IS NOT NULL" for value in explicit_filters.values()
    )
    is_blank = f"coalesce({as_asked.sql('question')}, '') = ''"
    request_columns = alias_columns(
        **{
            name: f"coalesce({value}, worded.{name})"
            for name, value in explicit_filters.items()
        },
        measure="worded.measure",
        compared_from="worded.compared_from",
        compared_to="worded.compared_to",
        group_by="worded.group_by",
        except_cfops=f"worded.except_cfops AND {explicit_filters['cfops']} IS NULL",
        company=f"if({explicit_filters['issuer_tax_id']} IS NULL, worded.company, NULL)",
        gap=f"if({is_blank} AND ({has_explicit_filter}), NULL, gap)",
    )
    return parse_questions(questions, ignore_accents).select(
        "question_id", "question", *request_columns
    )


def _match_issuers_by_name(
    requests: DataFrame, tables: InvoiceTables, ignore_accents: bool
) -> DataFrame:
    """Return ``(company, named_tax_id)`` for each issuer matching a requested company name."""
    company_names = requests.select("company").dropna().distinct()
    if company_names.isEmpty():
        return derive_columns(company_names, named_tax_id="company").limit(0)
    issuers = tables.require("issuer_name").invoices.selectExpr(
        f"{as_asked.sql('issuer_name', ignore_accents)} AS company",
        "issuer_tax_id AS named_tax_id",
    )
    return materialize(
        skew_safe_join(issuers.dropna().distinct(), company_names, ["company"], "semi")
    )


def _aggregate_request_totals(
    requests: DataFrame, issuers: DataFrame, tables: InvoiceTables, ignore_accents: bool
) -> DataFrame:
    """Aggregate totals per question and non-empty group for the main and any comparison period."""
    periods = """array_compact(array(
        struct(false AS compared, date_from, date_to),
        nvl2(compared_from, struct(
            true AS compared, compared_from AS date_from, compared_to AS date_to), NULL)))"""
    # To exclude codes, sum all lines and subtract the lines of each excluded code.
    weighted_cfops = f"""concat(
        if(cfops IS NULL OR except_cfops, array(struct(string(NULL) cfop, 1 weight)), array()),
        transform(
            coalesce({asked_codes.sql("cfops")}, array()),
            code -> struct(code AS cfop, if(except_cfops, -1, 1) AS weight)))"""
    category = asked_category.sql("category")
    terms = (
        skew_safe_join(requests.where("gap IS NULL"), issuers, ["company"])
        .selectExpr("*", f"inline({weighted_cfops})")
        .selectExpr("*", f"explode_outer({asked_codes.sql('ncms')}) AS ncm")
        .selectExpr(
            *"question_id measure group_by cfop weight ncm".split(),
            "coalesce(issuer_tax_id, named_tax_id) AS issuer_tax_id",
            f"{without_accents.sql(category) if ignore_accents else category} AS category",
            f"inline({periods})",
        )
    )
    metrics = alias_columns(
        n_lines="sum(if(compared, 0, n_lines))",
        total=sum_money("total", "NOT compared"),
        compared_lines="sum(if(compared, n_lines, 0))",
        compared_total=sum_money("total", "compared"),
        n_unpriced="sum(n_unpriced)",
    )
    period_totals = sum_terms(
        terms, tables, ["question_id", "compared"], ignore_accents
    )
    return (
        period_totals.where("n_lines > 0")
        .groupBy("question_id", "group_value")
        .agg(*metrics)
    )


def _reasoning_sql() -> str:
    filters = [
        sentence.sql("emissão a partir de {}", brazilian_date.sql("date_from")),
        sentence.sql("emissão até {}", brazilian_date.sql("date_to")),
        sentence.sql(
            "comparada com {}", brazilian_period.sql("compared_from", "compared_to")
        ),
        sentence.sql(
            "{}CFOP {}",
            "if(except_cfops, 'exceto ', '')",
            "array_join(cfops, ' ou ', '(vazio)')",
        ),
        sentence.sql("NCM {}", "array_join(ncms, ' ou ')"),
        sentence.sql("emitente {}", "coalesce(issuer_tax_id, company)"),
        sentence.sql("categoria {}", "category"),
    ]
    return sentence.sql(
        "Dados: todos os itens, cada um com o cabeçalho mais recente da sua nota. Filtros: {}. "
        "Base de cálculo: a soma do {} de {} item(ns).",
        f"coalesce(nullif(concat_ws('; ', {', '.join(filters)}), ''), 'nenhum')",
        f"concat_ws(' de ', 'valor', {_TAX_NAME})",
        "n_lines + coalesce(compared_lines, 0)",
    )


def _missing_information_sql() -> str:
    unpriced_warning = sentence.sql(
        "{} item(ns) sem valor legível não entram na soma.", "n_unpriced"
    )
    return f"""nullif(concat_ws(' ',
        CASE
            WHEN gap IS NOT NULL THEN concat_ws(' ', gap, {literal(_USAGE_HINT)})
            WHEN date_from > date_to THEN 'A data inicial é posterior à final; corrija o período.'
            WHEN status = 'no_data' THEN 'Confira os códigos, o emitente, a categoria e o período.'
            WHEN n_unpriced > 0 THEN {unpriced_warning}
        END,
        if(gap IS NULL AND coalesce(date_from, date_to) IS NULL,
            'Sem um período, vale todo o histórico.', NULL)
    ), '')"""


def _answer_sql() -> str:
    group_label = sentence.sql(
        " {} {}",
        "decode(group_by, 'category', 'da categoria', 'issuer_tax_id', 'do emitente')",
        "coalesce(group_value, '(sem informação)')",
    )
    subject = f"concat_ws('', 'o total', ' de ' || {_TAX_NAME}, {group_label})"
    comparison_answer = sentence.sql(
        "Resposta: {} é {} em {} e {} em {}, uma diferença de {}.",
        subject,
        format_brl.sql("total"),
        brazilian_period.sql("date_from", "date_to"),
        format_brl.sql("compared_total"),
        brazilian_period.sql("compared_from", "compared_to"),
        format_brl.sql("compared_total - total"),
    )
    single_period_answer = sentence.sql(
        "Resposta: {} é {}.", subject, format_brl.sql("total")
    )
    return f"""CASE status
        WHEN 'unclear' THEN 'Não posso responder a esta pergunta.'
        WHEN 'no_data' THEN 'Resposta: nenhum item atende à pergunta.'
        ELSE coalesce({comparison_answer}, {single_period_answer})
    END"""


def reply_to_questions(
    questions: DataFrame, tables: InvoiceTables, ignore_accents: bool = False
) -> DataFrame:
    """Answer each question with totals, ``reasoning``, ``missing_information`` and a ``reply``.

    Returns one row per question or, for a breakdown, one per ``group_value`` with matching lines.
    A comparison's second period is in ``compared_lines`` and ``compared_total``. A question with an
    unrecognized phrase, date or company gets status ``unclear`` and null totals. With
    ``ignore_accents``, matching on categories and company names is accent-insensitive, but
    breakdowns still group accent variants separately.
    """
    requests = materialize(parse_requests(questions, ignore_accents))
    issuers = _match_issuers_by_name(requests, tables, ignore_accents)
    unknown_company_message = sentence.sql(
        'Nenhuma nota é da empresa "{}".', "if(is_known, NULL, company)"
    )
    known_companies = issuers.selectExpr("company", "true AS is_known").distinct()
    requests = derive_columns(
        skew_safe_join(requests, known_companies, ["company"]),
        gap=f"coalesce(gap, {unknown_company_message})",
    )

    is_comparison = "gap IS NULL AND compared_from IS NOT NULL"
    answers = derive_columns(
        requests.join(
            _aggregate_request_totals(requests, issuers, tables, ignore_accents),
            "question_id",
            "left",
        ),
        status="nvl2(gap, 'unclear', nvl2(total, 'answered', 'no_data'))",
        measure="if(gap IS NULL, measure, NULL)",
        n_lines="if(gap IS NULL, coalesce(n_lines, 0), NULL)",
        total=f"if(gap IS NULL, {as_total.sql('total')}, NULL)",
        compared_lines=f"if({is_comparison}, coalesce(compared_lines, 0), NULL)",
        compared_total=f"if({is_comparison}, {as_total.sql('compared_total')}, NULL)",
    )
    explained_answers = derive_columns(
        answers,
        reasoning=f"if(gap IS NULL, {_reasoning_sql()}, NULL)",
        missing_information=_missing_information_sql(),
    )
    return explained_answers.selectExpr(
        *"question_id question status measure group_value n_lines total".split(),
        *"compared_lines compared_total reasoning missing_information".split(),
        rf"concat_ws('\n', reasoning, {_answer_sql()}, missing_information) AS reply",
    )
