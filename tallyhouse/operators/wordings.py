"""Parse questions into query parameters, using a fixed grammar of Portuguese phrases.

A question is an opening phrase followed by clauses, at most one of each type. Parsing succeeds only
if every word is matched. Otherwise ``gap`` holds the parse error; there is no fuzzy matching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.cells import to_date_lenient
from tallyhouse.functions.sql import SqlFunction, literal
from tallyhouse.functions.text import (
    labels_that_apply,
    sentence,
    translate_value,
    without_accents,
)
from tallyhouse.operators.columns import derive_columns
from tallyhouse.schemas import ALL_TAXES, SALES_CFOPS, TAXES

_MONTH_NAMES_PATTERN = "JANEIRO|FEVEREIRO|MAR[ÇC]O|ABRIL|MAIO|JUNHO|JULHO|AGOSTO|SETEMBRO|OUTUBRO|NOVEMBRO|DEZEMBRO"
_MONTH_PATTERN = rf"(?:{_MONTH_NAMES_PATTERN}) DE \d{{4}}"
_DATE_PATTERN = r"(?:\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d)"
_PERIOD_PATTERN = rf"(?:{_MONTH_PATTERN}|{_DATE_PATTERN} A {_DATE_PATTERN}|\d{{4}})"
_CODE_PATTERN = r"\d++(?:\.\d++)*+"
_CODE_LIST_PATTERN = f"{_CODE_PATTERN}(?:(?:, | E | OU ){_CODE_PATTERN})*+"
_TAX_ID_PATTERN = r"\d\d\.\d{3}\.\d{3}/\d{4}-\d\d"
_TAX_ID_FILTER_PATTERN = (
    rf"(?:DA EMPRESA|DO EMITENTE) {_TAX_ID_PATTERN}|DO EMITENTE \d++"
)
_MEASURES = {f"DE {tax.upper()}": tax for tax in TAXES} | {"DE IMPOSTOS": ALL_TAXES}
_MEASURE_PATTERN = "|".join(_MEASURES)
_CLAUSE_START_PATTERN = f"(?:DESDE|AT[ÉE]|ENTRE|COM|EM|EXCETO|PARA|POR|[DN][OA]S?|DE VENDAS|{_MEASURE_PATTERN}|DE {_PERIOD_PATTERN})"

_GROUPINGS = {"POR EMPRESA": "issuer_tax_id", "POR CATEGORIA": "category"}
_COMPARE_PREFIX = "COMPARE O TOTAL"
_WHAT_IS_PATTERN = "QUAL (?:[ÉE] |FOI )?O "
_OPENING_PATTERN = (
    f"^(?:{_WHAT_IS_PATTERN}VALOR TOTAL(?: DAS NOTAS FISCAIS)?|(?:{_WHAT_IS_PATTERN}|VALOR )?TOTAL|QUANTO SOMAM OS ITENS"
    rf"|ME PASSA A SOMA DOS ITENS|PRECISO DO MONTANTE FATURADO|SOMA|{_COMPARE_PREFIX})(?= |[.!]*\z)"
)
# Clause type -> (label used in error messages, regex pattern).
_CLAUSES = {
    "measure": ("imposto", _MEASURE_PATTERN),
    "cfop": (
        "CFOP",
        f"(?:COM|PARA O|[DN]OS?|EXCETO) CFOPS?:? {_CODE_LIST_PATTERN}|DE VENDAS",
    ),
    "ncm": ("NCM", f"(?:PARA O|[DN]OS?) NCMS?:? {_CODE_LIST_PATTERN}"),
    "period": (
        "período",
        f"DESDE {_DATE_PATTERN}(?: AT[ÉE] {_DATE_PATTERN})?|AT[ÉE] {_DATE_PATTERN}|ENTRE {_DATE_PATTERN} E {_DATE_PATTERN}"
        rf"|EM (?:{_MONTH_PATTERN}|{_DATE_PATTERN}|\d{{4}})|DE {_PERIOD_PATTERN}(?: COM {_PERIOD_PATTERN})?",
    ),
    "category": (
        "categoria",
        rf"EM (?!(?:{_MONTH_NAMES_PATTERN})(?!\pL))\pL++"
        rf"|[DN]A CATEGORIA \pL++(?: (?!{_CLAUSE_START_PATTERN}(?!\pL))\pL++)*+",
    ),
    "company": ("empresa", f"{_TAX_ID_FILTER_PATTERN}|DA EMPRESA (?s:.++)"),
    "group": ("agrupamento", "|".join(_GROUPINGS)),
}
_MAX_QUOTED_CHARS = 80


@SqlFunction
def as_asked(text: str, ignore_accents: bool = False) -> str:
    """Upper-case the text, collapse spaces, and trim outer spaces and trailing question marks."""
    upper_expr = (
        without_accents.sql(f"upper({text})") if ignore_accents else f"upper({text})"
    )
    return f"TRIM(TRAILING ' ?' FROM ltrim(regexp_replace({upper_expr}, ' +', ' ')))"


def _extract_all_sql(text: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def _split_into_clauses(questions: DataFrame, ignore_accents: bool) -> DataFrame:
    normalized_text = as_asked.sql("question", ignore_accents)
    text = f"regexp_replace({normalized_text}, '^QUANTO VENDEMOS', 'TOTAL DE VENDAS')"
    clause_pattern = "|".join(pattern for _, pattern in _CLAUSES.values())
    after_opening = "substr(_text, length(_opening) + 1)"
    unparsed_text = f"substr({after_opening}, length(concat_ws(' ', '', _clauses)) + 1)"
    clauses_by_type = {
        f"_{clause_type}": f"filter(_clauses, clause -> clause RLIKE {literal(f'^(?:{pattern})$')})"
        for clause_type, (_, pattern) in _CLAUSES.items()
    }
    df = derive_columns(questions, _text=f"coalesce({text}, '')")
    df = derive_columns(
        df, _opening=f"regexp_extract(_text, {literal(_OPENING_PATTERN)}, 0)"
    )
    df = derive_columns(
        df,
        _clauses=_extract_all_sql(
            after_opening, rf"\G ({clause_pattern})(?= |[.!]*\z)", 1
        ),
    )
    return derive_columns(
        df,
        _unread=f"ltrim(TRIM(TRAILING '.!' FROM {unparsed_text}))",
        **clauses_by_type,
    )


def _date_ranges_sql(period_index: int) -> str:
    """Build SQL that parses the dates, months and years in the period clause into date ranges.

    ``period_index`` is 0 for the main period and 1 for the comparison period.
    """
    month_prefixes = literal([month[:3] for month in _MONTH_NAMES_PATTERN.split("|")])
    month_number = f"array_position({month_prefixes}, left(named, 3))"
    first_day = to_date_lenient.sql(f"""CASE
        WHEN length(named) = 4 THEN named || '-01-01'
        WHEN contains(named, ' ') THEN format_string('%s-%02d-01', right(named, 4), {month_number})
        ELSE array_join(reverse(split(named, '/')), '-')
    END""")
    last_day = f"""CASE
        WHEN length(named) = 4 THEN last_day(add_months({first_day}, 11))
        WHEN contains(named, ' ') THEN last_day({first_day})
        ELSE {first_day}
    END"""
    matches = _extract_all_sql(
        f"get(split(get(_period, 0), ' COM '), {period_index})",
        rf"{_MONTH_PATTERN}|{_DATE_PATTERN}|\d{{4}}",
    )
    return f"transform({matches}, named -> struct(named AS text, {first_day} start, {last_day} end))"


def _parse_error_sql() -> str:
    unparsed_message = sentence.sql(
        'Não entendi o trecho "{}".', f"left(_unread, {_MAX_QUOTED_CHARS})"
    )
    duplicate_checks = {
        label: f"size(_{clause_type}) > 1"
        for clause_type, (label, _) in _CLAUSES.items()
    }
    duplicate_labels = labels_that_apply.sql(duplicate_checks, ", ")
    date_ranges = "flatten(array_compact(array(_spans, _compared)))"
    invalid_dates = (
        f"array_join(filter({date_ranges}, span -> span.start IS NULL).text, ' e ')"
    )
    return f"""CASE
        WHEN _text = '' THEN 'A pergunta está vazia.'
        WHEN _opening = '' THEN 'A pergunta não pede um total das notas fiscais.'
        WHEN _unread != '' THEN {unparsed_message}
        WHEN {duplicate_labels} != '' THEN {sentence.sql("Há mais de um trecho sobre: {}.", duplicate_labels)}
        WHEN {invalid_dates} != '' THEN {sentence.sql("Data inexistente: {}.", invalid_dates)}
        WHEN isnotnull(_compared) != (_opening = '{_COMPARE_PREFIX}')
            THEN 'Para comparar, pergunte "Compare o total de PERÍODO com PERÍODO".'
    END"""


def parse_questions(questions: DataFrame, ignore_accents: bool = False) -> DataFrame:
    """Parse each ``question`` into a ``worded`` struct of query parameters, with errors in ``gap``.

    Accents are always optional in the fixed phrases. With ``ignore_accents``, they are also
    stripped from categories and names, and decomposed Unicode accents are supported.
    """
    cfop_clause = "get(_cfop, 0)"
    company_clause = "get(_company, 0)"
    is_tax_id_filter = (
        f"{company_clause} RLIKE {literal(f'^(?:{_TAX_ID_FILTER_PATTERN})$')}"
    )
    is_open_ended = "startswith(get(_period, 0), 'DESDE') AND size(_spans) = 1"
    measure = translate_value.sql("get(_measure, 0)", _MEASURES)
    field_exprs = {
        "measure": f"coalesce({measure}, 'line_amount')",
        "cfops": f"if({cfop_clause} = 'DE VENDAS', {literal(SALES_CFOPS)}, {_extract_all_sql(cfop_clause, _CODE_PATTERN)})",
        "except_cfops": f"startswith({cfop_clause}, 'EXCETO') IS TRUE",
        "ncms": _extract_all_sql("get(_ncm, 0)", _CODE_PATTERN),
        "category": "regexp_replace(get(_category, 0), '^(EM|.A CATEGORIA) ', '')",
        "issuer_tax_id": f"if({is_tax_id_filter}, regexp_replace({company_clause}, '[^0-9]', ''), NULL)",
        "company": f"if({is_tax_id_filter}, NULL, substr({company_clause}, length('DA EMPRESA ') + 1))",
        "date_from": "if(startswith(get(_period, 0), 'AT'), NULL, get(_spans, 0).start)",
        "date_to": f"if({is_open_ended}, NULL, try_element_at(_spans, -1).end)",
        "compared_from": "_compared[0].start",
        "compared_to": "element_at(_compared, -1).end",
        "group_by": translate_value.sql("get(_group, 0)", _GROUPINGS),
    }
    clauses_df = _split_into_clauses(questions, ignore_accents)
    clauses_df = derive_columns(
        clauses_df, _spans=_date_ranges_sql(0), _compared=_date_ranges_sql(1)
    )
    struct_expr = f"struct({', '.join(f'{expr} AS {name}' for name, expr in field_exprs.items())}) AS worded"
    return clauses_df.selectExpr(
        *questions.columns, struct_expr, f"{_parse_error_sql()} AS gap"
    )
