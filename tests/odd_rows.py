"""Edge-case rows to add to the sample tables. All names, IDs and request bodies are synthetic."""

import json
from datetime import date, datetime

from tests.builders import NOON

_LATE = datetime(2025, 5, 16)
# Falls in the daylight saving gap, so it does not exist in the test session's time zone.
_DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)
_UNION = "SINDORVA SP"


def _with_row_ids(rows):
    return [(10**9 + index * 50_000, *row) for index, row in enumerate(rows)]


def document(access_key, amount=10, issuer="F1", issue_date="2025-07-01", items=(5, 5)):
    header = {
        "data_emissao": issue_date,
        "cnpj_emitente": issuer,
        "valor_nota_fiscal": amount,
    }
    line_items = [
        {"descricao": f"item {n}", "valor_total": value}
        for n, value in enumerate(items)
    ]
    return json.dumps(
        {"chave_acesso": access_key, "cabecalho": header, "itens": line_items}
    )


EDGE_CASE_ROWS = {
    "employees": [
        (None, None, None, None),
        *[("7", "a/b", "Analista", _UNION)] * 3,
        ("007.0", "", "Analista", "sinpalvo\N{NO-BREAK SPACE}sp"),
        ("8", "A/B", "Assistente de diretoria", _UNION),
        ("9", "00123", 'Chefe, "geral"\nda loja', "Fedombra Regional do Paraná"),
        ("-1", "123", None, " "),
        ("1e1", "__HIVE_DEFAULT_PARTITION__", "Analista", _UNION),
        ("9223372036854775808", "x" * 400, "Analista", _UNION),
    ],
    "admissions": [
        *[("7", "2025-04-22", NOON)] * 2,
        ("7", "2025-05-15T08:00", _LATE),
        ("9", "2025-04-31", NOON),
        ("10", "2025-06-15", NOON),
        (None, "2025-04-22", _LATE),
    ],
    "vacations": [
        ("9", "-2.5", NOON),
        ("9", "1e0", _LATE),
        ("10", None, NOON),
        (None, "5", NOON),
    ],
    "terminations": [
        *[("7", "2025-05-02", "OK ", NOON)] * 2,
        ("7", "ontem", None, _LATE),
        ("9", None, "OK", NOON),
        ("10", "2025-05-15", None, _LATE),
    ],
    "exclusion_lists": [
        ("8", "intern", _LATE),
        ("8", "abroad", NOON),
        (None, "abroad", NOON),
    ],
    "union_calendar": [(900, "FEDOMBRA REGIONAL", "-3")],
    "invoice_headers": _with_row_ids(
        [
            (None, None, None, None, None, None, "202504"),
            ("k1", "2025-03-31", "Velho", "F1", "F2", "1", "202505"),
            ("k1", "2025-04-30 23:59", "Novo", "F1", "F2", "12.505", "202504"),
            ("k1 ", "2025-04-30", None, "F1", "F2", "12.51", "202504"),
            ("", "2025-05-03", "Novo", "F1", "F2", "1251e-2", "202505"),
            ("k2", "30/04/2025", "Dois", "F2", "F3", "7", "202504"),
            ("k3", "2025-04-01", "Três", "F3", "F1", "9", "202504"),
            ("k4", "2025-03-01", "Três", "F3", "F3", "-9", "202503"),
            ("k5", "2025-04-01", "Sem id", None, "F9", None, "202504"),
            ("k5", "2025-04-01", "Sem id", None, "F9", "NaN", "202506"),
            ("k6", "2024-04-02", "Um", "F2", "F1", "3", "202404"),
        ]
    ),
    "invoice_items": _with_row_ids(
        [
            (),
            *[("k1", 'a, "b"\n', "1", "10.00", "5.102", "0101", " çá ", "1.25", "0")]
            * 5,
            ("k1", "caro", "0.0001", "10.00", "5102", "01.01", "ÇÁ", "1.24", "x"),
            ("k1 ", "", "0", "-0.75", "5105", "-", " "),
            ("", None, "2", "1,5", "N/D", "49019900"),
            ("k2", "sem data", "1", "7", "5102", "0202"),
            ("k4", "devolução", "1", "-7", "5102", "0202"),
            ("no header", "órfão", "1", "1e2", "6906", "49019900"),
        ]
    ),
    "webhook_requests": _with_row_ids(
        [
            (_DST_GAP_TIMESTAMP, None, None, None, document("k1")),
            (_DST_GAP_TIMESTAMP, None, None, None, document("k1", amount="10.00")),
            (NOON, "", None, None, document("k1", issuer=None, items=())),
            (NOON, "", None, None, document("k1")),
            (
                NOON,
                "{}",
                None,
                None,
                '{"chave_acesso": "k2", "cabecalho": 3, "itens": "none"}',
            ),
            (NOON, "{}", None, None, '{"chave_acesso": 12}'),
            (NOON, "{ }", None, None, '{"chave_acesso": ""}'),
            (NOON, None, None, None, document("k3") + " and more"),
            (NOON, None, None, None, f"[{document('k3')}]"),
            (NOON, None, None, None, "null"),
        ]
    )
    * 2,
    "invoice_questions": _with_row_ids(
        [
            (NOON, None),
            (NOON, "", None, date(2025, 4, 30), ["5102", "5.102", None], None, "F2"),
            (NOON, "", None, None, ["5102"], None, "F2"),
            (NOON, "", None, None, [None]),
            (NOON, "", None, None, [], "-"),
            (NOON, "", None, None, None, None, None, " "),
            (
                NOON,
                "",
                date(2025, 4, 30),
                date(2025, 4, 30),
                ["5102"],
                "01.01",
                "F1",
                "çá",
            ),
            (NOON, "", date(2025, 5, 1), date(2025, 4, 1)),
        ]
    ),
}
