import itertools
import random
import re

import pytest
import regex
from pyspark.errors import SparkRuntimeException

from tallyhouse.llm import license_rules
from tallyhouse.llm.license_rules import STATEMENT_PATTERNS, LicenseRule
from tallyhouse.llm.licenses import _normalise_sentence, scan_licenses
from tallyhouse.llm.queries import document_licenses
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import documents, generate_text, fetch_sql_rows

BSD_2 = """Copyright (c) 2020 Example Inc. All rights reserved.

 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
ENDORSEMENT_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission."""
GPL_HEADER = """# You can redistribute it under the terms of the GNU General Public License as
# published by the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version. See the GNU General Public License for more details."""
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it."
MIT_NOTICE = (
    "The copyright notice and this permission notice shall be included in all copies."
)

CASES = [
    (None, [], "none"),
    ("", [], "none"),
    ("The domain was reserved for the commons. Code 12cc0ab.", [], "none"),
    ("This text has a license of its own.", [], "unknown"),
    ("Released under the MIT Licence", ["MIT"], "permissive"),
    (
        "LICENSED!! UNDER!! THE!! APACHE!! LICENSE,!! VERSION!! 2.0.!!",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Licensed under the Apache License, Version 2.5.", [], "unknown"),
    ("Subject to the Mozilla Public License, v. 2.0.", ["MPL-2.0"], "copyleft"),
    ("SPDX-License-Identifier: LGPL-2.1-or-later", ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Under the GNU Lesser General Public License, version 3.",
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    ("GPLv3", ["GPL-3.0-only"], "copyleft"),
    ("Distributed under the GNU GPL.", ["GPL"], "copyleft"),
    (GPL_HEADER, ["GPL-2.0-or-later"], "copyleft"),
    (BSD_2, ["BSD-2-Clause"], "permissive"),
    (BSD_2 + ENDORSEMENT_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (f"{MIT_GRANT} {MIT_NOTICE}", ["MIT"], "permissive"),
    (f"{MIT_NOTICE} {MIT_GRANT}", [], "unknown"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"], "restricted"),
    ("Text: CC BY 4.0. Code: GPL-2.0.", ["GPL-2.0-only", "CC-BY"], "copyleft"),
    ("All rights reserved. " * 3000, ["All-Rights-Reserved"], "proprietary"),
    (
        generate_text(1, 200_000) + "\nReleased under the MIT License.",
        ["MIT"],
        "permissive",
    ),
]

SHORTEST_FORMS = {
    "ALL_RIGHTS": "all rights reserved",
    "DENIAL": "not released under",
    "PUBLIC_DOMAIN": "is in the public domain",
    "UNLICENSE": "free and unencumbered software",
    "MIT_NAME": "mit license",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice shall be included in all copies",
    "ISC_NAME": "isc license",
    "ISC_GRANT": "permission to use copy modify and distribute this software for any purpose "
    "with or without fee",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ENDORSE": "be used to endorse or promote products derived from this software",
    "BSD_2_NAME": "bsd 2 clause",
    "BSD_3_NAME": "new bsd",
    "APACHE_2": "apache 2",
    "MPL_2": "mpl 2",
    "EPL_2": "epl 2",
    "GPL": "under gpl",
    "GPL_2": "gpl 2",
    "GPL_3": "gpl 3",
    "LGPL_2": "lgpl 2.1",
    "LGPL_3": "lgpl 3",
    "AGPL_3": "agpl 3",
    "OR_LATER": "or later",
    "CC_ZERO": "cc0",
    "CC_BY": "cc by",
    "CC_NC": "cc by nc",
    "CC_ND": "cc by nd",
    "CC_SA": "cc by sa",
}


def collect_license_results(spark, texts, **options):
    docs_df = documents(spark, list(enumerate(texts)))
    return sorted(scan_licenses(docs_df, **options).collect())


def assert_verdicts(spark, cases, **options):
    texts = [text for text, _, _ in cases]
    results = collect_license_results(spark, texts, **options)
    assert [
        (text, row.licenses, row.terms) for text, row in zip(texts, results)
    ] == cases


def test_detects_licenses_and_terms(spark):
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(CASES)]
    results = {
        row.doc_id: row for row in scan_licenses(documents(spark, rows)).collect()
    }
    for doc_id, (text, licenses, terms) in enumerate(CASES):
        assert (results[doc_id].licenses, results[doc_id].terms) == (
            licenses,
            terms,
        ), text[:200]
    assert results[3].n_unknown_sentences == 1
    assert results[15].sentence_ids == ["MIT_GRANT", "MIT_NOTICE"]


def test_every_statement_matches_in_isolation_with_any_separator(spark):
    assert SHORTEST_FORMS.keys() == STATEMENT_PATTERNS.keys()
    cases = [
        (name, form.replace(" ", separator))
        for name, form in SHORTEST_FORMS.items()
        for separator in (" ", "-", "_", "\n", "\u00a0", "  ")
    ]
    results = collect_license_results(spark, [text for _, text in cases])
    for (name, text), row in zip(cases, results, strict=True):
        assert name in row.sentence_ids, text


def test_detects_short_license_names_without_legal_text(spark):
    cases = [
        ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
        ("Distributed under BSD 3-Clause terms.", ["BSD-3-Clause"], "permissive"),
        ("Available under MPL-2.0.", ["MPL-2.0"], "copyleft"),
        ("License\n\nBSD-3-Clause", ["BSD-3-Clause"], "permissive"),
        ("Shared under CC\nBY-NC 4.0", ["CC-BY-NC"], "restricted"),
        ("Shared under CC\u00a0BY-NC 4.0", ["CC-BY-NC"], "restricted"),
        ("Not released under Apache 2.0.", [], "unknown"),
    ]
    assert_verdicts(spark, cases)


def test_qualifiers_apply_across_sentences_but_not_in_unrelated_text(spark):
    cases = [
        (
            "Under GPL 2. You may choose any later version.",
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
        ("GNU GPL v2. or later", ["GPL-2.0-or-later"], "copyleft"),
        ("Under GPL 2. Needs Python 3.8 or later.", ["GPL-2.0-only"], "copyleft"),
        ("Not available under Windows. MIT License.", ["MIT"], "permissive"),
        ("Sooner or later it rains.", [], "none"),
    ]
    assert_verdicts(spark, cases)


ALL_RIGHTS_RESERVED = ["All-Rights-Reserved"]
MENTION_CASES = [
    (
        "Copyright 2024 Acme. All rights reserved. Our site runs Apache 2.",
        ALL_RIGHTS_RESERVED,
        "proprietary",
    ),
    (
        "All rights reserved. Please send it in cc by Friday.",
        ALL_RIGHTS_RESERVED,
        "proprietary",
    ),
    (
        f"All rights reserved. {'So. ' * 500}The font uses the MIT License.",
        ALL_RIGHTS_RESERVED,
        "proprietary",
    ),
    ("This file may not be distributed under the MIT License.", [], "unknown"),
    ("Not licensed under the MIT License or Apache 2.0.", [], "unknown"),
    (
        "All rights reserved, it isn't released into the public domain.",
        ALL_RIGHTS_RESERVED,
        "proprietary",
    ),
    (
        "Creative Commons Attribution 4.0 NonCommercial license.",
        ["CC-BY-NC"],
        "restricted",
    ),
    ("Licensed under the GPL, see section 3 of the manual.", ["GPL"], "copyleft"),
    (
        "Under version 2 of the GNU General Public License.",
        ["GPL-2.0-only"],
        "copyleft",
    ),
    ("The EPL 2-0 win surprised all.", [], "none"),
    ("All rights reserved. The MIT License (MIT)", ["MIT"], "permissive"),
    (
        "All rights reserved. It rains. The MIT License (MIT)",
        ["MIT", *ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
]


def test_ignores_mentions_and_negations_and_only_adjacent_grants_override_all_rights(
    spark,
):
    assert_verdicts(spark, MENTION_CASES)


def reference_pattern_matches(sentence):
    """Return the IDs passed to the rules for a normalised sentence, trying each pattern in turn."""
    patterns = {
        name: regex.compile(rf"\b(?:{pattern})(?![a-z0-9.])")
        for name, pattern in sorted(
            STATEMENT_PATTERNS.items(), key=lambda entry: -len(entry[1])
        )
    }
    matches = sorted(
        (match.start(), name)
        for name in patterns
        if (match := patterns[name].search(sentence))
    )
    ids, remainder = [name for _, name in matches], sentence
    for pattern in patterns.values():
        remainder = pattern.sub("", remainder)
    is_label = set(regex.findall("[a-z]+", remainder)) <= set(license_rules.LABEL_WORDS)
    if not (is_label or regex.search(license_rules.GRANT_PATTERN, sentence)):
        ids = [name for name in ids if name not in license_rules.LICENSE_NAME_IDS]
    is_legal_text = regex.search(license_rules.LEGAL_TEXT_PATTERN, sentence)
    if not is_legal_text and set(ids) <= set(license_rules.QUALIFIER_IDS):
        return ["GAP"]
    return [
        name for name in ids if "DENIAL" not in ids or name in ("DENIAL", "ALL_RIGHTS")
    ]


def test_scan_matches_reference_on_random_texts(spark):
    rng = random.Random(0)
    phrases = [
        *SHORTEST_FORMS.values(),
        *["released under", "it rains", "all rights reserved"] * 4,
    ]
    texts, expected = [], []
    for _ in range(400):
        sentences = [
            " ".join(rng.choices(phrases, k=rng.randint(1, 3))) for _ in range(4)
        ]
        remainder = "".join(
            f"<{name}>"
            for sentence in sentences
            for name in reference_pattern_matches(sentence)
        )
        matched = {}
        for rule in license_rules.LICENSE_RULES:
            remainder, n_matches = regex.subn(rule.pattern(), "-", remainder)
            matched |= {rule.license: None} if n_matches else {}
        texts.append(". ".join(sentences).upper())
        expected.append(list(matched))
    assert [row.licenses for row in collect_license_results(spark, texts)] == expected


def test_custom_statements_support_capture_groups_and_backreferences(spark):
    statements = {"HOUSE": "(house|club) rules", "SWAP": r"(\w+) for \1"}
    rules = [
        LicenseRule("House", "restricted", "HOUSE"),
        LicenseRule("Swap", "copyleft", "SWAP"),
    ]
    cases = [
        ("House rules apply.", ["House"], "restricted"),
        ("Patch for patch.", ["Swap"], "copyleft"),
        ("Patch for free.", [], "none"),
    ]
    assert_verdicts(spark, cases, statements=statements, rules=rules)


def test_statements_extending_defaults_match_without_prefilter_keyword(spark):
    rules = [*license_rules.LICENSE_RULES, LicenseRule("Swap", "copyleft", "SWAP")]
    bsd_case = (BSD_2, ["BSD-2-Clause"], "permissive")
    for extra_statements, case in [
        ({"SWAP": r"(\w+) for \1"}, ("Patch for patch.", ["Swap"], "copyleft")),
        (
            {"ALL_RIGHTS": "all rights reserved|hands off"},
            ("Hands off!", ALL_RIGHTS_RESERVED, "proprietary"),
        ),
    ]:
        assert_verdicts(
            spark,
            [case, bsd_case],
            statements=STATEMENT_PATTERNS | extra_statements,
            rules=rules,
        )


def test_prefilter_skips_sentences_that_cannot_match(spark, monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.llm.licenses._holds_any",
        lambda sentence, _: f"isnull(raise_error(concat('tried on ', {sentence})))",
    )
    results = collect_license_results(
        spark, [generate_text(1, 2000), "A simple reply. Thunder isn't far."]
    )
    assert [row.terms for row in results] == ["none", "none"]
    with pytest.raises(SparkRuntimeException, match="tried on mpl 2"):
        collect_license_results(spark, ["It rains. MPL-2"])


def spellings(parsed):
    """Return all strings a parsed regex can match, using ``*`` as a wildcard and ignoring lookarounds."""
    choices = []
    for opcode, value in parsed:
        if opcode.name == "LITERAL":
            choices.append({chr(value)})
        elif opcode.name == "BRANCH":
            choices.append(set().union(*map(spellings, value[1])))
        elif opcode.name == "MAX_REPEAT" and value[:2] == (0, 1):
            choices.append({"", *spellings(value[2])})
        else:
            choices.append(
                {"" if opcode.name in ("AT", "ASSERT", "ASSERT_NOT") else "*"}
            )
    return set(map("".join, itertools.product(*choices)))


def test_every_statement_and_legal_text_variant_contains_a_keyword():
    for pattern in [license_rules.LEGAL_TEXT_PATTERN, *STATEMENT_PATTERNS.values()]:
        for variant in spellings(re._parser.parse(pattern)):
            assert any(
                f" {keyword}" in f" {variant}" for keyword in license_rules.KEYWORDS
            ), variant


def plainly_normalised(sentence):
    sentence = re.sub(r"[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9])", " ", sentence)
    sentence = re.sub(r"(?:\b|(?<=gpl))(?:version|ver|v) *(?=[0-9])", " ", sentence)
    return " ".join(sentence.replace("licenc", "licens").split())


def test_normalisation_matches_reference_on_random_sentences(spark):
    rng = random.Random(0)
    fragments = [*"20..  -_\nvxé語\u0301\U0001f600", "ver", "version", "gpl", "licence"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    result_df = documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id", _normalise_sentence("text")
    )
    assert [normalised for _, normalised in sorted(result_df.collect())] == list(
        map(plainly_normalised, texts)
    )


def test_returns_one_result_per_input_row(spark):
    rows = [(1, "MIT License"), (1, "MIT License"), (None, "MIT License")]
    results = scan_licenses(documents(spark, rows)).collect()
    assert [row.licenses for row in results] == [["MIT"]] * 3
    assert scan_licenses(documents(spark, [])).count() == 0


def test_scan_plan_has_no_shuffle_or_python_udf(spark, corpus_dir):
    plan = get_physical_plan(
        scan_licenses(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_detects_all_license_notices_in_sample(spark, corpus_dir):
    sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, '(?i)license|reserved')"
    licensed_df = document_licenses(spark, corpus_dir).where("size(licenses) > 0")
    assert_rows(licensed_df.select("doc_id"), fetch_sql_rows(corpus_dir, sql))
