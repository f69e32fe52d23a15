"""License detection by sentence matching (German, Manabe and Inoue, 2010) in Spark SQL.

Each text is split into sentences, each normalised sentence is mapped to the IDs of the known
license statements it contains, and the resulting ID sequence is matched against ordered rules.
The scan runs in a single stage with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import literal
from tallyhouse.llm.license_rules import (
    GRANT_PATTERN,
    KEYWORDS,
    LABEL_WORDS,
    LEGAL_TEXT_PATTERN,
    LICENSE_NAME_IDS,
    QUALIFIER_IDS,
    LICENSE_RULES,
    STATEMENT_PATTERNS,
    LICENSE_CATEGORIES,
    LicenseRule,
)
from tallyhouse.llm.tasks import select_texts

# Matches a period (except after an abbreviation) or a line with no words. Wrapped lines aren't split.
_SENTENCE_END = r"(?i)\.(?<!\b(?:v|ver|inc|ltd)\.)\s|\n[^\p{L}\p{N}\n]*+\n"
# Applied in order to a lowercased sentence. Dots are only kept inside version numbers. Each pattern
# matches one character before any lookaround, so most positions need only one comparison.
_NORMALISATION = (
    (r"[^a-z0-9 ](?:(?<![0-9]\.)|(?![0-9]))[^a-z0-9]*+", " "),
    ("licenc", "licens"),
    (r"v(?:(?<![a-z0-9]v)|(?<=gplv))(?:ersion|er)? *+(?=[0-9])", " "),
    ("  +", " "),
)
# Patterns that use these can't be combined with others: group numbers and names would collide.
_BACKREF_OR_NAMED_GROUP = re.compile(r"\\[1-9]|\(\?<\w")
_PATTERNS_WITH_KEYWORDS = frozenset(STATEMENT_PATTERNS.values())


def _whole_word_pattern(pattern: str) -> str:
    return literal(rf"\b(?:{pattern})(?![a-z0-9.])")


def _holds_any(sentence: str, patterns: Collection[str]) -> str:
    """Build a predicate matching any pattern, combining them into one regex pass where possible."""
    standalone = [
        pattern for pattern in patterns if _BACKREF_OR_NAMED_GROUP.search(pattern)
    ]
    combined = "|".join(
        f"(?:{pattern})" for pattern in patterns if pattern not in standalone
    )
    return " OR ".join(
        f"{sentence} RLIKE {_whole_word_pattern(pattern)}"
        for pattern in [combined, *standalone]
    )


def _may_match(sentence: str, patterns: Collection[str]) -> str:
    """Build a cheap prefilter that accepts every sentence with legal text or a pattern match.

    The keywords only cover the default patterns, so custom patterns are evaluated in full.
    """
    has_keyword = f"concat(' ', {sentence}) RLIKE " + literal(
        f" (?:{'|'.join(KEYWORDS)})"
    )
    custom_patterns = [
        pattern for pattern in patterns if pattern not in _PATTERNS_WITH_KEYWORDS
    ]
    return (
        f"({has_keyword} OR {_holds_any(sentence, custom_patterns)})"
        if custom_patterns
        else has_keyword
    )


def _normalise_sentence(sentence: str) -> str:
    for pattern, replacement in _NORMALISATION:
        sentence = (
            f"regexp_replace({sentence}, {literal(pattern)}, {literal(replacement)})"
        )
    return f"trim({sentence})"


def _extract_statement_ids(sentence: str, statements: Mapping[str, str]) -> str:
    """Build an expression for the IDs of the statements in a sentence, ordered by position."""
    match_structs = ", ".join(
        f"struct(regexp_instr({sentence}, {_whole_word_pattern(pattern)}) AS place, {literal(statement_id)} AS id)"
        for statement_id, pattern in statements.items()
    )
    return f"sort_array(filter(array({match_structs}), found -> found.place > 0)).id"


def _is_label(sentence: str, statements: Mapping[str, str]) -> str:
    """Build a predicate for sentences containing only statements, numbers and ``LABEL_WORDS``."""
    for pattern in sorted(statements.values(), key=len, reverse=True):
        sentence = f"regexp_replace({sentence}, {_whole_word_pattern(pattern)}, '')"
    return f"{sentence} RLIKE " + literal(
        rf"^(?:[0-9. ]|(?:{'|'.join(LABEL_WORDS)})\b)*+$"
    )


def _parse_sentence(
    sentence: str, statements: Mapping[str, str], names: Sequence[str]
) -> str:
    """Build a struct of a sentence's statement ``ids``, ``is_legal`` flag and rule input ``steps``.

    An unrelated sentence becomes a single ``GAP`` step. A denial becomes a single ``DENIAL`` step,
    regardless of which licenses it names.
    """
    is_legal = f"{sentence} RLIKE {literal(LEGAL_TEXT_PATTERN)}"
    is_grant = f"{sentence} RLIKE {literal(GRANT_PATTERN)} OR {_is_label(sentence, statements)}"
    extracted_ids = f"""transform(array({_extract_statement_ids(sentence, statements)}), ids -> struct(
        ids AS ids,
        if(arrays_overlap(ids, {literal(names)}) AND NOT ({is_grant}),
            array_except(ids, {literal(names)}), ids) AS meant))"""
    is_license_related = (
        f"{is_legal} OR size(array_except(found.meant, {literal(QUALIFIER_IDS)})) > 0"
    )
    steps = """if(array_contains(found.meant, 'DENIAL'),
        array_intersect(found.meant, array('DENIAL', 'ALL_RIGHTS')), found.meant)"""
    fallback_steps = f"if({sentence} RLIKE '[a-z]', array('GAP'), array())"
    has_match = f"{is_legal} OR {_holds_any(sentence, statements.values())}"
    return f"""if({_may_match(sentence, statements.values())} AND ({has_match}),
        transform({extracted_ids}, found -> if({is_license_related},
            struct(found.ids AS ids, true AS is_legal, {steps} AS steps),
            struct(found.ids AS ids, false AS is_legal, array('GAP') AS steps)))[0],
        struct({literal([])} AS ids, false AS is_legal, {fallback_steps} AS steps))"""


def _match_rules(ids: str, has_legal_text: str, rules: Sequence[LicenseRule]) -> str:
    """Build an array of the matching rules. Each match consumes its IDs, hiding them from later rules."""
    rule_structs = ", ".join(
        f"struct({literal(rule.license)} AS license, {LICENSE_CATEGORIES.index(rule.terms)} AS strictness, "
        f"{literal(rule.pattern())} AS pattern)"
        for rule in rules
    )
    empty_array = "CAST(array() AS array<struct<license: string, strictness: int, pattern: string>>)"
    return f"""if(NOT {has_legal_text}, {empty_array}, aggregate(
        array({rule_structs}),
        struct(concat('<', array_join({ids}, '><'), '>') AS rest, {empty_array} AS matched),
        (state, rule) -> if(
            state.rest RLIKE rule.pattern,
            struct(
                regexp_replace(state.rest, rule.pattern, '-') AS rest,
                array_append(state.matched, rule) AS matched),
            state),
        state -> state.matched))"""


def scan_licenses(
    docs: DataFrame,
    statements: Mapping[str, str] = STATEMENT_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    names: Sequence[str] = LICENSE_NAME_IDS,
) -> DataFrame:
    """Detect the licenses declared in each document.

    Returns one row per input row: ``doc_id, licenses, terms, sentence_ids, n_unknown_sentences``.
    ``licenses`` lists the matched licenses in rule order, and ``terms`` is their most restrictive
    category. If no rule matches, ``terms`` is ``unknown`` when any sentence contains legal text and
    ``none`` otherwise.

    Every sentence is searched for every statement. ``sentence_ids`` lists all matches, ordered by
    position and then by ID. Rule matching ignores IDs in ``names`` that are mentioned but not
    declared, and keeps only ``DENIAL`` and ``ALL_RIGHTS`` from a sentence with a denial. A sentence
    with neither legal text nor a qualifying statement breaks a rule's sequence.

    Null and empty texts produce empty lists and terms ``none``. Duplicate rows are preserved, empty
    input returns no rows, and extra columns are ignored. A very long text is held in memory only
    once, as an array of sentences.
    """
    sentences = f"transform(split(text, {literal(_SENTENCE_END)}), raw -> {_normalise_sentence('raw')})"
    parsed_sentences = f"transform({sentences}, plain -> {_parse_sentence('plain', statements, names)})"
    has_legal_text = "array_contains(sentences.is_legal, true)"
    categories = ", ".join(map(literal, LICENSE_CATEGORIES))
    return (
        select_texts(docs)
        .selectExpr("doc_id", "lower(text) AS text")
        .selectExpr("doc_id", f"{parsed_sentences} AS sentences")
        .selectExpr(
            "*",
            f"{_match_rules('flatten(sentences.steps)', has_legal_text, rules)} matched",
        )
        .selectExpr(
            "doc_id",
            "array_distinct(matched.license) AS licenses",
            f"""CASE WHEN size(matched) > 0 THEN array({categories})[array_max(matched.strictness)]
                WHEN {has_legal_text} THEN 'unknown' ELSE 'none' END AS terms""",
            "flatten(sentences.ids) AS sentence_ids",
            "size(filter(sentences, s -> s.is_legal AND size(s.ids) = 0)) AS n_unknown_sentences",
        )
    )
