"""String functions for paths, label lists and Brazilian locale formatting."""

from __future__ import annotations

from collections.abc import Mapping

from tallyhouse.functions.sql import SqlFunction, literal


@SqlFunction
def file_name_of(path: str) -> str:
    """Return the file name (the part of the path after the last slash)."""
    return f"substring_index({path}, '/', -1)"


@SqlFunction
def folder_of(path: str) -> str:
    """Return the parent directory, or an empty string if the path has no slash."""
    return f"left({path}, length({path}) - length({file_name_of.sql(path)}) - 1)"


@SqlFunction
def comma_list(names: str) -> str:
    """Sort an array of names and join them with commas."""
    return f"array_join(sort_array({names}), ',')"


@SqlFunction
def labels_that_apply(conditions: Mapping[str, str], separator: str = ",") -> str:
    """Join the labels whose condition is true, in the given order; empty if none match."""
    labels = [
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    ]
    return f"concat_ws({literal(separator)}, {', '.join(labels)})"


@SqlFunction
def translate_value(value: str, pairs: Mapping[str, str]) -> str:
    """Look up a value in ``pairs``; null if it is not mapped."""
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in pairs.items()
    )
    return f"CASE {value} {cases} END"


@SqlFunction
def sentence(template: str, *values: str) -> str:
    """Fill each ``{}`` placeholder in the template with a value; null if any value is null."""
    first, *rest = map(literal, template.split("{}"))
    segments = [
        f"string({value}), {text}" for value, text in zip(values, rest, strict=True)
    ]
    return f"concat({', '.join([first, *segments])})"


@SqlFunction
def safe_file_name(value: str) -> str:
    """Build a file name that is unique per value, even on case-insensitive file systems.

    Uppercase alphanumeric codes of up to 64 characters are used as is; other text is hashed.
    """
    return rf"""CASE
        WHEN {value} IS NULL THEN 'not-given'
        WHEN {value} RLIKE r'^[0-9A-Z]{{1,64}}\z' THEN string({value})
        ELSE 'named-' || sha2(string({value}), 256)
    END"""


@SqlFunction
def without_accents(upper_text: str) -> str:
    """Strip precomposed and combining accents from uppercase Portuguese text."""
    stripped = rf"regexp_replace({upper_text}, r'[\x{{300}}-\x{{36F}}]', '')"
    return f"translate({stripped}, 'ÁÀÂÃÉÊÍÓÔÕÚÜÇ', 'AAAAEEIOOOUUC')"


@SqlFunction
def brazilian_date(day: str) -> str:
    """Format a date as ``DD/MM/YYYY``."""
    return f"date_format({day}, 'dd/MM/yyyy')"


@SqlFunction
def brazilian_period(first: str, last: str) -> str:
    """Format a calendar year as ``YYYY``, a month as ``MM/YYYY``, and other periods as a range."""
    return f"""CASE
        WHEN {first} = trunc({last}, 'year') AND date_format({last}, 'MM-dd') = '12-31'
            THEN date_format({first}, 'yyyy')
        WHEN {first} = trunc({last}, 'month') AND {last} = last_day({last})
            THEN date_format({first}, 'MM/yyyy')
        ELSE {brazilian_date.sql(first)} || ' a ' || {brazilian_date.sql(last)}
    END"""


@SqlFunction
def brazilian_number(value: str, pattern: str = "0.####") -> str:
    """Format a number with a decimal comma, omitting trailing zeros by default."""
    return f"translate(format_number({value}, {literal(pattern)}), '.', ',')"
