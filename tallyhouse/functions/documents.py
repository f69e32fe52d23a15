"""Serialize JSON invoice documents from columns, and parse them from request bodies."""

from __future__ import annotations

from collections.abc import Mapping

from tallyhouse.functions.cells import to_amount, to_rate
from tallyhouse.functions.money import as_total
from tallyhouse.functions.sql import SqlFunction, literal
from tallyhouse.schemas import (
    PAYLOAD_HEADER,
    PAYLOAD_HEADER_FIELDS,
    PAYLOAD_ITEM_FIELDS,
    PAYLOAD_ITEMS,
    PAYLOAD_KEY,
)

_NUMERIC_PARSERS = {
    "invoice_amount": to_amount,
    "quantity": to_rate,
    "line_amount": to_amount,
}
_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'trouble'
)"""


def _struct_type(types: Mapping[str, str]) -> str:
    return f"struct<{','.join(f'{name}:{data_type}' for name, data_type in types.items())}>"


def _wire_struct_type(fields: Mapping[str, str]) -> str:
    # Parse numbers as variants to preserve precision; as strings they would go through doubles.
    types = {
        name: "variant" if name in _NUMERIC_PARSERS else "string" for name in fields
    }
    return _struct_type({wire_name: types[name] for name, wire_name in fields.items()})


_DOCUMENT_FIELD_TYPES = {
    PAYLOAD_KEY: "variant",
    PAYLOAD_HEADER: _wire_struct_type(PAYLOAD_HEADER_FIELDS),
    PAYLOAD_ITEMS: f"array<{_wire_struct_type(PAYLOAD_ITEM_FIELDS)}>",
}


def _quote_exponent_amounts(body: str) -> str:
    """Quote amounts in scientific notation, which even a variant would round to a double."""
    wire_names = {**PAYLOAD_HEADER_FIELDS, **PAYLOAD_ITEM_FIELDS}
    name_pattern = "|".join(wire_names[name] for name in _NUMERIC_PARSERS)
    pattern = (
        rf'("(?:{name_pattern})"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?[eE][+-]?\d++)'
    )
    return f"""regexp_replace({body}, {literal(pattern)}, '$1"$2"')"""


def _parse_with_sentinel(
    wrapped_json: str, field_types: Mapping[str, str], fallback: str
) -> str:
    """Parse ``document`` and the ``seal`` sentinel, returning ``fallback`` for a corrupt record."""
    schema = f"struct<document:{_struct_type(field_types)},seal:bigint,trouble:string>"
    document = f"try_cast(parsed.document AS {_struct_type(_DOCUMENT_FIELD_TYPES)})"
    valid_result = f"struct({document} AS document, parsed.seal AS seal)"
    return f"""transform(
        array(from_json({wrapped_json}, '{schema}', {_JSON_OPTIONS})),
        parsed -> nvl2(parsed.trouble, {fallback}, {valid_result}))[0]"""


def _to_wire(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{name} AS {wire_name}' for name, wire_name in fields.items())})"


def _from_wire(record: str, fields: Mapping[str, str]) -> str:
    values = {name: f"{record}.{wire_name}" for name, wire_name in fields.items()}
    for name in values.keys() & _NUMERIC_PARSERS:
        values[name] = _NUMERIC_PARSERS[name].sql(values[name])
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in values.items())})"
    )


@SqlFunction
def item_struct() -> str:
    """Build a struct of the current row's item columns, using wire-format field names."""
    return _to_wire(PAYLOAD_ITEM_FIELDS)


@SqlFunction
def wire_items(items: str) -> str:
    """Convert an array of parsed items to an array of ``item_struct``."""
    fields = {
        f"item.{name}": wire_name for name, wire_name in PAYLOAD_ITEM_FIELDS.items()
    }
    return f"transform({items}, item -> {_to_wire(fields)})"


@SqlFunction
def invoice_struct(items: str) -> str:
    """Build a document from the current row's header columns and an array of ``item_struct``."""
    header = _to_wire(PAYLOAD_HEADER_FIELDS)
    return f"struct(access_key AS {PAYLOAD_KEY}, {header} AS {PAYLOAD_HEADER}, {items} AS {PAYLOAD_ITEMS})"


@SqlFunction
def invoice_json(document: str) -> str:
    """Serialize a document as single-line JSON, including null fields."""
    return f"to_json({document}, map('ignoreNullFields', 'false'))"


@SqlFunction
def parse_body(body: str) -> str:
    """Parse a request body. Pass the result to ``complete_document`` for validation.

    Spark's parser ignores text after the first value, so a sentinel field (``seal``) is appended
    that is reached only if the body is exactly one complete value. The parser also continues after
    an error, with unreliable results. Such bodies are parsed again with their top-level fields as
    variants, which are slower but accept any structure.
    """
    quoted_body = _quote_exponent_amounts(body)
    wrapped_json = f"""concat('{{"document":', {quoted_body}, ',"seal":', string(xxhash64({body})), '}}')"""
    fallback = _parse_with_sentinel(
        wrapped_json, dict.fromkeys(_DOCUMENT_FIELD_TYPES, "variant"), "NULL"
    )
    return _parse_with_sentinel(wrapped_json, _DOCUMENT_FIELD_TYPES, fallback)


@SqlFunction
def complete_document(parsed: str, body: str) -> str:
    """Return the parsed document if the body is exactly one JSON object, else null."""
    return f"if({parsed}.seal = xxhash64({body}), {parsed}.document, NULL)"


@SqlFunction
def document_key(document: str) -> str:
    """Return the access key if it is a non-empty JSON string, else null."""
    key = f"{document}.{PAYLOAD_KEY}"
    return f"if(schema_of_variant({key}) = 'STRING', nullif(string({key}), ''), NULL)"


@SqlFunction
def document_header(document: str) -> str:
    """Return the five typed header fields as a struct."""
    return _from_wire(f"{document}.{PAYLOAD_HEADER}", PAYLOAD_HEADER_FIELDS)


def _raw_items(document: str) -> str:
    return f"coalesce({document}.{PAYLOAD_ITEMS}, array())"


@SqlFunction
def document_item_count(document: str) -> str:
    """Count the items without parsing their values."""
    return f"bigint(size({_raw_items(document)}))"


@SqlFunction
def document_items(document: str) -> str:
    """Return the typed items in order, or an empty array if the document has no item array."""
    return f"transform({_raw_items(document)}, item -> {_from_wire('item', PAYLOAD_ITEM_FIELDS)})"


@SqlFunction
def items_total(items: str) -> str:
    """Sum the line amounts in an array of typed items."""
    running_total = as_total.sql("total + coalesce(amount, 0)")
    return f"aggregate({items}.line_amount, {as_total.sql('0')}, (total, amount) -> {running_total})"
