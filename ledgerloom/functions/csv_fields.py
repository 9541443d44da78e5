"""CSV lines to fields and typed account columns, as JVM-side expressions.

A landed file reaches us as rows of text (one per line), so CSV parsing is
expressed over a string column instead of through the file reader. That
keeps the parse a narrow, per-row projection inside whole-stage codegen,
lets the malformed flag be computed from all seven fields regardless of
which columns a later step reads, and keeps line numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The raw accounts table's business columns, in table order, and their types.
ACCOUNT_COLUMNS = ("id", "name", "email", "country", "amount", "opened_on", "status")
ACCOUNT_TYPES = {
    "id": "bigint",
    "name": "string",
    "email": "string",
    "country": "string",
    "amount": "decimal(12,2)",
    "opened_on": "date",
    "status": "string",
}

# A field after its comma: plain text and quoted stretches, the last of which may
# lack its closing quote. Possessive quantifiers never step back, so a field
# with any number of quotes is read once and needs no stack.
_FIELD = ',((?:[^",]++|"[^"]*+(?:"|\\z))*+)'

_INTEGER = "^[+-]?[0-9]+\\z"
_DECIMAL = "^[+-]?[0-9]+(\\.[0-9]+)?\\z"
_ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
_TIMESTAMP = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def strip_trailing_cr(line: Column) -> Column:
    """Drop one carriage return at the end of a line (it belongs to the break)."""
    return F.regexp_replace(line, "\r\\z", "")


def is_blank(text: Column) -> Column:
    """True for an empty line (after its trailing carriage return is removed)."""
    return text == F.lit("")


def split_quoted(text: Column) -> Column:
    """Split on commas outside double quotes, keeping quotes in the pieces."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn doubled quotes into one."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def csv_fields(text: Column) -> Column:
    """Array of unquoted field texts of one CSV line.

    Lines without a double quote (most of them) take a plain split; only
    quoted lines pay for the quote-aware split and unquoting.
    """
    return F.when(text.contains('"'), F.transform(split_quoted(text), unquote)).otherwise(
        F.split(text, ",", -1))


def typed_field(raw: Column, type_name: str) -> Column:
    """Parse one field text to its type; empty or unparsable gives NULL."""
    value = F.when(raw != F.lit(""), raw)
    if type_name == "bigint":
        return F.when(value.rlike(_INTEGER), value.try_cast("bigint"))
    if type_name.startswith("decimal"):
        return F.when(value.rlike(_DECIMAL), value.try_cast(type_name))
    if type_name == "date":
        return F.when(value.rlike(_ISO_DATE), value.try_cast("date"))
    if type_name == "int":
        return F.when(value.rlike(_INTEGER), value.try_cast("int"))
    if type_name == "timestamp":
        # Read as UTC whatever the session's zone is.
        return F.when(value.rlike(_TIMESTAMP), F.concat(value, F.lit("Z")).try_cast("timestamp"))
    if type_name != "string":
        raise ValueError(f"no CSV parser for columns of type {type_name}")
    return value


def typed_fields(fields: Column, types: Mapping[str, str]) -> dict[str, Column]:
    """Typed columns from a field array, by position.

    Missing trailing fields give NULL and extra fields are ignored.
    """
    return {name: typed_field(F.get(fields, pos), kind) for pos, (name, kind) in enumerate(types.items())}


def line_malformed(fields: Column, typed: Mapping[str, Column], types: Mapping[str, str]) -> Column:
    """A line is malformed unless it has exactly one field a column and every
    non-empty field parses to its type."""
    bad = F.size(fields) != F.lit(len(types))
    for pos, (name, kind) in enumerate(types.items()):
        if kind == "string":
            continue
        raw = F.get(fields, pos)
        bad = bad | (raw.isNotNull() & (raw != F.lit("")) & typed[name].isNull())
    return bad


def all_fields_null(typed: dict[str, Column]) -> Column:
    cond = F.lit(True)
    for name in ACCOUNT_COLUMNS:
        cond = cond & typed[name].isNull()
    return cond
