"""Row fingerprints: MD5 over a length-prefixed encoding of fields.

Each field is encoded as ``N`` when NULL, otherwise as its character count
(Unicode code points), ``:``, and its text; the encodings are concatenated
and hashed as UTF-8. Length prefixes keep ``('a', NULL, 'b')`` and
``('a', 'b', NULL)`` apart, which a separator join would not.

Text forms: integers in decimal, decimals with their scale's fraction
digits, dates as ``yyyy-MM-dd``, timestamps as epoch microseconds, strings
unchanged -- none depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType


def field_text(col: Column, data_type: DataType | None = None) -> Column:
    """The text form of a value used in fingerprints."""
    if isinstance(data_type, TimestampType):
        return F.unix_micros(col).cast("string")
    if isinstance(data_type, TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def encode_field(text: Column) -> Column:
    """``N`` for NULL, else ``<code points>:<text>``."""
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.char_length(text).cast("string"), F.lit(":"), text))


def fingerprint(columns: Sequence[Column]) -> Column:
    """Lower-case hex MD5 of the concatenated field encodings, in order."""
    return F.md5(F.concat(*[encode_field(c) for c in columns]))


def fingerprint_by_names(names: Column, texts: Mapping[str, Column]) -> Column:
    """Fingerprint over a per-row list of field names, sorted by name.

    ``names`` is an array column (for example a load spec's key fields);
    ``texts`` maps each allowed lower-case name to its text form. The field
    list may differ per row, so the lookup is a CASE inside ``transform``;
    an unknown name fails the job instead of hashing silently.
    """
    def lookup(name: Column) -> Column:
        expr = None
        for key, text in texts.items():
            expr = (F.when(name == F.lit(key), encode_field(text)) if expr is None
                    else expr.when(name == F.lit(key), encode_field(text)))
        return expr.otherwise(
            F.raise_error(F.concat(F.lit("unknown key field: "), name)))

    ordered = F.array_sort(F.transform(names, lambda n: F.lower(n)))
    return F.md5(F.array_join(F.transform(ordered, lookup), ""))
