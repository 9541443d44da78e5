"""Bearer-token decoding as column expressions.

A token is ``header.payload.signature``; header and payload are base64url
(alphabet ``A-Z a-z 0-9 - _``, padding optional) encodings of JSON objects.
The signature is never checked, so decoding says nothing about
authenticity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE64URL = "^[A-Za-z0-9_-]*=*\\z"
_INTEGER_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT)\\z"


def base64url_text(part: Column) -> Column:
    """Decode one base64url part to text; NULL unless it decodes to valid UTF-8."""
    unpadded = F.regexp_replace(part, "=+\\z", "")
    raw = F.try_to_binary(F.translate(unpadded, "-_", "+/"), F.lit("base64"))
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_json_object(v: Column) -> Column:
    """True when a parsed variant is a JSON object (False for NULL)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def string_claim(v: Column, name: str) -> Column:
    item = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(item) == F.lit("STRING"),
                  F.try_variant_get(v, f"$.{name}", "string"))


def integer_claim(v: Column, name: str) -> Column:
    item = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.coalesce(F.schema_of_variant(item).rlike(_INTEGER_VARIANT), F.lit(False)),
                  F.try_variant_get(v, f"$.{name}", "bigint"))


def token_parts(token: Column) -> Column:
    return F.split(token, "\\.", -1)


def malformed_reason(token: Column, parts: Column, header_v: Column,
                     payload_v: Column) -> Column:
    """The first rule a token fails, NULL when well formed: 'null', 'parts'
    (not three dot-separated parts), 'alphabet' (header or payload outside
    base64url and padding), 'decode' (not a UTF-8 JSON object)."""
    alphabet_ok = (F.get(parts, 0).rlike(_BASE64URL) & F.get(parts, 1).rlike(_BASE64URL))
    return (F.when(token.isNull(), F.lit("null"))
            .when(F.size(parts) != 3, F.lit("parts"))
            .when(~alphabet_ok, F.lit("alphabet"))
            .when(~(is_json_object(header_v) & is_json_object(payload_v)), F.lit("decode")))
