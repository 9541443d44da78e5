"""Strict parsing of JSON texts into variants."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key; the last value counts. Set for the session,
    since Spark has no such option on the parse itself."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_text(text: Column) -> Column:
    """The single JSON value that makes up ``text``, NULL if it is anything else.

    Spark's parser stops after the first value. Inside an array and inside an
    object the text must be one whole value, or one of the two does not parse.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = named.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
    return F.when(single, F.variant_get(listed, "$[0]", "variant"))
