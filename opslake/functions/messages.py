"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def boxed_message(text: Column) -> Column:
    """The text as the first element of a JSON array that ends with the text's length.

    The parser stops after the first complete value and ignores what follows it. With
    a known last element, text that closes the array early or adds to it shows.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.length(text).cast("string"), F.lit("]")))


def json_object(boxed: Column, text: Column) -> Column:
    """The object in a ``boxed_message``, or NULL if the text isn't exactly one JSON object.

    An object that names a field twice is ambiguous and gives NULL, as does NULL text.
    """
    whole = (text.rlike(r"^[ \t\n\r]*\{") & (F.try_variant_get(boxed, "$[1]", "int") == F.length(text))
             & F.try_variant_get(boxed, "$[2]", "variant").isNull())
    return F.when(whole, F.try_variant_get(boxed, "$[0]", "variant"))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; NULL text is not."""
    return json_object(boxed_message(text), text).isNotNull()
