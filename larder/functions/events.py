"""Fields of the JSON text in ``website_activity.event_details``.

The text is parsed once into a VARIANT per row; fields are read from it by path.
A row is usable when the text is a JSON object whose top-level ``event`` (exact
case) holds a string. ``recipe_id`` is returned as text: strings as they are,
integers as their digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event types the reports look at.
SEARCH = "search"
VIEW_RECIPE = "view_recipe"


def parsed(details: Column) -> Column:
    """The text's JSON value, or NULL when the text is anything else.

    The parser stops after the first value and would accept what follows it, so
    the text is parsed inside a list, inside an object that has to end well. A
    fragment with a ``]`` could end that list itself; it must also be a value
    where no list is open.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"d":['), details, F.lit('],"end_mark":1}')))
    ended = (F.try_variant_get(whole, "$.end_mark", "int") == 1) & F.variant_get(whole, "$.d[1]", "variant").isNull()
    alone = F.try_parse_json(F.concat(F.lit('{"d":'), details, F.lit(',"end_mark":1}')))
    closed = ~F.contains(details, F.lit("]")) | (F.try_variant_get(alone, "$.end_mark", "int") == 1)
    return F.when(ended & closed, F.variant_get(whole, "$.d[0]", "variant"))


def string_field(doc: Column, name: str) -> Column:
    """The top-level string ``name``, or NULL when absent or not a string."""
    value = F.variant_get(doc, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(doc, f"$.{name}", "string"))


def event_type(doc: Column) -> Column:
    return string_field(doc, "event")


def recipe_id(doc: Column) -> Column:
    return F.try_variant_get(doc, "$.recipe_id", "string")


def with_event_fields(df: DataFrame, details: str = "event_details", strings: Sequence[str] = ()) -> DataFrame:
    """Add ``event_type`` and ``recipe_id`` columns parsed from the JSON text, and its top-level ``strings``.

    The fields come out of a one-row ``inline`` generator. A filter on a
    generator's output cannot be pushed below it, so later filters such as
    ``event_type = 'view_recipe'`` run on the parsed columns instead of being
    rewritten into the scan with the parse repeated inside them; each text is
    parsed exactly once, wherever the fields are computed.
    """
    doc = F.col("_doc")
    kind = event_type(doc)
    fields = F.struct(
        kind.alias("event_type"), F.when(kind.isNotNull(), recipe_id(doc)).alias("recipe_id"), *[string_field(doc, name).alias(name) for name in strings]
    )
    return df.withColumn("_doc", parsed(F.col(details))).select(*df.columns, F.inline(F.array(fields))).drop("_doc")
