"""Reading values out of nested ticket fields.

``custom_fields`` arrives as raw JSON text whose shape varies: normally a list
of ``{"id", "value"}`` objects, sometimes a single object, a list with stray
non-object elements, ``[]``, ``null``, pretty-printed or broken text. It is
parsed with Spark's VARIANT type, which tolerates all of these in the JVM
without a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes JSON allows before a value; used to tell lists from objects cheaply.
_LEADING_SPACE = r"^[ \t\r\n]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed_json(text: Column) -> Column:
    """The text as a VARIANT; NULL unless the whole of it is one JSON value.

    The parser stops after the first value. Text after it shows inside a list or an object.
    """
    alone = [F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}"))]
    whole = F.try_parse_json(alone[0]).isNotNull() & F.try_parse_json(alone[1]).isNotNull()
    return F.when(whole, F.try_parse_json(text))


def custom_field_value(custom_fields: Column | str, field_id: int) -> Column:
    """Value of the first custom field whose id is the JSON integer ``field_id``.

    A list's elements are taken in order and a single object stands alone.
    Elements that are not objects are skipped, a string id such as ``"42"`` never
    matches, and the first match wins even when its value is JSON null. Values
    come back as text, exactly as sent. Anything else, broken JSON included,
    gives NULL.
    """
    parsed = parsed_json(_col(custom_fields))
    elements = F.coalesce(parsed.try_cast("array<variant>"), F.array(parsed))

    def matches(element: Column) -> Column:
        member = F.try_variant_get(element, "$.id", "variant")
        return (F.schema_of_variant(member) == F.lit("BIGINT")) & (
            F.try_variant_get(element, "$.id", "bigint") == F.lit(field_id)
        )

    first = F.get(F.filter(elements, matches), 0)
    return F.try_variant_get(first, "$.value", "string")


def custom_field_shape(custom_fields: Column | str) -> Column:
    """Shape of the raw custom field text.

    'missing' (NULL), 'invalid' (not one JSON value), 'null' (JSON null),
    'list', 'object' or 'scalar'.
    """
    text = _col(custom_fields)
    parsed = parsed_json(text)
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(F.is_variant_null(parsed), F.lit("null"))
        .when(text.rlike(_LEADING_SPACE + r"\["), F.lit("list"))
        .when(text.rlike(_LEADING_SPACE + r"\{"), F.lit("object"))
        .otherwise(F.lit("scalar"))
    )


def satisfaction_score(rating: Column | str) -> Column:
    """The ``score`` member of a satisfaction rating; NULL when there is no rating."""
    return _col(rating).getField("score")


def business_minutes(duration: Column | str) -> Column:
    """The ``business`` member of a duration struct; calendar minutes are never used."""
    return _col(duration).getField("business")


def to_hours(minutes: Column) -> Column:
    """Minutes as fractional hours."""
    return minutes / F.lit(60.0)
