"""Strict JSON-object parsing of corpus lines, as native column expressions.

A corpus line is a record candidate only when, after at most one leading byte
order mark, it is exactly one JSON object as RFC 8259 defines it. Spark's
``try_parse_json`` is strict about syntax inside the value but ignores text after
it, so two cheap streaming checks pin the end of the object: the line must be
the only element of ``[line]`` and the only value of ``{"k":line}``. Trailing
text that starts with ``]`` passes the first check and fails the second; text
that starts with ``}`` does the opposite; anything else fails the first.

Field types are read from the parsed VARIANT, so a string ``"10"`` is told from a
number ``10`` and an absent field from a null one. A VARIANT stores ``1.50`` as 1.5;
texts therefore come from a second one, parsed from the line with its numbers quoted.
Of a repeated key the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BOM = "﻿"

# From the end of the last match: strings and other text up to the next number, and that number.
NEXT_NUMBER = r'(?s)\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'

# JSON types as reported by schema_of_variant.
STRING_TYPE = "STRING"
INTEGER_TYPE = "BIGINT"
NULL_TYPE = "VOID"


def strip_bom(line: Column) -> Column:
    """Remove at most one leading byte order mark."""
    return F.when(line.startswith(BOM), F.substring(line, 2, 1 << 30)).otherwise(line)


def ends_with_object(text: Column) -> Column:
    """True when nothing but JSON white space follows the JSON object that ``text`` starts with."""
    wrapped_array = F.concat(F.lit("["), text, F.lit("]"))
    wrapped_object = F.concat(F.lit('{"k":'), text, F.lit("}"))
    return (
        text.rlike(r"^[ \t\n\r]*\{")
        & (F.json_array_length(wrapped_array) == 1)
        & (F.size(F.json_object_keys(wrapped_object)) == 1)
    )


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a key; a stream takes this setting when it starts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(line: Column) -> Column:
    """VARIANT of the line's JSON object, or NULL when the line is not exactly one object."""
    accept_repeated_keys(SparkSession.active())
    text = strip_bom(line)
    return F.when(ends_with_object(text), F.try_parse_json(text))


def quote_numbers(line: Column) -> Column:
    """The line without byte order mark and with every JSON number turned into a string."""
    return F.regexp_replace(strip_bom(line), F.lit(NEXT_NUMBER), F.lit('$1"$2"'))


def field_path(name: str) -> str:
    """JSON path of a top-level field; names with dots are bracket-quoted."""
    if name.replace("_", "").isalnum():
        return f"$.{name}"
    return "$['" + name + "']"


def field(v: Column, name: str) -> Column:
    """The field as a VARIANT: SQL NULL when absent, a variant null when JSON null."""
    return F.variant_get(v, field_path(name), "variant")


def field_type(v: Column, name: str) -> Column:
    """schema_of_variant of a scalar field: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE',
    'BOOLEAN', 'VOID' for JSON null; NULL when absent. Only for scalar fields."""
    return F.schema_of_variant(field(v, name))


def is_present(v: Column, name: str) -> Column:
    return field(v, name).isNotNull()


def is_json_number(type_name: Column) -> Column:
    return (type_name == INTEGER_TYPE) | type_name.startswith("DECIMAL") | (type_name == "DOUBLE")


def field_text(v: Column, texts: Column, name: str) -> Column:
    """Text of a string or number field; NULL when absent, null, or of another type.

    ``texts`` is the VARIANT of the line with quoted numbers.
    """
    t = field_type(v, name)
    return F.when((t == STRING_TYPE) | is_json_number(t), F.try_variant_get(texts, field_path(name), "string"))


def string_field(v: Column, name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(field_type(v, name) == STRING_TYPE, F.try_variant_get(v, field_path(name), "string"))


def integer_id(v: Column, name: str) -> Column:
    """64-bit id from a JSON integer or a string of ASCII digits within BIGINT; else NULL.

    ``12.7``, ``true``, ``"1_000"``, ``""``, ``"abc"`` and out-of-range values give NULL.
    """
    t = field_type(v, name)
    text = F.try_variant_get(v, field_path(name), "string")
    return (
        F.when(t == INTEGER_TYPE, F.try_variant_get(v, field_path(name), "bigint"))
        .when((t == STRING_TYPE) & text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
    )


def object_list(texts: Column, name: str) -> Column:
    """A list of objects as ``array<map<string,string>>``: string values as is, numbers as
    their JSON text, JSON null as NULL. NULL when the field is absent or not a list."""
    return F.try_variant_get(texts, field_path(name), "array<map<string,string>>")


def all_objects(items: Column) -> Column:
    """True when the field that :func:`object_list` read is a list whose every item is a JSON object."""
    return F.forall(items, lambda m: m.isNotNull()).eqNullSafe(F.lit(True))
