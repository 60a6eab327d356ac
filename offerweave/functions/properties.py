"""Property lookup and value cleaning, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters removed around a bracketed value: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000 (the set Python's str.strip() removes).
WHITESPACE_RANGES: tuple[tuple[int, int], ...] = (
    (0x0009, 0x000D), (0x001C, 0x0020), (0x0085, 0x0085), (0x00A0, 0x00A0),
    (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F),
    (0x205F, 0x205F), (0x3000, 0x3000),
)
WHITESPACE: str = "".join(chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1))


def whitespace_class() -> str:
    """The WHITESPACE set as a Java regex character class."""
    return "[" + "".join(f"\\x{{{lo:04X}}}-\\x{{{hi:04X}}}" for lo, hi in WHITESPACE_RANGES) + "]"


def first_object_with(props: Column, key: str | Column) -> Column:
    """The first map of the list that holds ``key``, or NULL."""
    k = F.lit(key)
    return F.try_element_at(F.filter(props, lambda m: F.map_contains_key(m, k)), F.lit(1))


def lookup_property(props: Column, key: str) -> Column:
    """Value of ``key`` in the first map holding it (case-sensitive); NULL if none holds it."""
    return first_object_with(props, key)[key]


def first_value_map(props: Column) -> Column:
    """Map from each label to its value in the first object holding it. A JSON null value stays as a
    NULL map value, so presence is still known. Only lists that repeat a label are merged object by object."""
    empty = F.create_map().cast("map<string,string>")
    objects = F.coalesce(props, F.array().cast("array<map<string,string>>"))
    labels = F.flatten(F.transform(objects, lambda m: F.map_keys(F.coalesce(m, empty))))
    merged = F.aggregate(
        objects, empty,
        lambda acc, m: F.map_concat(acc, F.map_filter(F.coalesce(m, empty), lambda k, v: ~F.map_contains_key(acc, k))),
    )
    entries = F.flatten(F.transform(objects, lambda m: F.map_entries(F.coalesce(m, empty))))
    return F.when(F.size(F.array_distinct(labels)) == F.size(labels), F.map_from_entries(entries)).otherwise(merged)


def holds_null(props: Column) -> Column:
    """True when any object of the list stores JSON null under any label."""
    return F.exists(props, lambda m: F.exists(F.map_values(m), lambda v: v.isNull()))


def resolve_from_maps(ids_first: Column, props_first: Column, label: str) -> Column:
    """First-match raw value of ``/label`` from precomputed first-value maps."""
    key = "/" + label
    return F.when(F.map_contains_key(ids_first, F.lit(key)), F.element_at(ids_first, F.lit(key))) \
        .otherwise(F.element_at(props_first, F.lit(key)))


def property_source(identifiers: Column, properties: Column, label: str) -> Column:
    """'identifiers' or 'properties': the list the first match of ``/label`` comes from."""
    key = "/" + label
    return (
        F.when(first_object_with(identifiers, key).isNotNull(), F.lit("identifiers"))
        .when(first_object_with(properties, key).isNotNull(), F.lit("properties"))
    )


def resolve_raw(identifiers: Column, properties: Column, label: str) -> Column:
    """Raw first-match value of ``/label``: identifiers first, then properties."""
    key = "/" + label
    in_ids = first_object_with(identifiers, key)
    return F.when(in_ids.isNotNull(), in_ids[key]).otherwise(lookup_property(properties, key))


def resolves_to_null(identifiers: Column, properties: Column, key: Column) -> Column:
    """True when the first object holding ``key`` stores JSON null."""
    in_ids = first_object_with(identifiers, key)
    in_props = first_object_with(properties, key)
    return (
        F.when(in_ids.isNotNull(), in_ids[key].isNull())
        .when(in_props.isNotNull(), in_props[key].isNull())
        .otherwise(F.lit(False))
    )


def unwrap_brackets(v: Column) -> Column:
    """A value starting with '[' loses its first and last characters and then the
    surrounding white space; other values are unchanged. '[p9' gives 'p'."""
    inner = F.substring(v, 2, F.greatest(F.length(v) - 2, F.lit(0)))
    return F.when(v.startswith("["), F.btrim(inner, F.lit(WHITESPACE))).otherwise(v)


def resolve_property(identifiers: Column, properties: Column, label: str) -> Column:
    """First-match value of ``/label``, unwrapped."""
    return unwrap_brackets(resolve_raw(identifiers, properties, label))


def split_id_list(v: Column) -> Column:
    """Drop the first and last characters, whatever they are, and split on ', ' exactly.

    '[]' gives [''], 'abc' gives ['b'], '[a,b]' gives ['a,b'], '[x, ]' gives ['x', ''].
    """
    inner = F.substring(v, 2, F.greatest(F.length(v) - 2, F.lit(0)))
    return F.split(inner, ", ", -1)


def has_padding(v: Column) -> Column:
    """True when a non-empty value starts or ends with a white-space character."""
    ws = whitespace_class()
    return (F.length(v) > 0) & v.rlike(f"^{ws}|{ws}$")


def url_host(url: Column) -> Column:
    """Host of a url in lower case: text after '://' up to '/', '?', '#' or the end,
    without ':port'; NULL when the url has no '://'."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    no_port = F.regexp_replace(host, r":.*$", "")
    return F.when(F.instr(url, "://") > 0, F.lower(no_port))
