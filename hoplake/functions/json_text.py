"""Expressions for validating and parsing JSON text with an unknown schema.

``from_json`` alone is too lenient for this. It ignores trailing content after the first value, and
when reading values as strings it does not distinguish the string ``"1"`` from the number ``1``.
``parse_json`` distinguishes them but rejects objects with duplicate keys, which are valid JSON.
Both convert numbers through a double, so ``1.50`` becomes ``1.5`` and ``1e999`` becomes infinity.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    btrim,
    coalesce,
    concat,
    exists,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from hoplake.functions.logic import let

# Parser options that disable Spark's extensions to the JSON grammar.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Writer options for lossless output. By default Spark omits nulls and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRING_MARKER = " "

# Captures the text before the next numeric value outside a string literal (group 1) and that number (group 2).
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)

type Restore = Callable[[Column], Column]


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a marker so it remains identifiable after parsing strips its quotes."""
    regex_marked = regexp_replace(text, _STRING_LITERAL, f'"{_STRING_MARKER}$1')
    # Much faster, and equivalent when no quote is escaped: a marker after a closing quote is just whitespace.
    fast_marked = replace(text, lit('"'), lit(f'"{_STRING_MARKER}'))
    return when(text.contains('\\"'), regex_marked).otherwise(fast_marked)


def with_preserved_numbers(
    text: Column, func: Callable[[Column, Restore], Column]
) -> Column:
    """Apply ``func`` to JSON text with its numbers encoded as strings so that parsing cannot alter them.

    ``func`` also receives a function that restores the numbers in any fragment of the encoded text.
    Numbers are marked with a hash of the input to avoid collisions with its existing strings.
    """

    def encode_and_apply(marker: Column) -> Column:
        prefix = concat(lit('"'), marker)
        suffix = concat(marker, lit('"'))

        def restore(fragment: Column) -> Column:
            return replace(replace(replace(fragment, prefix), suffix), marker)

        encoded = regexp_replace(
            text,
            lit(_NEXT_NUMBER_PATTERN),
            concat(lit("$1"), prefix, lit("$2"), suffix),
        )
        return let(encoded, lambda bound: func(bound, restore))

    return let(concat(lit("#"), F.hex(xxhash64(text))), encode_and_apply)


def _parse_strict(text: Column, value_type: str, sentinel_format: str) -> Column:
    """Return the parsed value in a one-element array, or null unless ``text`` is exactly one value.

    The text is parsed as the first element of a pair. The second is a sentinel derived from the text's
    hash, which the parser finds in the second position only if the text is exactly one value.
    """
    digest = xxhash64(text).cast("string")
    prefix, suffix = sentinel_format.split("%s")
    wrapped = concat(lit("["), text, lit(f",{prefix}"), digest, lit(f"{suffix}]"))

    def unwrap(pair: Column) -> Column:
        is_valid = (array_size(pair) == 2) & get(pair, 1).cast("string").contains(
            digest
        )
        return when(is_valid, F.slice(pair, 1, 1))

    return let(from_json(wrapped, f"array<{value_type}>", STRICT_JSON_OPTIONS), unwrap)


def _parse_array(text: Column) -> Column:
    return _parse_strict(text, "array<string>", "[%s]")[0]


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON value. Never returns null."""
    return _parse_strict(text, "string", "%s").isNotNull()


def array_length(text: Column) -> Column:
    """Return the number of elements, or null unless the text is exactly one well-formed JSON array."""
    return array_size(_parse_array(text))


def array_elements(text: Column) -> Column:
    """Return each element of a JSON array as single-line JSON text, or null unless the array is well-formed.

    Numeric literals are preserved exactly.
    """

    def serialise_element(value: Column, marked: Column) -> Column:
        quoted = btrim(to_json(array(value)), lit("[]"))
        return when(marked.startswith(_STRING_MARKER), quoted).otherwise(
            coalesce(value, lit("null"))
        )

    def extract_elements(array_text: Column, restore: Restore) -> Column:
        def serialise_values(values: Column) -> Column:
            # Nearly all arrays contain only objects, so parse again only if an element could be a string:
            # either it does not start with a brace, or some string in the text might start with one.
            may_contain_string = (
                exists(values, lambda value: ~value.startswith("{"))
                | text.contains('"{')
                | text.contains('"\\u007')
            )
            marked = when(
                may_contain_string,
                from_json(_mark_strings(array_text), "array<string>"),
            ).otherwise(values)
            return zip_with(
                values,
                marked,
                lambda value, marked_value: restore(
                    serialise_element(value, marked_value)
                ),
            )

        return let(_parse_array(array_text), serialise_values)

    return with_preserved_numbers(text, extract_elements)


def _json_type(marked: Column) -> Column:
    return (
        when(marked.isNull(), "null")
        .when(marked.startswith(_STRING_MARKER), "string")
        .when(marked.startswith("{"), "object")
        .when(marked.startswith("["), "array")
        .when(marked.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def field_types(text: Column) -> Column:
    """Return the top-level fields of a JSON object as an array of ``field_name`` and ``json_type`` structs.

    A duplicate key appears once, with the type of its last value. The result is null unless the
    text is exactly one well-formed object.
    """

    def parse_fields(marked: Column) -> Column:
        return _parse_strict(marked, "map<string, string>", '{"seal":%s}')[0]

    def deduplicate_keys(fields: Column) -> Column:
        keys = map_keys(fields)
        entries = map_entries(fields)
        size = array_size(keys)
        last_entries = F.filter(
            entries,
            lambda entry, i: ~array_contains(F.slice(keys, i + 2, size), entry.key),
        )
        return when(array_size(array_distinct(keys)) < size, last_entries).otherwise(
            entries
        )

    def describe_field(entry: Column) -> Column:
        name = substr(entry.key, lit(len(_STRING_MARKER) + 1))
        return struct(
            name.alias("field_name"), _json_type(entry.value).alias("json_type")
        )

    fields = let(_mark_strings(text), parse_fields)
    return transform(let(fields, deduplicate_keys), describe_field)


def _cast_if_type_matches(marked: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            json_type = "string"
            value = substr(marked, lit(len(_STRING_MARKER) + 1))
        case BooleanType():
            json_type, value = "boolean", marked == "true"
        case NumericType():
            # The parser quotes numbers that overflow to infinity.
            json_type = "number"
            value = btrim(marked, lit('"')).try_cast(data_type)
        case ArrayType(elementType=element_type):
            elements = transform(
                from_json(marked, "array<string>"),
                lambda x: _cast_if_type_matches(x, element_type),
            )
            json_type = "array"
            value = let(elements, lambda items: when(forall(items, isnotnull), items))
        case _:
            raise TypeError(f"no JSON type corresponds to {data_type.simpleString()}")
    return when(_json_type(marked) == json_type, value)


def extract_typed_fields(text: Column, schema: StructType) -> Column:
    """Extract the top-level JSON fields declared in ``schema``, with null for any type mismatch.

    Types are not coerced: ``"4.5"`` is not a number, ``7`` is not a string, and an array matches only if
    all its elements do. The result is null unless the text is exactly one well-formed value.
    """

    def cast_fields(fields: Column) -> Column:
        return struct(
            *(
                _cast_if_type_matches(
                    fields[_STRING_MARKER + f.name], f.dataType
                ).alias(f.name)
                for f in schema
            )
        )

    fields = extract_string_fields(
        _mark_strings(text), *(_STRING_MARKER + name for name in schema.names)
    )
    return when(is_json(text), let(fields, cast_fields))


def extract_string_fields(text: Column | str, *names: str) -> Column:
    """Extract the named top-level fields of a JSON object as a struct of strings. Missing fields are null."""
    return from_json(
        text, ", ".join(f"`{name}` string" for name in names), STRICT_JSON_OPTIONS
    )
