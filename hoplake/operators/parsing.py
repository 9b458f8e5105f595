"""JSON line parsing shared by the silver layer, its streams and its audits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    ltrim,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from hoplake.functions.json_text import (
    STRICT_JSON_OPTIONS,
    Restore,
    is_json,
    with_preserved_numbers,
)
from hoplake.functions.logic import let

BYTE_ORDER_MARK = "\ufeff"

_CORRUPT_RECORD_COLUMN = "_misfit"

# Matches any value in a newline-delimited list that the JSON parser may have reformatted.
_MAYBE_REWRITTEN = r"\n(?:[\[{]|(?:-?[0-9]++\.[0-9E-]++|\"?-?Infinity\"?|0)\n)"


def parse_lines(
    lines: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Parse ``line_text`` as JSON and add the fields in ``schema``. Each line produces exactly one row.

    Unknown fields are ignored. Missing fields and type mismatches become null. A string field accepts
    any value as JSON text, with the original number formatting preserved. If a line does not begin
    with a well-formed object, after any byte order mark, all of its fields are null. With
    ``strict``, malformed lines and type mismatches raise an error.
    """
    line = col("line_text")
    json_text = when(
        line.startswith(BYTE_ORDER_MARK), ltrim(line, lit(BYTE_ORDER_MARK))
    ).otherwise(line)
    options = {
        **STRICT_JSON_OPTIONS,
        "mode": "FAILFAST" if strict else "PERMISSIVE",
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    initial_parse = from_json(
        json_text,
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]),
        options,
    )

    # Nearly all lines need only this parse. Exploding it stops Spark from re-evaluating it for each reference.
    parsed = lines.withColumn("_read", explode(array(initial_parse)))
    fields = {name: f"_read.`{name}`" for name in schema.names}
    string_fields = [field.name for field in schema if field.dataType == StringType()]

    def parse_exact_strings(masked_json: Column, restore: Restore) -> Column:
        reparsed = from_json(
            masked_json,
            StructType([schema[name] for name in string_fields]),
            STRICT_JSON_OPTIONS,
        )
        return transform(
            let(
                reparsed,
                lambda struct: array(*(struct[name] for name in string_fields)),
            ),
            restore,
        )

    def replace_string_fields(exact_values: Column) -> Column:
        return F.struct(
            *(
                fields
                | {
                    name: exact_values[i].alias(name)
                    for i, name in enumerate(string_fields)
                }
            ).values()
        )

    # Spark returns partial results for both type mismatches and syntax errors, so check the syntax separately.
    is_malformed = col("_read")[_CORRUPT_RECORD_COLUMN].isNotNull() & ~is_json(
        json_text
    )
    needs_reparse = concat_ws(
        "\n", lit(""), *(fields[name] for name in string_fields), lit("")
    ).rlike(_MAYBE_REWRITTEN)
    record = (
        when(is_malformed, None)
        .when(
            needs_reparse,
            let(
                with_preserved_numbers(json_text, parse_exact_strings),
                replace_string_fields,
            ),
        )
        .otherwise(col("_read").dropFields(_CORRUPT_RECORD_COLUMN))
    )
    return parsed.select(*lines.columns, inline(array(record)))
