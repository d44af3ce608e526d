"""Strict parsing of untrusted JSON. Values of the wrong type become null instead of being coerced."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.functions.json_outline import extract_element_fields


def with_json_elements(
    df: DataFrame, json_col: str, fields: Collection[str], name: str
) -> DataFrame:
    """Add column `name` with `json_col` parsed as an array of variants, or null if it is not a valid JSON array.

    Spark's parser runs first. Only the strings it rejects fall back to a Python UDF, which distinguishes malformed
    JSON from valid JSON that exceeds Spark's limits. The fallback keeps only the integer and boolean `fields`.
    """

    @F.arrow_udf("array<string>")
    def parse_fallback(json_strings: pa.Array) -> pa.Array:
        arrays = [
            extract_element_fields(value, fields) if value else None
            for value in json_strings.to_pylist()
        ]
        return pa.array(arrays, pa.list_(pa.string()))

    # The explode blocks predicate pushdown, which would make downstream filters parse the JSON again.
    parsed_df = df.withColumn(name, F.explode(F.array(parse_json_array(json_col))))
    unparsed = F.when(F.isnull(name), F.make_valid_utf8(json_col))
    return parsed_df.withColumn(
        name,
        F.coalesce(
            name, F.transform(parse_fallback(unparsed), lambda x: F.parse_json(x))
        ),
    )


def parse_json_array(json_col: ColumnOrName) -> Column:
    """Parse a JSON array into variants. Return null unless the entire string is one array that Spark can parse.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in a
    two-element array with its own MD5 digest as a sentinel, which must be parsed intact as the second element.
    """
    sentinel = F.md5(json_col)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(',"'), sentinel, F.lit('"]'))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "string") == sentinel,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "array<variant>")


def integer_field(element: ColumnOrName, name: str) -> Column:
    """Extract a field as a 64-bit integer if it is a JSON integer or a string of digits, otherwise null."""
    dtype = _variant_field_type(element, name)
    text = F.try_variant_get(element, f"$.{name}", "string")
    return F.when(
        (dtype == "BIGINT") | ((dtype == "STRING") & text.rlike(r"\A[0-9]+\z")),
        text.try_cast("bigint"),
    )


def boolean_field(element: ColumnOrName, name: str) -> Column:
    return F.when(
        _variant_field_type(element, name) == "BOOLEAN",
        F.try_variant_get(element, f"$.{name}", "boolean"),
    )


def _variant_field_type(element: ColumnOrName, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(element, f"$.{name}", "variant"))
