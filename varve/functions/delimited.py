"""Strict parsing of comma-separated lines.

Spark's CSV reader tolerates stray quotes and accepts many number formats. A load that has to
account for every line needs an explicit validation status instead. The patterns use possessive
quantifiers, so they match in linear time and constant stack space regardless of field length.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from varve.functions.text_fields import is_full_match, number_pattern

FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
NON_EMPTY_LOOKAHEAD = r'(?!(?:"")?(?:,|\z))'


def _field_pattern(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return FIELD_PATTERN
    optional_number = f"(?:{number_pattern(field.dataType)})?+"
    return f'(?:"{optional_number}"|{optional_number})'


def line_status(line: Column, schema: StructType, required: Collection[str]) -> Column:
    """Return the first applicable status: 'header', 'malformed', 'bad_number', 'missing_key', 'ok'."""
    well_formed_pattern = ",".join([FIELD_PATTERN] * len(schema))
    typed_pattern = ",".join(map(_field_pattern, schema))
    valid_pattern = ",".join(
        (NON_EMPTY_LOOKAHEAD if field.name in required else "") + _field_pattern(field)
        for field in schema
    )
    # Check the strictest pattern first so that a valid line needs only one regex match.
    return (
        F.when(line == ",".join(schema.names), "header")
        .when(is_full_match(line, valid_pattern), "ok")
        .when(is_full_match(line, typed_pattern), "missing_key")
        .when(is_full_match(line, well_formed_pattern), "bad_number")
        .otherwise("malformed")
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into an array of unquoted strings."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
