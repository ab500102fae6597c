"""Histories as a database's array-of-records literals, like `{"(2019,4,12.5,,0.3)",NULL}`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from varve.functions.text_fields import (
    any_integer_pattern,
    is_full_match,
    number_pattern,
    cast_fields,
)


def to_literal(history: Column, element_schema: StructType) -> Column:
    """Serialize a history of numeric records at full precision. Return null for a null history."""

    def format_record(record: Column) -> Column:
        # Unlike cast, try_cast avoids scientific notation for decimals even when ANSI mode is off.
        fields = F.array(
            *[record[name].try_cast("string") for name in element_schema.names]
        )
        text = F.concat(F.lit('"('), F.array_join(fields, ",", ""), F.lit(')"'))
        return F.when(record.isNotNull(), text)

    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(history, format_record), ",", "NULL"),
        F.lit("}"),
    )


def is_literal(text: Column, element_schema: StructType) -> Column:
    """Check whether `text` is a well-formed literal whose numbers fit `element_schema`."""
    number_patterns = (
        (
            any_integer_pattern()
            if field.dataType == IntegerType()
            else number_pattern(field.dataType)
        )
        for field in element_schema
    )
    fields_pattern = ",".join(f"(?:{pattern})?+" for pattern in number_patterns)
    element_pattern = rf'(?:NULL|"\({fields_pattern}\)")'
    return is_full_match(text, rf"\{{(?:{element_pattern}(?:,{element_pattern})*+)?\}}")


def from_literal(text: Column, element_schema: StructType) -> Column:
    """Parse a well-formed literal into a history, dropping NULL elements."""

    def parse_record(fields: Column) -> Column:
        raw_values = [
            F.get(fields, position) for position in range(len(element_schema))
        ]
        return F.struct(*cast_fields(raw_values, element_schema))

    record_bodies = F.regexp_extract_all(text, F.lit(r"\(([^)]*+)\)"))
    return F.transform(
        F.transform(record_bodies, lambda body: F.split(body, ",")), parse_record
    )
