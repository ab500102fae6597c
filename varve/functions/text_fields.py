"""String field validation and casting shared by the delimited line and array literal parsers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, StructType


def number_pattern(data_type: DataType) -> str:
    """Build a regex for numbers in plain notation that are guaranteed to fit `data_type`."""
    if isinstance(data_type, IntegerType):
        return "-?[0-9]{1,9}"
    if isinstance(data_type, DecimalType):
        integer_part = f"-?[0-9]{{1,{data_type.precision - data_type.scale}}}"
        return (
            rf"{integer_part}(?:\.[0-9]{{1,{data_type.scale}}})?"
            if data_type.scale
            else integer_part
        )
    raise TypeError(f"No text form is defined for {data_type.simpleString()}")


def any_integer_pattern() -> str:
    """Build a regex for any signed 32-bit integer written with up to ten digits."""
    int_max = str(2**31 - 1)
    below_max_patterns = [
        f"{int_max[:position]}[0-{int(digit) - 1}][0-9]{{{len(int_max) - position - 1}}}"
        for position, digit in enumerate(int_max)
        if digit != "0"
    ]
    return f"{-(2**31)}|-?(?:{int_max}|{'|'.join(below_max_patterns)}|[0-9]{{1,9}})"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike `$`, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_fields(raw_values: list[Column], schema: StructType) -> list[Column]:
    """Cast and alias each string to match its field in `schema`. Empty strings become null."""
    return [
        F.when(value != "", value).try_cast(field.dataType).alias(field.name)
        for value, field in zip(raw_values, schema.fields, strict=True)
    ]
