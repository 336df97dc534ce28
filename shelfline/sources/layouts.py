"""Schema reconciliation between externally owned tables and the schemas that the jobs declare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)


class SchemaMismatchError(ValueError):
    """Raised when stored data is missing a declared column or has it with a different type."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``.

    Columns are matched by name, ignoring case and position, and extra columns are dropped. A missing
    or duplicate column raises immediately. Numbers and dates may be stored as strings or with a different
    width. A value that does not fit the declared type fails the job regardless of session settings, with
    an error naming the table and column; it is never rounded or converted to null.
    """
    matches = {
        field.name: [
            source for source in df.schema if source.name.lower() == field.name
        ]
        for field in schema
    }
    if missing := [name for name, fields in matches.items() if not fields]:
        raise SchemaMismatchError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )
    if ambiguous := [name for name, fields in matches.items() if len(fields) > 1]:
        raise SchemaMismatchError(
            f"{table_name} has several columns each named {', '.join(ambiguous)}"
        )
    return df.select(
        *(_cast_if_needed(*matches[field.name], field, table_name) for field in schema)
    ).to(schema)


def _cast_if_needed(
    source_field: StructField, target_field: StructField, table_name: str
) -> Column:
    """Apply a checked cast if the conversion could be lossy. Otherwise only alias, to preserve predicate pushdown."""
    value = F.col(source_field.name)
    target_type = target_field.dataType
    if isinstance(source_field.dataType, StringType) and isinstance(
        target_type, NumericType | DateType
    ):
        value = F.nullif(value, F.lit(""))
        converted = _parse_text_column(value, target_type)
        is_lossless = converted.isNotNull()
    elif (
        isinstance(source_field.dataType, NumericType)
        and isinstance(target_type, IntegralType)
        and source_field.dataType != target_type
    ):
        converted = value.try_cast(target_type)
        is_lossless = converted == value
    else:
        return value.alias(target_field.name)
    error_message = F.concat(
        F.lit(
            f"{table_name}: {target_field.name} should be {target_type.simpleString()} but holds "
        ),
        value,
    )
    return (
        F.when(value.isNull() | is_lossless, converted)
        .otherwise(F.raise_error(error_message))
        .alias(target_field.name)
    )


def _parse_text_column(text: Column, target_type: DataType) -> Column:
    """Cast a string column to ``target_type``, returning null for unparseable values.

    Spreadsheets export the integer 12 as ``12.0``. The suffix is stripped from the string because
    casting through double would lose precision.
    """
    return (
        F.regexp_replace(text, r"\.0*\z", "")
        if isinstance(target_type, IntegralType)
        else text
    ).try_cast(target_type)
