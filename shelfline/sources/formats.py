"""File formats for stored tables, and loaders for CSV extracts from other systems."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfline.sources.folders import Folder, ScratchWorkspace
from shelfline.sources.layouts import SchemaMismatchError

BYTE_ORDER_MARK = "\ufeff"

# Multiline CSV files are not splittable and are each read by a single task, so cap their size.
CSV_RECORDS_PER_FILE = 1_000_000

_CORRUPT_RECORD_COLUMN = "_broken_record"


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str | int | bool] = field(default_factory=dict)
    byte_order_mark: bool = False


PARQUET = FileFormat("parquet")


def csv_format(null_token: str = "", byte_order_mark: bool = False) -> FileFormat:
    """Return a UTF-8 CSV format with a header and doubled quotes that round-trips any string except ``null_token``.

    A record that does not match the schema fails the job instead of being read as nulls. Spreadsheets
    need the ``byte_order_mark`` to recognise the encoding.
    """
    return FileFormat(
        "csv",
        {
            "header": True,
            "encoding": "UTF-8",
            "escape": '"',
            # The default is NUL, which would be stripped from values that also contain a quote.
            "charToEscapeQuoteEscaping": '"',
            "multiLine": True,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "nullValue": null_token,
            "dateFormat": "yyyy-MM-dd",
            # The default format only has millisecond precision.
            "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]",
            "timeZone": "UTC",
            "mode": "FAILFAST",
            "maxRecordsPerFile": CSV_RECORDS_PER_FILE,
        },
        byte_order_mark,
    )


def read_extract_files(
    spark: SparkSession,
    path: str,
    schema: str,
    null_token: str = "",
    multi_line: bool = True,
) -> DataFrame:
    """Load the CSV files under ``path`` with the columns and types of the DDL ``schema``.

    Columns are matched by header name, ignoring order, case and any byte-order mark. Undeclared
    columns, such as a leading row index, are dropped. All files must have the same header; a
    mismatched header or a malformed record fails the load.

    With ``multi_line``, values may contain line breaks and each file is read by a single task.
    Without it, files are splittable.
    """

    def create_reader():
        options = {**csv_format(null_token).options, "multiLine": multi_line}
        return spark.read.options(
            **options, recursiveFileLookup=True, enforceSchema=False
        )

    declared_schema = StructType.fromDDL(schema)
    declared_df = create_reader().schema(declared_schema).csv(path)
    if not declared_df.inputFiles():
        return declared_df
    header = [
        name or null_token
        for name in create_reader().option("header", False).csv(path).first()
    ]
    return (
        create_reader()
        .schema(_schema_from_header(path, header, declared_schema))
        .csv(path)
        .select(*declared_schema.names)
    )


def stage_csv_records(
    workspace: ScratchWorkspace,
    landing: Folder,
    schema: str,
    null_token: str = "",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Parse CSV files with one record per line into ``workspace``, flagging malformed records instead of failing.

    Columns are matched as in :func:`read_extract_files`, and all files must have the same header.
    The ``partition_by`` columns are read as strings from the folder names. Files of any size are splittable.
    Empty strings and ``null_token`` become null, and empty lines are skipped. Each row includes its source
    ``file``. A malformed row also includes the raw ``record`` and one of these ``problem`` codes:

    * 'bad_encoding': the line is not valid UTF-8. Invalid bytes are replaced with U+FFFD in ``record``.
    * 'field_count': the line has more or fewer fields than the header.
    * 'bad_value': a date or number cannot be parsed.

    A malformed row keeps the values that could be parsed and does not affect other rows.
    """
    spark = landing.spark
    declared_schema = StructType.fromDDL(schema)
    options = {
        **csv_format(null_token).options,
        "multiLine": False,
        "mode": "PERMISSIVE",
        "emptyValue": null_token,
    }
    options |= {
        "header": False,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "enableDateTimeParsingFallback": False,
    }

    def parse_line(fields: StructType) -> Column:
        parser_ddl = StructType(
            [*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        ).toDDL()
        return F.from_csv(
            "line", parser_ddl, {name: str(value) for name, value in options.items()}
        )

    raw_df = spark.read.schema(_string_schema(["value", *partition_by])).text(
        landing.path
    )
    lines_df = raw_df.selectExpr(
        *partition_by, "_metadata.file_path AS file", "value AS line"
    ).filter("line != ''")
    header, file_schema = "", declared_schema
    if first_row := lines_df.first():
        names = (
            spark.read.options(**options, recursiveFileLookup=True)
            .csv(landing.path)
            .first()
        )
        header = first_row.line
        file_schema = _schema_from_header(
            landing.path,
            [name or f"unnamed_{i}" for i, name in enumerate(names)],
            declared_schema,
        )
    # With an all-string schema, only a wrong field count can make a record corrupt.
    has_wrong_field_count = parse_line(_string_schema(file_schema.names))[
        _CORRUPT_RECORD_COLUMN
    ].isNotNull()
    problem = (
        F.when(~F.col("is_utf8"), "bad_encoding")
        .when(has_wrong_field_count, "field_count")
        .otherwise("bad_value")
    )
    is_malformed = ~F.col("is_utf8") | F.col("row")[_CORRUPT_RECORD_COLUMN].isNotNull()
    utf8_df = lines_df.withColumns(
        {"is_utf8": F.is_valid_utf8("line"), "line": F.make_valid_utf8("line")}
    )
    parsed_df = utf8_df.withColumn("row", parse_line(file_schema)).select(
        *partition_by,
        *(f"row.{name}" for name in declared_schema.names),
        "file",
        F.when(is_malformed, F.col("line")).alias("record"),
        F.when(is_malformed, problem).alias("problem"),
        (F.lower("line") == F.lower(F.lit(header))).alias("is_header"),
    )
    staged_df = workspace.store(parsed_df, "records", small_splits=True)
    if (
        mismatch := staged_df.groupBy("file")
        .agg(F.bool_or("is_header").alias("fits"))
        .filter("NOT fits")
        .first()
    ):
        raise SchemaMismatchError(f"{mismatch.file} does not have the header {header}")
    return staged_df.filter("NOT is_header").drop("is_header")


def _schema_from_header(
    path: str, header: Sequence[str], declared_schema: StructType
) -> StructType:
    """Build the file schema in ``header`` order, typing columns that are not in ``declared_schema`` as strings."""
    names = [name.lstrip(BYTE_ORDER_MARK).lower() for name in header]
    if missing := [name for name in declared_schema.names if name not in names]:
        raise SchemaMismatchError(f"{path} lacks the columns {', '.join(missing)}")
    return StructType(
        [
            (
                declared_schema[column.name]
                if column.name in declared_schema.names
                else column
            )
            for column in _string_schema(names)
        ]
    )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])
