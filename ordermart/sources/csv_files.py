"""CSV export and typed import for the mart and reports.

Files are comma-delimited UTF-8 without a BOM, with CRLF line endings and a header in every file.
Fields are quoted as needed, with embedded quotes doubled and line breaks preserved. An empty
unquoted field is null and ``""`` is an empty string. Timestamps are truncated to milliseconds, and
durations are formatted as ``3 days 01:02:03.25``.

Spark's CSV writer would convert an LF inside a value to CRLF, so records are serialized with
column expressions and written as text.
"""

from typing import Any
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DayTimeIntervalType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from ordermart.functions.times import interval_to_text, text_to_interval
from ordermart.sources.files import Folder
from ordermart.sources.schemas import duration_columns, schema_of
from ordermart.sources.versions import VersionedOutput, store_table

_LINE_SEPARATOR = "\r\n"
# Multiline CSV files are not splittable, so cap their size. monotonically_increasing_id starts each
# partition at a multiple of 2**33, so a power of two keeps headers aligned with file boundaries.
_RECORDS_PER_FILE = 2**20
_MAX_HEADER_BYTES = 2**16
_READ_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
    # Spark reads "" as null unless nullValue is set to a sentinel. Unquoted empty fields stay null.
    "nullValue": "\uffffnull\uffff",
}


class CsvImportError(ValueError):
    """Raised when CSV files cannot be loaded, e.g. on a header mismatch or malformed record."""


def write_result_csv(df: DataFrame, location: str, **properties: Any) -> str:
    """Overwrite the CSV export at ``location`` and return the new version's directory."""
    spark = df.sparkSession
    fields = (_format_field(df[field.name], field.dataType) for field in df.schema)
    record = F.array_join(F.array(*fields), ",", "")
    header = ",".join(map(_format_header_field, df.columns)) + _LINE_SEPARATOR
    is_first_in_file = F.monotonically_increasing_id() % _RECORDS_PER_FILE == 0
    # The single-element explode stops the optimizer from assigning IDs to a local relation's rows
    # before they are partitioned.
    records = df.select(F.explode(F.array(record)).alias("record"))
    lines = records.select(
        F.concat(F.when(is_first_in_file, header).otherwise(""), "record")
    )

    def write_files(path: str) -> None:
        options = {"lineSep": _LINE_SEPARATOR, "maxRecordsPerFile": _RECORDS_PER_FILE}
        lines.write.options(**options, compression="none").text(path)
        folder = Folder(spark, path)
        for name in folder.names("part-*.txt"):
            csv_name = f"{name.removesuffix('.txt')}.csv"
            if folder.size(name):
                folder.rename(name, csv_name)
            else:
                folder.remove(name)
                folder.write_text(csv_name, header)

    return VersionedOutput(spark, location).publish(write_files, **properties).path


def read_result_csv(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read an export, or any CSV file or directory in the same format, using ``schema``.

    LF line endings are accepted if all files use them; mixed endings fail header validation.
    """
    export = VersionedOutput(spark, location).current()
    duration_cols = duration_columns(schema)
    csv_schema = schema_of(
        **{field.name: field.dataType for field in schema}
        | dict.fromkeys(duration_cols, StringType())
    )
    reader = spark.read.schema(csv_schema).options(**_READ_OPTIONS)
    path = export.path if export else str(location)
    # Set lineSep explicitly: with auto-detection, the reader normalizes line breaks inside values.
    records = reader.csv(
        path, lineSep=_detect_line_separator(spark, reader.csv(path).inputFiles())
    )
    return records.withColumns(
        {name: text_to_interval(F.col(name)) for name in duration_cols}
    )


def read_csv_text(spark: SparkSession, location: str, columns: list[str]) -> DataFrame:
    """Read an export with every column as an unquoted string."""
    return read_result_csv(
        spark, location, schema_of(**dict.fromkeys(columns, StringType()))
    )


def import_csv(
    spark: SparkSession, source: str, schema: StructType, location: str
) -> DataFrame:
    """Atomically load CSV files into the table at ``location``.

    A lazy read can miss malformed records because of column pruning; this function parses every
    field before returning.
    """
    try:
        return store_table(read_result_csv(spark, source, schema), location)
    except (Py4JJavaError, PySparkException) as error:
        raise CsvImportError(
            f"cannot load {source}: {_format_error_causes(error)}"
        ) from error


def _format_field(value: Column, kind: DataType) -> Column:
    if isinstance(kind, DayTimeIntervalType):
        return interval_to_text(value)
    text = value.cast("string")
    if isinstance(kind, NumericType):
        return text
    if isinstance(kind, TimestampNTZType):
        milliseconds = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 3, "0")
        return F.concat(F.substring_index(text, ".", 1), F.lit("."), milliseconds)
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when((text == "") | text.rlike('[",\r\n]'), quoted).otherwise(text)


def _format_header_field(name: str) -> str:
    return name if name.isidentifier() else '"{}"'.format(name.replace('"', '""'))


def _detect_line_separator(spark: SparkSession, files: list[str]) -> str:
    """Detect the line separator from the header of the first non-empty file."""
    for file in sorted(files):
        folder, _, name = unquote(file).rpartition("/")
        if head := Folder(spark, folder).read_start(name, _MAX_HEADER_BYTES):
            return _LINE_SEPARATOR if head.partition(b"\n")[0].endswith(b"\r") else "\n"
    return _LINE_SEPARATOR


def _format_error_causes(error: Exception) -> str:
    """Join the messages in a JVM exception's cause chain, omitting stack traces."""
    messages = []
    cause = getattr(error, "java_exception", None)
    while cause is not None:
        messages.append(" ".join(str(cause.getMessage()).split()))
        cause = cause.getCause()
    return " <- ".join(messages) or str(error)
