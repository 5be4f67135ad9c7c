"""Read and write the meal log as a directory of UTF-8 CSV files with headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealspark.distributed.workspace import materialize
from mealspark.functions.times import TIME_FORMAT, parse_time
from mealspark.schemas import MEAL_LOG, STRING, TIME, record
from mealspark.sources.inputs import MAX_BYTES_PER_BATCH
from mealspark.sources.loads import LoadTable
from mealspark.sources.log_records import FIELD_PATTERN, HEADER_COLUMNS, read_records
from mealspark.sources.tables import overwrite_directory

REJECTED_RECORDS = record(file_name=STRING, reject_reason=STRING, raw_line=STRING)

# Use RFC 4180 quoting and preserve whitespace. User IDs are free text and may contain line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
}
# Multiline CSV files are not splittable (one task reads each file), so limit them to about 100 MB.
_ROWS_PER_FILE = 1_000_000
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_DOUBLE_PATTERN = r"\A(NaN|-?(Infinity|[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?))\z"


def write_meal_log(meals: DataFrame, folder: str, replace: bool = False) -> None:
    """Append ``meals`` to the log as new files, or overwrite the log if ``replace`` is set."""
    writer = (
        meals.to(MEAL_LOG)
        .toDF(*HEADER_COLUMNS)
        .write.options(**_CSV_OPTIONS)
        .option("maxRecordsPerFile", _ROWS_PER_FILE)
    )
    if replace:
        overwrite_directory(
            meals.sparkSession, folder, writer.csv, lambda name: name.endswith(".csv")
        )
    else:
        writer.mode("append").csv(folder)


def list_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each log file."""
    return spark.read.format("binaryFile").load(folder).select("path")


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream that emits the ``path`` of each file in ``folder`` once. New log rows must arrive in new files."""
    reader = spark.readStream.format("binaryFile").option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.schema(_FILE_LISTING_SCHEMA).load(folder).select("path")


def _parse_field(field: Column) -> Column:
    """Unquote and unescape a CSV field. An unquoted empty field becomes null."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def _validate_records(
    records: DataFrame, number_pattern: str, keep_empty_text: bool
) -> DataFrame:
    """Parse and validate records by regex, since Spark's CSV parser accepts stray quotes and gives no failure reason."""
    text_columns = {
        name: F.get("fields", F.col(f"{header}_at"))
        for name, header in zip(MEAL_LOG.names, HEADER_COLUMNS)
    }
    normalized_columns = {
        name: F.nullif(value, F.lit("")) for name, value in text_columns.items()
    }
    time_text = normalized_columns["meal_time"]
    plate_text = normalized_columns["plate_diameter_cm"]
    typed_columns = {
        "meal_time": parse_time(time_text),
        "plate_diameter_cm": plate_text.try_cast("double"),
    }
    output_columns = (
        text_columns if keep_empty_text else normalized_columns
    ) | typed_columns
    terminated_line = F.concat("line", F.lit(","))
    fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(f"({FIELD_PATTERN}),")),
        _parse_field,
    )
    reject_reason = (
        F.when(F.col("n_fields").isNull(), "no_header")
        .when(~F.array_size("fields").eqNullSafe(F.col("n_fields")), "bad_fields")
        .when(time_text.isNotNull() & typed_columns["meal_time"].isNull(), "bad_time")
        .when(~plate_text.rlike(number_pattern), "bad_plate")
    )
    is_valid = F.col("reject_reason").isNull()
    return (
        records.withColumn(
            "fields",
            F.when(terminated_line.rlike(rf"\A(?:(?:{FIELD_PATTERN}),)++\z"), fields),
        )
        .withColumn("reject_reason", reject_reason)
        .select(
            "file_name",
            *(
                F.when(is_valid, value).alias(name)
                for name, value in output_columns.items()
            ),
            "reject_reason",
            F.when(~is_valid, F.col("line")).alias("raw_line"),
        )
    )


def parse_log_files(files: DataFrame) -> DataFrame:
    """Parse the log files at ``path`` into typed values, or ``reject_reason`` and ``raw_line`` for invalid records.

    Columns are resolved by name from each file's header, so any order and extra columns are allowed. The output of
    :func:`write_meal_log` round-trips unchanged.
    """
    return _validate_records(read_records(files), _DOUBLE_PATTERN, keep_empty_text=True)


def quarantine_rejected(
    parsed_df: DataFrame, quarantine: str, load_id: str | None = None
) -> DataFrame:
    """Append rejected records to the ``quarantine`` table and return the valid log rows."""
    rejected_df = parsed_df.filter(F.col("reject_reason").isNotNull())
    if not rejected_df.isEmpty():
        LoadTable(parsed_df.sparkSession, quarantine, REJECTED_RECORDS).append(
            rejected_df, load_id
        )
    return parsed_df.filter(F.col("reject_reason").isNull()).select(*MEAL_LOG.names)


def read_meal_log(
    spark: SparkSession,
    folder: str,
    quarantine: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Read the meal log. Malformed records go to the ``quarantine`` table, or raise ``ValueError`` if none is given."""
    parsed_df = materialize(parse_log_files(list_log_files(spark, folder)), "meal-log")
    if quarantine:
        return quarantine_rejected(parsed_df, quarantine, load_id)
    if rejected_row := parsed_df.filter(F.col("reject_reason").isNotNull()).first():
        raise ValueError(
            f"{rejected_row.file_name}: malformed record ({rejected_row.reject_reason}): {rejected_row.raw_line:.99}"
        )
    return parsed_df.select(*MEAL_LOG.names)


def infer_meal_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the meal log with schema inference and no validation, for exploring unfamiliar files.

    All files must have the same header.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    # Schema inference would interpret the wall-clock times as instants in the session time zone.
    schema = (
        reader.csv(folder, inferSchema=True)
        .withColumn("timestamp", F.lit(None).cast(TIME))
        .schema
    )
    return (
        reader.schema(schema).csv(folder).select(*HEADER_COLUMNS).toDF(*MEAL_LOG.names)
    )


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the files in ``folder`` as ``file_name`` and ``line_text``."""
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    lines = spark.read.text(folder, lineSep="\n")
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line_text"))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse the log line by line, so a file of any size can be read in parallel. Stricter than :func:`parse_log_files`.

    Each line must be one record, with columns in the standard order and the plate diameter as a plain decimal. Empty
    strings become null. Blank lines and header lines are skipped wherever they appear.
    """
    layout = {
        "n_fields": F.lit(len(HEADER_COLUMNS)),
        **{f"{name}_at": F.lit(index) for index, name in enumerate(HEADER_COLUMNS)},
    }
    records = lines.select(
        "file_name", F.regexp_replace("line_text", r"\r\z", "").alias("line")
    )
    records = records.filter(
        ~F.col("line").isin("", ",".join(HEADER_COLUMNS))
    ).withColumns(layout)
    return _validate_records(records, _DECIMAL_PATTERN, keep_empty_text=False)
