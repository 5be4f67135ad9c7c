"""Split CSV log files into records so that a malformed record does not corrupt the others.

Quoted fields may contain line breaks, so in Spark's CSV reader one unclosed quote consumes the rest of the file. That
reader also binds columns by position. Here each record carries the column positions from its header. A file with one
layout and one record per line is read in parallel splits. Any other file is read sequentially by a single task, which
joins lines only when the result is a well-formed record.
"""

import io
import re
from collections import deque
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from mealspark.distributed.python_tasks import map_batches
from mealspark.distributed.workspace import materialize
from mealspark.schemas import INT, STRING, record
from mealspark.sources.folders import resolve_filesystem
from mealspark.sources.tables import create_empty_df, create_local_df

HEADER_COLUMNS = ("image_id", "user_id", "timestamp", "image_path", "plate_diameter_cm")
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'

_ENDS_WITHIN_QUOTES = re.compile(rf'(?:(?:{FIELD_PATTERN}),)*+"(?:[^"]++|"")*+')
_FIELD_AND_COMMA = re.compile(rf"(?:{FIELD_PATTERN}),")
_ALL_FIELDS = re.compile(rf"(?:(?:{FIELD_PATTERN}),)++")
_HEADER_STRIP_CHARS = '"\ufeff '
# Compressed files must be read from the start, and Spark's readers cannot open file names containing a colon.
_UNSPLITTABLE = re.compile(r"(\.(gz|bz2|lz4|zst)|:[^/]*)\Z")
_WILDCARD = re.compile(r"[\\*?\[\]{}]")
# A quote that is still open after this many characters is treated as unclosed.
_MAX_LOOKAHEAD = 2**24
_RECORDS_PER_BATCH = 8192
_RECORDS_SCHEMA = record(
    file_name=STRING,
    line=STRING,
    n_fields=INT,
    **{f"{name}_at": INT for name in HEADER_COLUMNS},
)


def _strip_line_ending(text: str) -> str:
    return text.removesuffix("\n").removesuffix("\r")


def _parse_header_layout(line: str) -> tuple[int, ...] | None:
    """Return the header's field count and the position of each log column, or None if the line is not a header."""
    names = [
        field[:-1].strip(_HEADER_STRIP_CHARS)
        for field in _FIELD_AND_COMMA.findall(f"{line},")
    ]
    return (
        (len(names), *map(names.index, HEADER_COLUMNS))
        if set(HEADER_COLUMNS) <= set(names)
        else None
    )


def _has_field_count(text: str, n_fields: int | None) -> bool:
    return (
        bool(_ALL_FIELDS.fullmatch(f"{text},"))
        and len(_FIELD_AND_COMMA.findall(f"{text},")) == n_fields
    )


def _split_records(lines: Iterator[str]) -> Iterator[tuple]:
    """Yield each record with the layout of the most recent header, skipping headers and blank lines."""
    pushback_buffer = deque()
    layout = (None,) * (1 + len(HEADER_COLUMNS))

    def read_next_line() -> str:
        return pushback_buffer.popleft() if pushback_buffer else next(lines, "")

    while line := read_next_line():
        if '"' in line and _ENDS_WITHIN_QUOTES.fullmatch(line):
            lookahead_lines, lookahead_length = [], 0
            while lookahead_length < _MAX_LOOKAHEAD and (next_line := read_next_line()):
                lookahead_lines.append(next_line)
                lookahead_length += len(next_line)
                if not _ENDS_WITHIN_QUOTES.fullmatch(f'"{next_line}'):
                    break
            if _has_field_count(
                _strip_line_ending(multiline_record := line + "".join(lookahead_lines)),
                layout[0],
            ):
                line = multiline_record
            else:
                pushback_buffer.extendleft(reversed(lookahead_lines))
        line = _strip_line_ending(line)
        if HEADER_COLUMNS[-1] in line and (header_layout := _parse_header_layout(line)):
            layout = header_layout
        elif line:
            yield line, *layout


def _read_file(path: str) -> Iterator[tuple]:
    file_system, fs_path = resolve_filesystem(quote(path, safe="/:@"))
    file_name = path.rpartition("/")[2]
    with io.TextIOWrapper(
        file_system.open_input_stream(fs_path), "utf-8", "replace", newline="\n"
    ) as lines:
        yield from ((file_name, *fields) for fields in _split_records(lines))


def _read_files_sequentially(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read records from files of any layout, processing each file in a single task."""
    row_type = pa.struct(to_arrow_schema(_RECORDS_SCHEMA))

    def read_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            row
            for batch in batches
            for path in batch["path"].to_pylist()
            for row in _read_file(path)
        )
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    files_df = create_local_df(
        spark, ({"path": path} for path in paths), record(path=STRING)
    )
    return map_batches(files_df, read_record_batches, _RECORDS_SCHEMA)


def _header_layout_column(line: Column) -> Column:
    """Return the struct column equivalent of :func:`_parse_header_layout`, which is null for non-header lines."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    names = F.transform(
        fields, lambda field: F.btrim(field, F.lit(_HEADER_STRIP_CHARS))
    )
    is_header = line.contains(HEADER_COLUMNS[-1]) & (
        F.size(F.array_except(F.lit(list(HEADER_COLUMNS)), names)) == 0
    )
    positions = (
        (F.array_position(names, name) - 1).cast("int").alias(f"{name}_at")
        for name in HEADER_COLUMNS
    )
    return F.when(is_header, F.struct(F.size(names).alias("n_fields"), *positions))


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each non-empty ``line`` with its file's ``uri`` and the byte offset of its split."""
    escaped_paths = [_WILDCARD.sub(r"\\\g<0>", path) for path in paths]
    lines_df = spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace(F.make_valid_utf8("value"), r"\r\z", "").alias("line"),
    )
    return lines_df.where(F.col("line") != "")


def _infer_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Infer each file's ``layout``; null unless it has a leading header, one layout and no line with an open quote."""
    line, layout = F.col("line"), F.col("layout")
    position = F.when(F.col("split_start") == 0, F.monotonically_increasing_id())
    is_splittable = (
        (F.min(F.when(layout.isNotNull(), F.col("position"))) == F.min("position"))
        & (F.size(F.collect_set(layout)) == 1)
        & ~F.bool_or(
            line.contains('"') & line.rlike(rf"\A{_ENDS_WITHIN_QUOTES.pattern}\z")
        )
    )
    return (
        lines_df.withColumns(
            {"position": position, "layout": _header_layout_column(line)}
        )
        .groupBy("uri")
        .agg(F.when(is_splittable, F.get(F.collect_set(layout), 0)).alias("layout"))
        .withColumn(
            "path", F.url_decode(F.replace(F.col("uri"), F.lit("+"), F.lit("%2B")))
        )
    )


def read_records(files_df: DataFrame) -> DataFrame:
    """Read the files in the ``path`` column into ``file_name``, ``line``, ``n_fields`` and each ``<column>_at``.

    ``n_fields`` and ``<column>_at`` are null for records with no preceding header. The files are scanned eagerly to
    infer their layouts, so streaming jobs must call this per micro-batch.
    """
    spark = files_df.sparkSession
    splittable_paths = []
    sequential_paths = []
    for (path,) in files_df.select("path").collect():
        (sequential_paths if _UNSPLITTABLE.search(path) else splittable_paths).append(
            path
        )
    records_df = create_empty_df(spark, _RECORDS_SCHEMA)
    if splittable_paths:
        lines_df = _read_lines(spark, splittable_paths)
        layouts_df = materialize(_infer_file_layouts(lines_df), "log-layouts")
        sequential_paths += [
            path
            for (path,) in layouts_df.where(F.col("layout").isNull())
            .select("path")
            .collect()
        ]
        splittable_files_df = layouts_df.where(F.col("layout").isNotNull()).withColumn(
            "file_name", F.substring_index("path", "/", -1)
        )
        data_lines_df = lines_df.where(_header_layout_column(F.col("line")).isNull())
        records_df = data_lines_df.join(F.broadcast(splittable_files_df), "uri").select(
            "file_name", "line", "layout.*"
        )
    return (
        records_df.unionByName(_read_files_sequentially(spark, sequential_paths))
        if sequential_paths
        else records_df
    )
