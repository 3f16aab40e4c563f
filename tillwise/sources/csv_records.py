"""Split a directory of CSV files into records, reading large files in parallel.

Quoted fields may contain line breaks, so Spark's multiline CSV reader assigns each file to a single
task. This module reads files as plain text in input splits instead. Only a line with an odd number of
quotes can open or close a multiline record. These few lines are paired, including across splits, and
only the lines they span are shuffled. An unterminated quote corrupts only its own line.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.frames import broadcast_if_small
from tillwise.sources.arrivals import build_file_stream_reader
from tillwise.sources.deliveries import InputFiles
from tillwise.sources.workspace import materialize

_QUOTED_TEXT = '(?:[^"]++|"")*+'
FIELD_PATTERN = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
RECORD_PATTERN = rf"^{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
_MULTILINE_START_PATTERN = rf'^(?:{FIELD_PATTERN},)*+"{_QUOTED_TEXT}\z'
_MULTILINE_END_PATTERN = rf'^{_QUOTED_TEXT}"(?:,{FIELD_PATTERN})*+\r?\z'
_MULTILINE_CONTINUATION_PATTERN = (
    rf'^{_QUOTED_TEXT}(?:",(?:{FIELD_PATTERN},)*+"{_QUOTED_TEXT})?\z'
)

_SPLIT_KEY = ["file_name", "split"]
_LINE_KEY = ["file_name", "line_no"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at `path` as records. See `InputFiles` for file naming and `assemble_records` for columns."""
    return assemble_records(
        _with_file_metadata(spark.read.text(path, lineSep="\n"), path)
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of CSV files as they arrive at `path`. Each micro-batch contains whole files."""
    return _with_file_metadata(
        build_file_stream_reader(spark, {"value": "string"}).text(path, lineSep="\n"),
        path,
    )


def _with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    file_name = InputFiles(text_df.sparkSession, path).file_name()
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines, given in read order, into `file_name`, `record_text` and `record_no` (first line number)."""
    numbered = _number_lines(
        materialize(lines.withColumn("place", F.monotonically_increasing_id()))
    )
    span_line_no = F.explode(F.sequence("record_no", "last_line_no")).alias("line_no")
    spans = broadcast_if_small(
        _find_multiline_spans(numbered).select("file_name", "record_no", span_line_no)
    )
    single_lines = numbered.join(spans, _LINE_KEY, "left_anti").select(
        *_LINE_KEY, "line"
    )
    records = _concat_span_lines(numbered.join(spans, _LINE_KEY)).union(single_lines)
    text = F.col("record_text")
    without_trailing_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records.withColumn("record_text", without_trailing_cr)


def _concat_span_lines(span_lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each span into one record.

    An invalid continuation line means two unrelated unmatched quotes were paired, so each line of
    that span becomes its own record.
    """
    span_window = Window.partitionBy("file_name", "record_no")
    line_no = F.col("line_no")
    is_valid_line = line_no.isin(
        F.col("record_no"), F.max(line_no).over(span_window)
    ) | F.col("line").rlike(_MULTILINE_CONTINUATION_PATTERN)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        span_lines.withColumn("fits", is_valid_line)
        .withColumn(
            "record_no",
            F.when(F.every("fits").over(span_window), F.col("record_no")).otherwise(
                line_no
            ),
        )
        .groupBy("file_name", "record_no")
        .agg(F.array_join(sorted_lines, "\n").alias("record_text"))
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Assign zero-based line numbers per file, offsetting each split by the line count of the preceding splits."""
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        F.min("place").alias("first_place"), F.count("*").alias("length")
    )
    lines_before = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("length")
    offsets = splits.select(
        *_SPLIT_KEY, (lines_before - F.col("first_place")).alias("shift")
    )
    lines_with_offsets = lines.join(broadcast_if_small(offsets), _SPLIT_KEY)
    return lines_with_offsets.select(
        *_SPLIT_KEY, (F.col("place") + F.col("shift")).alias("line_no"), "line"
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Find the first (`record_no`) and last line number of every multiline record.

    A marker is a line with an odd number of quotes. Most markers can only open or only close a record,
    which determines whether a record is open after them. An ambiguous marker, which could do either,
    toggles that state. The state after the n-th marker is therefore (n + phase) mod 2, where phase
    comes from the latest unambiguous marker. It is computed within each split and propagated across
    splits through one summary row per split.
    """
    markers = _find_quote_markers(lines)
    is_open = (F.col("nth") + F.coalesce("phase", "entry_phase")) % 2 == 1
    next_marker = F.coalesce("next_mark", "mark_beyond")
    return (
        markers.join(_resolve_split_boundaries(markers), _SPLIT_KEY)
        .filter(is_open & next_marker["closes"])
        .select(
            "file_name",
            F.col("line_no").alias("record_no"),
            next_marker["line_no"].alias("last_line_no"),
        )
    )


def _find_quote_markers(lines: DataFrame) -> DataFrame:
    """Return each quote marker with its ordinal, next marker and `phase` (if known), all within its own split."""
    line = F.col("line")
    can_open = F.col("opens")
    can_close = F.col("closes")
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    known_phase = F.when(~(can_open & can_close), F.col("nth") + can_open.cast("int"))
    return (
        lines.filter(line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1))
        .withColumns(
            {
                "opens": line.rlike(_MULTILINE_START_PATTERN),
                "closes": line.rlike(_MULTILINE_END_PATTERN),
            }
        )
        .withColumn("mark", F.struct("line_no", "closes"))
        .withColumns(
            {
                "nth": F.row_number().over(split_window),
                "next_mark": F.lead("mark").over(split_window),
            }
        )
        .withColumn("phase", F.last(known_phase, ignorenulls=True).over(split_window))
    )


def _resolve_split_boundaries(markers: DataFrame) -> DataFrame:
    """For each split, return the phase carried over from preceding splits and the first marker after the split."""
    file_window = Window.partitionBy("file_name").orderBy("split")
    markers_before = F.col("marks_before")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_phase = F.coalesce(
        F.last(F.col("phase") + markers_before, ignorenulls=True).over(
            preceding_window
        ),
        F.lit(0),
    )
    return (
        markers.groupBy(*_SPLIT_KEY)
        .agg(
            F.max("nth").alias("marks"),
            F.max_by("phase", "nth").alias("phase"),
            F.min("mark").alias("first_mark"),
        )
        .withColumn("marks_before", F.sum("marks").over(file_window) - F.col("marks"))
        .withColumns(
            {
                "entry_phase": carried_phase + markers_before,
                "mark_beyond": F.lead("first_mark").over(file_window),
            }
        )
        .select(*_SPLIT_KEY, "entry_phase", "mark_beyond")
    )
