"""Read CSV deliveries from a single file or a landing directory.

Within a directory, a delivery is either a file or a subdirectory of part files that form one large file in
name order. Deliveries are read and archived as *records* with the schema
``(file_name, record_no, record_text)``. The record with the lowest number is the header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.csv_text import (
    ends_inside_quotes,
    has_unpaired_quote,
    starts_inside_quotes,
)
from salescast.runtime import materialize, materialize_partitions, new_scratch_path
from salescast.sources.filesystem import SharedPath, escape_glob
from salescast.sources.inputs import UNLIMITED_FILE_AGE

# Quotes spanning more lines than this are treated as unmatched, and the lines between them are rejected individually.
MAX_RECORD_LINES = 10_000

_BLOCK_KEY = ["part", "block"]
_LINE_KEY = ["file_name", "line_no"]
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List ``(path, modified_at, size_bytes)`` for the file ``source`` or all files under it, without reading them."""
    _require_source(spark, source)
    files = spark.read.format("binaryFile").load(
        escape_glob(source), recursiveFileLookup=True
    )
    return files.selectExpr(
        "path", "modificationTime AS modified_at", "length AS size_bytes"
    )


def read_records(
    spark: SparkSession,
    source: str,
    entries: Sequence[str] | None = None,
    unread_header: bool = False,
) -> DataFrame:
    """Read records from the file or directory ``source``, optionally limited to the given directory ``entries``.

    Spark's multiline CSV mode reads each file in a single task. Here files are instead read as splittable text,
    scanned once and materialized once. Only the lines of multiline records are shuffled, in order to reassemble
    them. ``record_no`` is the zero-based number of a record's first line. With ``unread_header``, an unmatched quote
    in the first line does not affect the records.
    """
    _require_source(spark, source)
    paths = [
        escape_glob(path)
        for path in (
            [source] if entries is None else (f"{source}/{x}" for x in entries)
        )
    ]
    text = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    part_path = F.col("_metadata.file_path")
    line = F.col("value")
    lines = text.select(
        part_path.alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        line.alias("line"),
        (
            has_unpaired_quote(line)
            & (ends_inside_quotes(line) | starts_inside_quotes(line))
        ).alias("is_edge"),
    )
    file_name = _delivery_name(
        _percent_decoded(_folder_entry(spark, source, F.col("part")))
    )
    # Partition by is_edge so that pairing and joining boundary lines does not scan the other lines.
    observation = Observation()
    partitioned = materialize_partitions(
        lines.observe(observation, F.count_if("is_edge").alias("edges")), "is_edge"
    )
    numbered = _number_lines(partitioned, file_name)
    if observation.get["edges"]:
        records = _merge_multiline_records(
            numbered, _find_quoted_spans(numbered.filter("is_edge"), unread_header)
        )
    else:
        records = _lines_to_records(numbered)

    record = F.col("record_text")
    without_trailing_cr = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return records.withColumn("record_text", without_trailing_cr)


def stream_arrivals(spark: SparkSession, folder: str, batch_files: int) -> DataFrame:
    """Stream the directory ``entry`` and delivery ``file_name`` of each file that arrives in ``folder``."""
    _require_source(spark, folder)
    files = spark.readStream.load(
        folder,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        maxFilesPerTrigger=batch_files,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    entry = _folder_entry(spark, folder, F.col("path"))
    return files.select(entry.alias("entry"), _delivery_name(entry).alias("file_name"))


def restore_files(records: DataFrame) -> str:
    """Write archived ``records`` as deliveries to a new landing directory and return its path.

    Records are range-partitioned evenly across tasks, so a very large file is written as multiple part files.
    """
    landing_dir = new_scratch_path(records.sparkSession)
    sorted_records = records.orderBy("file_name", "record_no").select(
        "file_name", "record_text"
    )
    sorted_records.write.partitionBy("file_name").text(landing_dir, lineSep="\n")
    return landing_dir


def _folder_entry(spark: SparkSession, folder: str, uri: Column) -> Column:
    """Return the top-level entry of ``folder`` that ``uri`` belongs to, or the file name if ``folder`` is that file."""
    depth = len(
        [
            segment
            for segment in SharedPath(spark, folder).qualified().split("/")
            if segment
        ]
    )
    segments = F.split(uri, "/+")
    return F.coalesce(F.get(segments, depth), F.element_at(segments, -1))


def _delivery_name(entry: Column) -> Column:
    """Extract the delivery name from a directory entry. Restored deliveries use ``file_name=<escaped name>``."""
    partition_value = _percent_decoded(F.substr(entry, F.lit(len("file_name=") + 1)))
    return F.when(entry.startswith("file_name="), partition_value).otherwise(entry)


def _percent_decoded(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _require_source(spark: SparkSession, source: str) -> None:
    if not SharedPath(spark, source).exists():
        raise FileNotFoundError(f"The source {source} does not exist")


def _number_lines(lines: DataFrame, file_name: Column) -> DataFrame:
    """Add ``file_name``, ``line_no`` and the block offsets ``first_line`` and ``first_edge`` to each line.

    A boundary line (``is_edge``) is one that could start or end a multiline record. Positions are consecutive within
    a block, so a per-block offset converts them to line numbers and the window only runs over block aggregates.
    """
    prev_blocks = (
        Window.partitionBy("file_name")
        .orderBy(F.length("part"), *_BLOCK_KEY)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    block_stats = lines.groupBy(_BLOCK_KEY).agg(
        file_name.alias("file_name"),
        F.min("position").alias("first_position"),
        F.count("*").alias("lines"),
        F.count_if("is_edge").alias("edges"),
    )
    block_offsets = block_stats.select(
        *_BLOCK_KEY,
        "file_name",
        "first_position",
        F.coalesce(F.sum("lines").over(prev_blocks), F.lit(0)).alias("first_line"),
        F.coalesce(F.sum("edges").over(prev_blocks), F.lit(0)).alias("first_edge"),
    )
    return lines.join(materialize(block_offsets), _BLOCK_KEY).selectExpr(
        "file_name",
        "first_line + position - first_position AS line_no",
        "line",
        "is_edge",
        "first_line",
        "first_edge",
    )


def _find_quoted_spans(boundaries: DataFrame, unread_header: bool) -> DataFrame:
    """Pair each line that closes a quoted field with the previous boundary line, if that line left a field open.

    A boundary line that can only open or only close a field determines the quote state regardless of earlier lines,
    so an unmatched quote has no effect past the next such line. Ambiguous lines toggle the state, using the parity
    (``phase``) set by the last unambiguous one. Windows run per block, with state carried over from previous blocks.
    """
    block_key = ["file_name", "first_line"]
    block_window = Window.partitionBy(block_key).orderBy("line_no")
    prev_blocks = (
        Window.partitionBy("file_name")
        .orderBy("first_line")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    can_open = F.col("opens")
    can_close = F.col("closes")
    edge_no = F.col("edge_no")
    is_open_after = F.when(F.lit(unread_header) & (F.col("line_no") == 0), False).when(
        can_open != can_close, can_open
    )

    numbered = (
        boundaries.withColumns(
            {
                "opens": ends_inside_quotes(F.col("line")),
                "closes": starts_inside_quotes(F.col("line")),
            }
        )
        .withColumn("edge_no", F.col("first_edge") + F.row_number().over(block_window))
        .withColumn("phase", (edge_no + is_open_after.cast("int")) % 2)
    )
    last_parity = F.max_by("phase", F.when(F.isnotnull("phase"), edge_no))
    carryover = (
        numbered.groupBy(block_key)
        .agg(F.max("line_no").alias("line_no"), last_parity.alias("phase"))
        .select(
            *block_key,
            F.max("line_no").over(prev_blocks).alias("carried_line"),
            F.last("phase", True).over(prev_blocks).alias("carried_phase"),
        )
    )
    parity = F.coalesce(
        F.last("phase", True).over(block_window.rowsBetween(*_PRECEDING_ROWS)),
        "carried_phase",
        F.lit(0),
    )
    start_line = F.coalesce(F.lag("line_no").over(block_window), "carried_line")
    paired = numbered.join(carryover, block_key).withColumns(
        {"record_no": start_line, "is_open": (edge_no + parity) % 2 == 0}
    )
    ends_header = F.lit(unread_header) & (F.col("record_no") == 0) & ~can_open
    within_line_limit = F.col("line_no") - F.col("record_no") < MAX_RECORD_LINES
    spans = paired.filter(
        can_close & (F.col("is_open") | ends_header) & within_line_limit
    )
    return materialize(
        spans.selectExpr("file_name", "record_no", "line_no AS last_line")
    )


def _merge_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Convert numbered lines to records, concatenating the lines of each span.

    Non-boundary lines are joined only against the interior line numbers of records with three or more lines. This is
    a broadcast join as long as that set is small.
    """
    endpoints = spans.withColumn(
        "line_no", F.explode(F.array("record_no", "last_line"))
    )
    long_spans = spans.filter("last_line > record_no + 1")
    boundaries = lines.filter("is_edge")
    regular = lines.filter("NOT is_edge")

    fragments = boundaries.join(endpoints, _LINE_KEY, "left")
    if not long_spans.isEmpty():
        inner = materialize(
            long_spans.selectExpr(
                "*", "explode(sequence(record_no + 1, last_line - 1)) AS line_no"
            )
        )
        fragments = fragments.unionByName(regular.join(inner, _LINE_KEY))
        regular = regular.join(inner, _LINE_KEY, "left_anti")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    by_record = fragments.groupBy(
        "file_name", F.coalesce("record_no", "line_no").alias("record_no")
    )
    merged_records = materialize(
        by_record.agg(F.array_join(sorted_lines["line"], "\n").alias("record_text"))
    )
    return _lines_to_records(regular).unionByName(merged_records)


def _lines_to_records(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("file_name", "line_no AS record_no", "line AS record_text")
