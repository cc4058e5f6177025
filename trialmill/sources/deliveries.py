"""Read source files as numbered lines, CSV records or JSON documents.

The input is either a table with one whole file per row, or a folder.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    get,
    lit,
    lower,
    min_by,
    posexplode,
    size,
    transform,
    when,
)

from trialmill.functions import json_text
from trialmill.functions.csv_text import split_record
from trialmill.functions.text import (
    WHITE_SPACE,
    split_non_blank_lines,
    has_content,
    split_lines,
    strip,
    strip_byte_order_mark,
)
from trialmill.operators.keyed import lookup
from trialmill.operators.ordering import with_position
from trialmill.operators.reshape import with_column_computed_once
from trialmill.runtime import materialize
from trialmill.schema import FEEDS, LEGACY_DATE_FIELD, SAFETY, TRIALS, Feed
from trialmill.sources import filesystem
from trialmill.sources.large_files import LargeFiles

MAX_WHOLE_FILE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Deliveries:
    """The source files of one feed.

    ``files`` has ``file_id`` and ``file_text``; its other columns are passed through. ``large`` holds the files
    that are split across tasks. Which of the two holds a file affects only the query plan, not the result.
    """

    files: DataFrame
    large: LargeFiles | None = None

    @classmethod
    def from_table(
        cls, source_files: DataFrame, feed: Feed, keep: tuple[str, ...] = ()
    ) -> "Deliveries":
        """Select the files whose declared dataset and format match the feed. Supports batch and streaming input."""
        matches_feed = (col("dataset") == feed.name) & (
            lower("file_format") == feed.file_format
        )
        return cls(
            source_files.filter(matches_feed).select("file_id", *keep, "file_text")
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        feed: Feed,
        glob_pattern: str | None = None,
        max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> "Deliveries":
        """Recursively read the files in a folder that match ``glob_pattern``, numbering them in path order.

        The default pattern matches extensions that start with the feed's format. Zero-byte files are skipped.
        """
        extension_glob = "".join(
            f"[{letter}{letter.upper()}]" for letter in feed.file_format
        )
        paths = [folder] if filesystem.exists(spark, folder) else []

        def scan(source_format: str, **options: bool | str) -> DataFrame:
            reader = spark.read.options(
                recursiveFileLookup=True,
                pathGlobFilter=glob_pattern or f"*.{extension_glob}*",
                **options,
            )
            return reader.load(paths, source_format).withColumn(
                "path", col("_metadata.file_path")
            )

        def scan_blocks(**options: str) -> DataFrame:
            block_offset = col("_metadata.file_block_start").alias("block")
            return (
                scan("text", **options)
                .filter(file_size > max_whole_bytes)
                .select("path", block_offset, "value")
            )

        file_size = col("_metadata.file_size")
        listing = with_position(
            scan("binaryFile").select("path", "length"), ["path"], "file_id"
        )
        listing = listing.withColumn("file_id", col("file_id") + 1)
        small_files = lookup(
            scan("text", wholetext=True).filter(file_size <= max_whole_bytes),
            listing,
            ["path"],
        )
        files = small_files.select("file_id", col("value").alias("file_text"))
        if (large_listing := listing.filter(col("length") > max_whole_bytes)).isEmpty():
            return cls(files)
        return cls(
            files,
            LargeFiles(
                large_listing,
                scan_blocks(),
                scan_blocks(lineSep=",") if feed is SAFETY else None,
            ),
        )

    @property
    def max_lines_per_file(self) -> int:
        """Upper bound on lines per file: a string holds under 2 GiB, and object stores cap files at a few TiB."""
        return 2**31 if self.large is None else 10**12

    def file_ids(self) -> DataFrame:
        """Return the ``file_id`` of every file. The result may contain duplicates."""
        return self._with_large(
            self.files.select("file_id"), self.large and self.large.listing
        )

    def lines(self) -> DataFrame:
        """Return each non-blank ``line`` with its original ``line_no`` in the file."""
        return self._with_large(
            _explode_lines(self.files), self.large and self.large.lines
        )

    def headers(self) -> DataFrame:
        """Return the ``header`` fields of every non-empty CSV file."""
        first_line = get(
            split_non_blank_lines(strip_byte_order_mark(col("file_text"))), 0
        )
        headers = with_column_computed_once(
            self.files, "header", split_record(first_line)
        ).drop("file_text")
        return self._with_large(
            headers.filter(col("header").isNotNull()),
            self.large and self._large_headers(),
        )

    def csv_records(self) -> DataFrame:
        """Return each data ``line`` with its ``header`` and 1-based ``record_no``. Blank lines are not counted."""
        files = with_column_computed_once(
            self.files,
            "lines",
            split_non_blank_lines(strip_byte_order_mark(col("file_text"))),
        )
        records = files.withColumn("header", split_record(get("lines", 0))).select(
            "*", posexplode("lines").alias("record_no", "line")
        )
        records = records.drop("file_text", "lines").withColumn(
            "record_no", col("record_no").cast("bigint")
        )
        if self.large:
            large_records = lookup(
                self.large.lines, materialize(self._large_headers()), ["file_id"]
            )
            records = self._with_large(
                records, large_records.withColumn("record_no", col("filled_no") - 1)
            )
        return records.filter(col("record_no") > 0)

    def json_documents(self) -> DataFrame:
        """Return each ``document`` with its 1-based ``doc_no`` and its file's ``layout``: array, single or lines."""
        text, layout = col("file_text"), col("layout")
        files = with_column_computed_once(
            self.files, "frame", json_text.parse_wrapped(text, "string")
        ).withColumn(
            "layout",
            when(~json_text.is_single_value(col("frame"), text), "lines")
            .when(json_text.starts_with_array(text), "array")
            .otherwise("single"),
        )
        document_array = (
            when(layout == "array", json_text.array_elements(text))
            .when(layout == "single", array(json_text.to_single_line(text)))
            .otherwise(split_non_blank_lines(text))
        )
        documents = files.select(
            "*", posexplode(document_array).alias("doc_no", "document")
        ).drop("file_text", "frame")
        documents = documents.withColumn("doc_no", col("doc_no").cast("bigint") + 1)
        documents = self._with_large(
            documents, self.large and self.large.json_documents
        )
        return documents.withColumn("document", strip(col("document")))

    def _large_headers(self) -> DataFrame:
        line = strip_byte_order_mark(col("line"))
        header_candidates = self.large.lines.filter(
            (col("filled_no") <= 2) & has_content(line)
        )
        return header_candidates.groupBy("file_id").agg(
            split_record(min_by(line, "filled_no")).alias("header")
        )

    @staticmethod
    def _with_large(df: DataFrame, large_df: DataFrame | None) -> DataFrame:
        return df if large_df is None else df.union(large_df.select(*df.columns))


def _explode_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        "*", posexplode(split_lines(col("file_text"))).alias("line_no", "line")
    )
    numbered_lines = lines.drop("file_text").withColumn(
        "line_no", col("line_no").cast("bigint") + 1
    )
    return numbered_lines.filter(has_content(col("line")))


def classify_files(source_files: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``status``: unknown_dataset, wrong_format, empty or ok."""
    dataset = col("dataset")
    text = col("file_text")
    required_format = coalesce(
        *(when(dataset == feed.name, feed.file_format) for feed in FEEDS.values())
    )
    whitespace = f"[{WHITE_SPACE}]*+"
    is_empty_json = text.rlike(rf"^{whitespace}(?:\[{whitespace}\]{whitespace})?\z")
    status = (
        when(required_format.isNull(), "unknown_dataset")
        .when(lower("file_format") != required_format, "wrong_format")
        .when((dataset == TRIALS.name) & (col("line_count") < 2), "empty")
        .when((dataset == SAFETY.name) & is_empty_json, "empty")
        .otherwise("ok")
    )
    return source_files.withColumn(
        "line_count", size(split_non_blank_lines(text)).cast("bigint")
    ).withColumn("status", status)


def detect_header_drift(deliveries: Deliveries) -> DataFrame:
    """Report missing, extra, reordered and legacy columns in each trial file's header."""
    expected_header = lit(list(TRIALS.fields.values()))
    date_field = TRIALS.fields["enrolled_date"]
    uses_legacy_date = array_contains("header", LEGACY_DATE_FIELD) & ~array_contains(
        "header", date_field
    )
    normalized_header = transform(
        "header",
        lambda name: when(
            uses_legacy_date & (name == LEGACY_DATE_FIELD), date_field
        ).otherwise(name),
    )
    return (
        deliveries.headers()
        .withColumn("names", normalized_header)
        .select(
            "file_id",
            uses_legacy_date.alias("uses_legacy_date"),
            array_except(expected_header, "names").alias("missing_columns"),
            F.filter(
                "names", lambda name: ~array_contains(expected_header, name)
            ).alias("extra_columns"),
            (
                array_intersect("names", expected_header)
                != array_intersect(expected_header, "names")
            ).alias("reordered"),
        )
    )
