"""Read large delivered files in parallel, producing the same lines and documents as a whole-file read.

Lines are numbered within each block, then offset by the line counts of preceding blocks. A JSON array may have no
line breaks, so it is split on commas into pieces. Running counts of quotes and brackets then identify which commas
separate its top-level elements.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    first,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    translate,
    when,
)

from trialmill.functions import json_text
from trialmill.functions.text import BYTE_ORDER_MARK, has_content
from trialmill.operators.keyed import lookup
from trialmill.operators.reshape import with_column_computed_once
from trialmill.runtime import materialize

PIECES_PER_RUN = 32_768
PIECES_PER_TASK = 500_000

# A run is a group of consecutive pieces within one file block.
_RUN_KEYS = ["file_id", "block", "run"]
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# JSON strings cannot contain raw line breaks, so a match marks a boundary between two values in any context.
_ADJACENT_VALUES_PATTERN = r'[\]}"\w][ \t]*+[\r\n]\s*+[\[{"\w]'
_INVALID_JSON_TOKEN_PATTERN = r"[^\s\[\]{}:0-9E+.truefalsn-]|[\]}]\s*+[\[{]"


def _sum_preceding_blocks(size: Column) -> Column:
    return F.sum(size).over(Window.partitionBy("path").orderBy("block")) - size


def _estimate_sort_tasks(pieces: DataFrame) -> int:
    """Estimate sort tasks for materialized pieces by row count, since compressed size poorly predicts memory use."""
    return max(
        pieces.count() // PIECES_PER_TASK + 1,
        pieces.sparkSession.sparkContext.defaultParallelism,
    )


def _with_sum_before(pieces: DataFrame, value: str, name: str) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each file as ``name``. Each task sorts only a few runs."""
    pieces = materialize(pieces)
    run_total = F.sum(value)
    run_offset = (
        F.sum(run_total).over(Window.partitionBy("file_id").orderBy("block", "run"))
        - run_total
    )
    offsets_df = materialize(pieces.groupBy(*_RUN_KEYS).agg(run_offset.alias(name)))
    num_partitions = _estimate_sort_tasks(pieces)
    cumulative_window = (
        Window.partitionBy(*_RUN_KEYS)
        .orderBy("piece_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = pieces.repartition(num_partitions, *_RUN_KEYS).join(
        offsets_df.repartition(num_partitions, *_RUN_KEYS), _RUN_KEYS
    )
    return joined_df.withColumn(
        name, col(name) + F.sum(value).over(cumulative_window) - col(value)
    )


def _count_characters(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _with_json_structure(pieces: DataFrame) -> DataFrame:
    """Add each piece's change in nesting depth (``step``) and, if the file is an array, its ``element`` index."""
    without_escapes = regexp_replace("value", r"\\.", "")
    pieces = pieces.withColumns(
        {
            "piece_no": monotonically_increasing_id(),
            "quotes": _count_characters(without_escapes, '"'),
        }
    )
    pieces = pieces.withColumn(
        "run", col("piece_no") - col("piece_no") % PIECES_PER_RUN
    )
    pieces = _with_sum_before(pieces, "quotes", "quotes_before")
    with_opening_quote = when(
        col("quotes_before") % 2 == 1, concat(lit('"'), without_escapes)
    ).otherwise(without_escapes)
    pieces = with_column_computed_once(
        pieces, "bare", regexp_replace(with_opening_quote, '"[^"]*+"?', "")
    )
    without_strings = col("bare")
    pieces = pieces.withColumns(
        {
            "step": _count_characters(without_strings, "[{")
            - _count_characters(without_strings, "]}"),
            "broken": without_strings.rlike(_INVALID_JSON_TOKEN_PATTERN),
        }
    )
    pieces = _with_sum_before(pieces.drop("bare"), "step", "depth")
    is_element_end = (col("depth") + col("step") == 1) & (
        (col("quotes_before") + col("quotes")) % 2 == 0
    )
    return materialize(
        _with_sum_before(
            pieces.withColumn("last", is_element_end.cast("int")), "last", "element"
        )
    )


def _assemble_json_documents(pieces: DataFrame) -> DataFrame:
    """Reassemble documents, treating each file as a single JSON value. That holds if all its documents are ``valid``."""
    pieces = _with_json_structure(pieces)
    sort_key = struct("block", "piece_no")
    # Using a numeric min_by key instead of a struct avoids sorting the pieces.
    first_block_piece_no = when(col("block") == 0, col("piece_no"))
    file_stats_df = pieces.groupBy("file_id").agg(
        min_by(json_text.starts_with_array(col("value")), first_block_piece_no).alias(
            "is_array"
        ),
        F.max("element").alias("last_element"),
        ((F.sum("step") == 0) & (F.sum("quotes") % 2 == 0) & ~bool_or("broken")).alias(
            "balanced"
        ),
    )
    is_array = col("is_array")
    element_index = col("element")
    text = col("document")
    assembled_text = array_join(
        sort_array(collect_list(struct(sort_key, "value")))["value"], ","
    )
    documents_df = (
        lookup(pieces, materialize(file_stats_df.filter("balanced")), ["file_id"])
        .withColumn("element", when(is_array, element_index).otherwise(0))
        .repartition(_estimate_sort_tasks(pieces), "file_id", "element")
        .groupBy("file_id", is_array, "last_element", "element")
        .agg(assembled_text.alias("document"))
    )
    for boundary_index, content_pattern in (
        (0, rf"(?s)^{_WHITESPACE_PATTERN}\[(.*)"),
        (col("last_element"), rf"(?s)^(.*)\]{_WHITESPACE_PATTERN}\z"),
    ):
        without_bracket = when(
            is_array & (element_index == boundary_index),
            regexp_extract(text, content_pattern, 1),
        )
        documents_df = documents_df.withColumn(
            "document", without_bracket.otherwise(text)
        )
    documents_df = with_column_computed_once(
        materialize(documents_df), "frame", json_text.parse_wrapped(text, "string")
    )
    element_text = get(json_text.array_elements(concat(lit("["), text, lit("]"))), 0)
    return materialize(
        documents_df.select(
            "file_id",
            when(is_array, "array").otherwise("single").alias("layout"),
            (element_index + 1).alias("doc_no"),
            when(is_array, element_text)
            .otherwise(json_text.to_single_line(text))
            .alias("document"),
            json_text.is_single_value(col("frame"), text).alias("valid"),
        )
    )


@dataclass(frozen=True)
class LargeFiles:
    """A file ``listing`` (``path``, ``length``, ``file_id``) and two scans (``path``, ``block``, ``value``) of its files.

    ``by_line`` splits the files into lines. ``by_comma``, for JSON only, splits them on commas.
    """

    listing: DataFrame
    by_line: DataFrame
    by_comma: DataFrame | None

    @cached_property
    def lines(self) -> DataFrame:
        """Non-blank lines with columns ``file_id``, ``line_no``, ``filled_no`` and ``line``.

        Both line numbers are 1-based. ``line_no`` counts blank lines, while ``filled_no`` does not.
        """
        return self._numbered(self.by_line)

    @cached_property
    def json_documents(self) -> DataFrame:
        """JSON documents with columns ``file_id``, ``layout``, ``doc_no`` and ``document``."""

        def build_path_filter(files_df: DataFrame) -> Column:
            """Build a filter that prunes other files from a scan. Collecting is safe, as Spark already holds all paths."""
            return col("path").isin(
                [row.path for row in files_df.select("path").collect()]
            )

        def read_as_json_lines(scan_df: DataFrame) -> DataFrame:
            lines_df = self._numbered(
                scan_df.filter(~build_path_filter(self._survey.filter("empty_array")))
            )
            return lines_df.selectExpr(
                "file_id",
                "'lines' AS layout",
                "filled_no AS doc_no",
                "line AS document",
            )

        candidates_df = self._survey.filter("may_be_one_value AND NOT empty_array")
        if candidates_df.isEmpty():
            return read_as_json_lines(self.by_line)
        # Replace the path with the file ID, since a path is several times as long as a piece.
        file_ids_df = candidates_df.select("path", "file_id")
        documents_df = _assemble_json_documents(
            lookup(
                self.by_comma.filter(build_path_filter(candidates_df)),
                file_ids_df,
                ["path"],
            ).drop("path")
        )
        valid_ids_df = (
            documents_df.groupBy("file_id")
            .agg(bool_and("valid").alias("valid"))
            .filter("valid")
        )
        single_value_files_df = materialize(
            file_ids_df.join(valid_ids_df, "file_id", "left_semi")
        )
        json_lines_df = read_as_json_lines(
            self.by_line.filter(~build_path_filter(single_value_files_df))
        )
        return json_lines_df.union(
            lookup(documents_df, single_value_files_df, ["file_id"]).select(
                json_lines_df.columns
            )
        )

    @cached_property
    def _survey(self) -> DataFrame:
        """The listing with byte-order mark (BOM) and JSON layout flags, computed in one pass without shuffling text.

        The reader drops a BOM and a trailing comma, which show up as three and one missing bytes respectively.
        """
        if self.by_comma is None:
            return self.listing.withColumn("marked", lit(False))
        piece = col("value")
        file_stats_df = self.by_comma.groupBy("path").agg(
            (F.sum(octet_length(piece) + 1) - 1).alias("bytes"),
            bool_or(piece.rlike(_ADJACENT_VALUES_PATTERN)).alias("several"),
            (
                (count("*") == 1)
                & bool_and(
                    piece.rlike(
                        rf"^{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}\]{_WHITESPACE_PATTERN}\z"
                    )
                )
            ).alias("hollow"),
        )
        missing_bytes = col("length") - coalesce("bytes", lit(0))
        return materialize(
            self.listing.join(file_stats_df, "path", "left").select(
                *self.listing.columns,
                (missing_bytes >= 3).alias("marked"),
                ((missing_bytes == 0) & ~col("several")).alias("may_be_one_value"),
                ((missing_bytes == 0) & col("hollow")).alias("empty_array"),
            )
        )

    def _numbered(self, scan_df: DataFrame) -> DataFrame:
        # Materialize because the IDs are generated during the read and are valid only for this scan. The second
        # counter sees non-blank lines twice, so the difference between the two is a running count of non-blank lines.
        lines_df = materialize(
            scan_df.withColumns(
                {
                    "line_no": monotonically_increasing_id(),
                    "filled": has_content(col("value")),
                }
            )
            .withColumn(
                "original",
                explode(when(col("filled"), lit([True, False])).otherwise(lit([True]))),
            )
            .withColumn("filled_no", monotonically_increasing_id() - col("line_no"))
            .filter("original")
        )
        block_offsets_df = lines_df.groupBy("path", "block").agg(
            (_sum_preceding_blocks(count("*")) + 1 - F.min("line_no")).alias(
                "line_shift"
            ),
            (_sum_preceding_blocks(count_if("filled")) + 1 - F.min("filled_no")).alias(
                "filled_shift"
            ),
            first(~min_by("filled", "line_no"))
            .over(Window.partitionBy("path").orderBy("block"))
            .alias("blank"),
        )
        line_no = col("line_no") + col("line_shift")
        # Restore any dropped BOM on the first line, which then counts as non-blank.
        has_bom = col("marked") & (line_no == 1)
        bom_line_offset = (col("marked") & col("blank")).cast("int")
        joined_df = lookup(
            lines_df,
            materialize(block_offsets_df.join(self._survey, "path")),
            ["path", "block"],
        )
        return joined_df.filter(col("filled") | has_bom).select(
            "file_id",
            line_no.alias("line_no"),
            when(has_bom, 1)
            .otherwise(col("filled_no") + col("filled_shift") + bom_line_offset)
            .alias("filled_no"),
            when(has_bom, concat(lit(BYTE_ORDER_MARK), "value"))
            .otherwise(col("value"))
            .alias("line"),
        )
