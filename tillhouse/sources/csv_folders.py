"""Read CSV drop folders into the same chunk format as a table of files.

A small file is read whole by one task. A large file is read as lines, which Spark splits across tasks, and grouped
into blocks (keyed by the ``run`` column). Quoted fields can contain newlines, so a block may start inside one. Each
block is therefore scanned for both starting states, and the per-block summaries determine the actual state. A record
that spans a block boundary is reassigned to the block in which it starts.

The first read ignores errors so that one bad file does not fail the rest. It cannot tell transient errors from permanent
ones, so failed files are read again in strict mode, with Spark's task retries, before they are marked unreadable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions import csv_text
from tillhouse.operators.joins import lookup
from tillhouse.operators.unions import union_all
from tillhouse.sources.csv_files import (
    FILE_COLUMNS,
    IS_CSV,
    RECORDS_PER_CHUNK,
    cut_files,
    scan_files,
    spread,
)
from tillhouse.sources.errors import is_read_error
from tillhouse.sources.listing import FILE_URI, FolderListing, literal_path
from tillhouse.sources.tables import create_literal_df, read_table

LARGE_FILE_BYTES = 128 * 2**20

# Spark's text reader skips the byte order mark.
_BOM_BYTES = 3


def read_pieces(
    spark: SparkSession, data_dir: str, drop_folder: str | None = None
) -> DataFrame:
    """Read chunks from ``drop_folder``, which may be a glob pattern, or from the ``csv_files`` table if omitted."""
    return (
        scan_folders(spark, [drop_folder])
        if drop_folder
        else scan_files(read_table(spark, data_dir, "csv_files"))
    )


def scan_folders(
    spark: SparkSession,
    folders: Sequence[str],
    large_file_bytes: int = LARGE_FILE_BYTES,
    piece_size: int = RECORDS_PER_CHUNK,
) -> DataFrame:
    """Read the files directly inside ``folders`` into chunks. ``file_id`` is assigned in path order.

    Every file yields at least one chunk, regardless of name or size. A file that cannot be fully read is 'unreadable'.
    """
    return FolderReader(spark, folders, large_file_bytes, piece_size).pieces()


class FolderReader:
    """Reads some or all files in a listing. ``files`` is the materialized listing with ``length`` and ``modified_at``."""

    def __init__(
        self,
        spark: SparkSession,
        folders: Sequence[str],
        large_file_bytes: int = LARGE_FILE_BYTES,
        piece_size: int = RECORDS_PER_CHUNK,
    ):
        self._spark = spark
        self._listing = FolderListing(spark, folders)
        self._large_file_bytes = large_file_bytes
        self._piece_size = piece_size
        metadata_df = self._listing.contents().drop("content").distinct()
        self.files = materialize(
            self._listing.files().join(metadata_df, "uri", "left").fillna({"length": 0})
        )

    def pieces(self, uris: Sequence[str] | None = None) -> DataFrame:
        """Return the chunks of all files, or only of those in ``uris``. No other files are opened."""
        chunks = materialize(self._read(uris, strict=False))
        failed_files = self.files.join(
            chunks.filter("file_state = 'unreadable'"), "file_id", "left_semi"
        )
        if retried_dfs := self._read_again(
            [uri for (uri,) in failed_files.select("uri").collect()]
        ):
            retried_df = union_all(retried_dfs)
            chunks = lookup(
                chunks,
                retried_df.select("file_id").distinct(),
                ["file_id"],
                "left_anti",
            ).unionByName(retried_df)
        return spread(chunks)

    def _read_again(self, uris: Sequence[str]) -> list[DataFrame]:
        """Retry files in strict mode and return the chunks of those that succeed, bisecting to isolate failures."""
        try:
            return [materialize(self._read(uris, strict=True))] if uris else []
        except Exception as error:
            if not is_read_error(error):
                raise
        mid = len(uris) // 2
        return (
            self._read_again(uris[:mid]) + self._read_again(uris[mid:]) if mid else []
        )

    def _read(self, uris: Sequence[str] | None, strict: bool) -> DataFrame:
        files = self.files
        size_threshold = self._large_file_bytes
        if uris is not None:
            files = files.join(
                create_literal_df(self._spark, "uri string", zip(uris)),
                "uri",
                "left_semi",
            )
        is_large = F.expr(f"{IS_CSV} AND length > {size_threshold}")

        contents_df = self._listing.contents(uris, strict).filter(
            f"endswith(uri, '.csv') AND length <= {size_threshold}"
        )
        small_files = files.filter(~is_large).join(
            contents_df.select("uri", "content"), "uri", "left"
        )
        chunks = cut_files(
            small_files.selectExpr(
                "*", "if(length = 0, binary(''), content) AS file_bytes"
            ),
            self._piece_size,
        )

        large_files = files.filter(is_large)
        if paths := [
            literal_path(file.uri) for file in large_files.select("uri").collect()
        ]:
            # Prepend an empty block so that a file with no readable lines still appears in the output.
            placeholders = large_files.selectExpr(
                "uri", "(-1L AS file_block_start, 0L AS number) AS run", "'' AS text"
            )
            line_blocks = _read_line_blocks(
                self._listing.reader(strict), paths, self._piece_size
            )
            blocks = lookup(
                union_all([line_blocks, placeholders]), large_files, ["uri"], "inner"
            )
            chunks = chunks.unionByName(
                _split_into_numbered_chunks(
                    _align_blocks_to_records(blocks.drop("uri"))
                )
            )
        return chunks


def _read_line_blocks(
    reader: DataFrameReader, paths: list[str], lines_per_block: int
) -> DataFrame:
    """Read each file's ``text`` in blocks that sort in file order. Line numbering is stable across task retries."""
    lines = reader.text(paths, lineSep="\n").selectExpr(
        f"{FILE_URI} AS uri",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS line_no",
        "value",
    )
    blocks = lines.groupBy(
        "uri",
        F.expr(f"(file_block_start, line_no DIV {lines_per_block} AS number) AS run"),
    )
    return blocks.agg(
        F.expr(
            r"concat(array_join(sort_array(collect_list((line_no, value))).value, '\n'), '\n') AS text"
        )
    )


def _align_blocks_to_records(blocks: DataFrame) -> DataFrame:
    """Move the remainder of each record that spans a block boundary to the block in which the record starts."""
    quote_prefixed_text = F.concat(F.lit('"'), "text")
    stats_cols = {
        "open_if_closed": csv_text.ends_inside_quotes(F.col("text")),
        "open_if_open": csv_text.ends_inside_quotes(quote_prefixed_text),
        "rest_if_open": csv_text.first_record_length(quote_prefixed_text) - 1,
        "characters": F.length("text"),
        "bytes": F.octet_length("text"),
        "is_utf8": F.is_valid_utf8("text"),
    }
    blocks = materialize(blocks.withColumns(stats_cols))
    boundaries = _resolve_block_boundaries(
        blocks.select("file_id", "run", "length", *stats_cols)
    )
    fragments = blocks.join(boundaries, ["file_id", "run"]).selectExpr(
        *FILE_COLUMNS,
        "run AS origin",
        "stack(2, owner, left(text, rest), run, substr(text, rest + 1)) AS (run, part)",
    )
    concat_expr = "array_join(sort_array(collect_list((origin, if(file_state = 'read', part, '') AS part))).part, '')"
    return (
        fragments.filter("run IS NOT NULL")
        .groupBy(*FILE_COLUMNS, "run")
        .agg(F.expr(f"{concat_expr} AS text"))
    )


def _resolve_block_boundaries(block_stats: DataFrame) -> DataFrame:
    """Compute how many leading characters (``rest``) of each block belong to a record of an earlier block (``owner``).

    A block either resets the quote state to a fixed value, preserves it, or toggles it. Its ending state is
    therefore that of the last block that reset it, inverted once for every toggle since.
    """
    toggle_parity = (
        F.count_if(F.expr("open_if_closed AND NOT open_if_open")).over(
            _block_window_up_to(0)
        )
        % 2
        == 1
    )
    last_reset = F.last(
        F.expr("if(open_if_closed = open_if_open, open_if_closed <> flipped, NULL)"),
        ignorenulls=True,
    )
    ends_in_quotes = F.coalesce(
        last_reset.over(_block_window_up_to(0)), F.lit(False)
    ) != F.col("flipped")
    file_window = Window.partitionBy("file_id")
    is_complete = F.sum("bytes").over(file_window) + _BOM_BYTES >= F.col("length")
    is_readable = is_complete & F.bool_and("is_utf8").over(file_window)
    return (
        block_stats.withColumn("flipped", toggle_parity)
        .withColumn("ends_open", ends_in_quotes)
        .withColumn(
            "rest",
            F.when(
                F.last("ends_open").over(_block_window_up_to(-1)), F.col("rest_if_open")
            ).otherwise(0),
        )
        .select(
            *("file_id", "run", "rest"),
            F.max(F.expr("if(rest < characters, run, NULL)"))
            .over(_block_window_up_to(-1))
            .alias("owner"),
            F.when(is_readable, "read").otherwise("unreadable").alias("file_state"),
        )
    )


def _split_into_numbered_chunks(blocks: DataFrame) -> DataFrame:
    """Convert record-aligned blocks to chunks, numbering records across blocks and attaching the file's header."""
    parsed_df = blocks.select(
        *FILE_COLUMNS, "run", csv_text.split_records("text").alias("records")
    )
    parsed_df = materialize(
        parsed_df.selectExpr(
            "*", "size(records) AS count", "get(records, 0) AS first_record"
        )
    )
    record_offset = F.coalesce(
        F.sum("count").over(_block_window_up_to(-1)), F.lit(0)
    ).cast("int")
    numbered_df = parsed_df.join(
        parsed_df.select("file_id", "run", record_offset.alias("first_record_no")),
        ["file_id", "run"],
    )
    headers = numbered_df.filter("first_record_no = 0 AND count > 0").select(
        "file_id", csv_text.split_fields(F.col("first_record")).alias("header")
    )
    return lookup(numbered_df, headers, ["file_id"]).select(
        *FILE_COLUMNS, "header", "first_record_no", "records"
    )


def _block_window_up_to(offset: int) -> WindowSpec:
    """Return a window over a file's blocks up to ``offset`` from the current one. Used on block stats, never on text."""
    return (
        Window.partitionBy("file_id")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, offset)
    )
