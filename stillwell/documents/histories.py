"""Read saved feed documents that are too large for a single row, such as the full history of a series.

Spark's text source splits each file after every ``value`` element, so multiple tasks can read one file. Nearly all
fragments are plain points, which are parsed directly with a regex. The remaining fragments, with one marker point
replacing each run of consecutive plain points, form the document's skeleton. The skeleton is small, has the same
structure as the document, and is well-formed if and only if the document is. The regular parser can therefore validate
it, and the markers among the parsed points determine which runs to include and in what order.
"""

import math
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    encode,
    explode_outer,
    flatten,
    get,
    is_valid_utf8,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    right,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    when,
    xxhash64,
)

from stillwell.documents.series import explode_document_points, parse_documents
from stillwell.functions.numbers import parse_number
from stillwell.functions.text import fill_template
from stillwell.functions.times import parse_offset, parse_wall_clock
from stillwell.operators.joins import estimated_bytes, join_lookup
from stillwell.storage.scratch import materialize

# Fragments are grouped into chunks ("lots") of at most 2**LOT_BITS. A run never spans more than one chunk.
LOT_BITS = 13

# Approximate input size per task when reading small files.
_BYTES_PER_TASK = 16 << 20

_FRAGMENT_DELIMITER = "value>"
_GLOB_METACHARACTER = re.compile(r"[\\{}\[\]*?]")

# Java's regex engine uses a lookup table for individually listed characters, but tests ranges sequentially.
_PLAIN_ASCII = "".join(
    rf"\x{code:02X}"
    for code in (9, 10, 13, *range(0x20, 0x7F))
    if chr(code) not in "<>&\"'-"
)

# A plain point is guaranteed to be well-formed and cannot close an enclosing comment, CDATA section or processing
# instruction. It has a dateTime, no duplicate attributes, and only printable characters and the five predefined entities.
_SPACE = r"[ \t\r\n]"
_CONTENT = (
    rf"(?:(?>[{_PLAIN_ASCII}]+)|-(?!-)|[\xA0-\uD7FF]++|&(?:amp|lt|gt|quot|apos);)"
)
_EQUALS = rf"{_SPACE}*+={_SPACE}*+"
_ATTRIBUTE = (
    rf"""{_SPACE}++(?!xmlns)(?<name>[A-Za-z]\w*+){_EQUALS}(?:"{_CONTENT}*+"|'{_CONTENT}*+')"""
    rf"(?![^>]*{_SPACE}\k<name>{_EQUALS})"
)
_TIME = rf"""(?=[^>]*?{_SPACE}dateTime{_EQUALS}["'](?<time>\d(?>[0123456789T:.+Z-]*))["'])"""
_PLAIN_POINT = (
    rf"\A{_SPACE}*+<(?<prefix>(?:[A-Za-z]\w*+:)?)value{_TIME}(?:{_ATTRIBUTE})++{_SPACE}*+>"
    rf"(?<text>{_CONTENT}++)</\k<prefix>\z"
)


@dataclass(frozen=True)
class HistoryDocuments:
    """The parsed history documents from one folder.

    Attributes:
        verdicts: One row per non-empty ``file``, with the same ``verdict`` that parsing it whole would produce.
        plain: The plain points of all files, each with its fragment ``number`` and chunk key ``lot_key``.
        runs: The runs of plain points to include: ``file``, ``position``, ``lot_key``, and the ``first`` and ``last``
            fragment numbers.
        others: The non-plain points parsed from the skeletons, with ``file`` and ``position``.
    """

    verdicts: DataFrame
    plain: DataFrame
    runs: DataFrame
    others: DataFrame

    @property
    def points(self) -> DataFrame:
        """The result of :meth:`points_of` for all files, including the ``file`` column."""
        return self.points_of(self.verdicts.select("file"), "file")

    def count_points(self) -> int:
        """Count the points in ``runs`` and ``others`` without scanning ``plain``."""
        run_lengths = self.runs.select((col("last") - col("first") + 1).alias("points"))
        return (
            run_lengths.union(self.others.select(lit(1)))
            .agg(F.sum("points"))
            .first()[0]
            or 0
        )

    def points_of(self, files: DataFrame, *keep: str) -> DataFrame:
        """Return the points of each valid ``file`` in ``files``, along with its ``keep`` columns.

        Each point has ``ts``, ``value``, ``utc_offset`` and ``place``, a sort key for document order within a file.
        File-level columns are joined to the runs first, so the points themselves are joined only once.
        """
        valid_files = files.join(
            self.verdicts.filter(col("verdict") == "ok"), "file", "left_semi"
        )
        runs = self.runs.join(valid_files, "file").select(
            *keep, "position", "lot_key", "first", "last"
        )
        other_points = self.others.join(valid_files, "file").withColumn(
            "number", lit(0)
        )
        columns = [
            *keep,
            "ts",
            "value",
            "utc_offset",
            struct("position", "number").alias("place"),
        ]
        return (
            _join_points_to_runs(self.plain, runs)
            .select(columns)
            .union(other_points.select(columns))
        )


def read_histories(spark: SparkSession, folder: str) -> HistoryDocuments:
    """Read a folder's UTF-8 ``*.xml`` files in a single pass. Only a document's skeleton has to fit in memory."""
    fragments = materialize(_parse_fragments(spark, folder))
    marker = uuid.uuid4().hex
    skeletons = materialize(
        parse_documents(_build_document_skeletons(fragments, marker)).select(
            "response_id", "url", "verdict", "points"
        )
    )
    is_marker = col("value_text").startswith(marker)
    tokens = split("value_text", " ")
    run_cols = {
        name: when(is_marker, tokens[i].cast("long"))
        for i, name in enumerate(("first", "last", "lot_key"), 1)
    }
    skeleton_points = (
        explode_document_points(skeletons, "url")
        .withColumnRenamed("url", "file")
        .withColumns(run_cols)
    )
    skeleton_points = materialize(
        skeleton_points.select(
            "file", "position", "ts", "value", "utc_offset", *run_cols
        )
    )
    runs = skeleton_points.filter(col("first").isNotNull()).select(
        "file", "position", *run_cols
    )
    plain = fragments.filter(col("text").isNull()).select(
        "lot_key", "number", "ts", "value", "utc_offset"
    )

    bad_time_points = _join_points_to_runs(
        fragments.filter("is_untimed").select("lot_key", "number"), runs
    )
    file_errors = bad_time_points.select(
        "file", lit("bad_time").alias("fault")
    ).distinct()
    validated = skeletons.select(col("url").alias("file"), "verdict").join(
        file_errors, "file", "left"
    )
    verdicts = materialize(
        validated.select("file", coalesce("fault", "verdict").alias("verdict"))
    )
    return HistoryDocuments(
        verdicts,
        plain,
        runs,
        skeleton_points.filter(col("first").isNull()).drop(*run_cols),
    )


def _join_points_to_runs(plain: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each plain point to its run. Fragment numbers are unique, so ``lot_key`` hash collisions are harmless."""
    joined = join_lookup(plain, runs, ["lot_key"], bounded=True)
    return joined.filter(col("number").between(col("first"), col("last")))


def _read_file_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file fragment (``piece``), in order within each ``split``.

    The text source is slow to open files, so those smaller than ``spark.sql.files.openCostInBytes`` are read whole,
    many per task, and split afterwards.
    """
    size_threshold = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    file_size = col("_metadata.file_size")
    metadata_cols = [
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        file_size.alias("file_bytes"),
    ]
    files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.xml")
    num_partitions = max(
        4 * spark.sparkContext.defaultParallelism,
        math.ceil(estimated_bytes(files) / _BYTES_PER_TASK),
    )
    small_files = (
        files.filter(file_size.between(1, size_threshold))
        .select(*metadata_cols, "content")
        .coalesce(num_partitions)
    )
    # Match the text source: strip the byte order mark and preserve invalid UTF-8 bytes.
    content = col("content").cast("string")
    content = when(content.startswith("\ufeff"), substr(content, lit(2))).otherwise(
        content
    )
    byte_split = split(
        decode(content.cast("binary"), "ISO-8859-1"), _FRAGMENT_DELIMITER
    )
    byte_split = transform(
        byte_split, lambda fragment: encode(fragment, "ISO-8859-1").cast("string")
    )
    small_files = small_files.withColumn(
        "content",
        when(is_valid_utf8(content), split(content, _FRAGMENT_DELIMITER)).otherwise(
            byte_split
        ),
    )
    small_file_fragments = small_files.withColumn(
        "piece", explode_outer("content")
    ).drop("content")
    # Collecting is safe because Spark has already listed these paths, and passing them avoids a second listing.
    large_paths = [
        row.path
        for row in files.filter(file_size > size_threshold).select("path").collect()
    ]
    if not large_paths:
        return small_file_fragments
    large_file_fragments = spark.read.text(
        [_GLOB_METACHARACTER.sub(r"\\\g<0>", path) for path in large_paths],
        lineSep=_FRAGMENT_DELIMITER,
    )
    return large_file_fragments.select(
        *metadata_cols, col("value").alias("piece")
    ).union(small_file_fragments)


def _parse_fragments(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each fragment as a plain point, or keep it as raw ``text``.

    Fragment numbers are consecutive within a file's ``split``. ``file`` is URI-encoded, and ``lot_key`` is a hash of
    the file and the chunk id. ``is_untimed`` flags plain points with an invalid timestamp. Filtering on it lets a scan
    skip row groups without errors, which a null check on ``ts`` would not, since ``ts`` is also null for raw text.
    """
    fragments = _read_file_fragments(spark, folder).withColumns(
        {
            "number": monotonically_increasing_id(),
            "fields": regexp_replace(
                "piece", _PLAIN_POINT, "${prefix}<${time}<${text}"
            ),
        }
    )
    is_plain = col("fields") != col("piece")
    fields = col("fields")
    fragments = fragments.withColumn("fields", when(is_plain, split(fields, "<")))
    parsed = fragments.withColumn("offset_text", right(fields[1], lit(6))).select(
        "file",
        "split",
        "file_bytes",
        "number",
        xxhash64("file", _chunk_id(col("number"))).alias("lot_key"),
        (octet_length("piece") + len(_FRAGMENT_DELIMITER)).alias("bytes"),
        when(fields.isNull(), col("piece")).alias("text"),
        fields[0].alias("prefix"),
        parse_wall_clock(fields[1]).alias("ts"),
        parse_offset(col("offset_text")).alias("utc_offset"),
        parse_number(fields[2]).alias("value"),
    )
    return parsed.withColumn("is_untimed", col("text").isNull() & col("ts").isNull())


def _build_document_skeletons(fragments: DataFrame, marker: str) -> DataFrame:
    """Build each file's skeleton as a response row, using the file name as the ``url``."""
    number = col("number")
    chunk_keys = ["file", "file_bytes", "split", "lot", "lot_key"]
    fragments = fragments.withColumn("lot", _chunk_id(number))
    # Pre-aggregate each chunk's plain points into one row before the shuffle. Each run then ends at either a raw text
    # fragment or that row.
    range_aggs = (
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.sum("bytes").alias("bytes"),
    )
    boundary_number = when(col("text").isNotNull(), number)
    fragments = fragments.withColumns({"least": number, "greatest": number}).withColumn(
        "number", boundary_number
    )
    # Collecting the prefixes forces a sort, so defer it until the first aggregation has reduced the row count.
    by_prefix = (
        fragments.groupBy(*chunk_keys, "number", "text", "prefix")
        .agg(*range_aggs)
        .repartition(*chunk_keys)
    )
    boundaries = by_prefix.groupBy(*chunk_keys, "number", "text").agg(
        *range_aggs, collect_set("prefix").alias("prefixes")
    )
    chunk_window = Window.partitionBy(chunk_keys)
    boundaries = boundaries.withColumns(
        {
            "number": coalesce(number, F.max("greatest").over(chunk_window) + 1),
            "least": F.min("least").over(chunk_window),
            "prefixes": F.max("prefixes").over(chunk_window),
        }
    )
    boundaries = boundaries.withColumn(
        "first", coalesce(lag(number).over(chunk_window.orderBy(number)) + 1, "least")
    )

    marker_template = f'<{{prefix}}value dateTime="2000-01-01">{marker} {{first}} {{last}} {{key}}</{{prefix}}'
    run_marker = fill_template(
        marker_template,
        prefix=get("prefixes", 0),
        first=col("first"),
        last=number - 1,
        key=col("lot_key"),
    )
    parts = array_compact(array(when(col("first") < number, run_marker), "text")).alias(
        "parts"
    )
    body = array_join(
        flatten(
            sort_array(collect_list(struct("split", "lot", number, parts)))["parts"]
        ),
        _FRAGMENT_DELIMITER,
    )
    # The text source does not report whether a file ended with a delimiter, so infer it from the byte counts.
    trailing_delimiter = when(
        F.sum("bytes") <= F.max("file_bytes"), _FRAGMENT_DELIMITER
    ).otherwise("")
    file_name = url_decode(replace("file", lit("+"), lit("%2B")))
    return (
        boundaries.groupBy(file_name.alias("url"))
        .agg(
            F.min("least").alias("response_id"),
            concat(body, trailing_delimiter).alias("body"),
        )
        .withColumns({"request_type": lit("feed"), "status": lit(200)})
    )


def _chunk_id(number: Column) -> Column:
    return shiftright(number, LOT_BITS).alias("lot")
