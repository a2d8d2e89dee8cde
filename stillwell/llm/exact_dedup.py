"""Sort-based exact deduplication. Full texts are compared, so hash collisions cannot cause false matches."""

from collections.abc import Callable, Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    first,
    lit,
    row_number,
    sha2,
    substring,
    xxhash64,
)

from stillwell.llm.batches import map_tasks
from stillwell.llm.columns import doc_id, text_or_empty
from stillwell.llm.staging import stage

# The range partition key is this many leading bytes of the text, a hash of the full text and the id. It stays small for
# any text length, and lets texts with a common prefix or a huge duplicate group be split across partitions.
SPLITTER_BYTES = 32

_RUN_KEY = ["range_no", "run_no"]
_SCAN_SCHEMA = "range_no int, run_no long, head_id long, doc_id long, is_head boolean, text_sha256 string, border_content binary"


def exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = lambda text: text,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Group documents whose normalized texts are byte-identical, and keep one id per group.

    The texts are range partitioned on sampled boundaries, Spark's external sort makes duplicates adjacent, and each
    text is compared in full with the previous one. A group too large for one partition is split across several, so the
    runs at partition boundaries are compared again, also in full.

    Null text is treated as empty. A null id is kept only if its group has no other id. Every input row produces one
    output row and counts towards ``group_size``; only one copy of a duplicated row is marked ``kept``. Long texts are
    not truncated. Other columns are ignored, and empty input returns no rows.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256``.
    """
    id_order = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]
    content = coalesce(normalize(text_or_empty()), lit("")).cast("binary")
    sorted_df = (
        docs.select(doc_id(), content.alias("content"))
        .withColumns(
            {
                "opening": substring("content", 1, SPLITTER_BYTES),
                "spread": _spread(col("content")),
            }
        )
        .repartitionByRange("opening", "spread", id_order("doc_id"))
        .sortWithinPartitions("opening", "spread", "content", id_order("doc_id"))
        .withColumn("text_sha256", sha2("content", 256))
    )
    scanned_df = stage(map_tasks(sorted_df, _number_duplicate_runs, _SCAN_SCHEMA))

    doc_rows = scanned_df.filter(col("is_head").isNotNull()).drop("border_content")
    run_sizes = (
        doc_rows.filter(~col("is_head"))
        .groupBy(_RUN_KEY)
        .agg((count("*") + 1).alias("run_size"))
    )
    boundary_runs = scanned_df.filter(col("is_head").isNull()).select(
        *_RUN_KEY, "head_id", "border_content"
    )
    ordered_window = Window.partitionBy("border_content").orderBy(id_order("head_id"))
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_runs = boundary_runs.join(run_sizes, _RUN_KEY, "left").select(
        *_RUN_KEY,
        first("head_id").over(group_window).alias("keep_id"),
        F.sum(coalesce("run_size", lit(1))).over(group_window).alias("group_size"),
        (row_number().over(ordered_window) == 1).alias("leads"),
    )
    return doc_rows.join(
        stage(run_sizes.join(merged_runs, _RUN_KEY, "full")), _RUN_KEY, "left"
    ).select(
        "doc_id",
        coalesce("keep_id", "head_id").alias("keep_id"),
        coalesce("group_size", "run_size", lit(1)).alias("group_size"),
        (col("is_head") & coalesce("leads", lit(True))).alias("kept"),
        "text_sha256",
    )


def _spread(content: Column) -> Column:
    """Hash the text for partitioning only. Texts with colliding hashes are still compared in full."""
    return xxhash64(content)


def _number_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Number the runs of identical texts in one sorted partition.

    Runs that share the partition's first or last (prefix, hash) key may continue in another partition. Each of them
    emits an extra row with its text in ``border_content``.
    """
    partition_id = TaskContext.get().partitionId()
    run_id = 0
    key_id = 0
    prev_row = None
    head_id = pa.nulls(1, pa.int64())
    trailing_runs = []
    for batch in batches:
        is_head = _differs_from_previous(batch, prev_row, "content")
        run_offsets = np.cumsum(is_head)
        head_ids = pa.concat_arrays([head_id, batch["doc_id"].filter(is_head)]).take(
            run_offsets
        )
        run_cols = [
            pa.array(np.full(len(batch), partition_id, np.int32)),
            pa.array(run_id + run_offsets),
            head_ids,
        ]
        yield *run_cols, batch["doc_id"], is_head, batch["text_sha256"], pa.nulls(
            len(batch), pa.binary()
        )

        key_ids = key_id + np.cumsum(
            _differs_from_previous(batch, prev_row, "opening")
            | _differs_from_previous(batch, prev_row, "spread")
        )
        boundary_cols = (
            *run_cols,
            batch["doc_id"],
            pa.nulls(len(batch), pa.bool_()),
            batch["text_sha256"],
            batch["content"],
        )
        if key_ids[0] == 1:
            yield [column.filter(is_head & (key_ids == 1)) for column in boundary_cols]
        if key_ids[-1] > key_id:
            trailing_runs.clear()
        if (
            is_trailing_head := is_head & (key_ids == key_ids[-1]) & (key_ids > 1)
        ).any():
            trailing_runs.append(
                [column.filter(is_trailing_head) for column in boundary_cols]
            )
        prev_row = batch[-1:]
        head_id = head_ids[-1:]
        run_id = run_id + run_offsets[-1]
        key_id = key_ids[-1]
    yield from trailing_runs


def _differs_from_previous(
    batch: pa.RecordBatch, prev_row: pa.RecordBatch | None, col_name: str
) -> np.ndarray:
    """Flag the rows where a column changes. ``prev_row`` precedes the batch, and is None at the partition start."""
    column = batch[col_name]
    changed = pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.append(
        prev_row is None or not column[:1].equals(prev_row[col_name]), changed
    )
