"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

LPT assigns each group, in descending order of size, to the least-loaded shard. Groups of equal size are
interchangeable, so the heap only needs a histogram of group sizes. The distinct sizes sum to at most the corpus size,
so there are fewer than sqrt(2 * corpus bytes) of them, and usually far fewer. The groups themselves stay on the
executors.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from stillwell.llm.columns import text_or_empty
from stillwell.llm.staging import hint_shuffle_hash_if_small, stage
from stillwell.operators.numbering import number_rows

# Storage per document in addition to its text, i.e. the id.
RECORD_OVERHEAD_BYTES = 8

# Number of consecutive slots written together by one task, so that no task has to write an entire shard.
SLOTS_PER_RUN = 50_000

_SCHEDULE_SCHEMA = pa.schema(
    {
        "group_size": pa.int64(),
        "shards": pa.list_(pa.int32()),
        "last_ranks": pa.list_(pa.int64()),
    }
)


def stored_size() -> Column:
    """Return the UTF-8 byte length of a document's text (0 if null) plus ``RECORD_OVERHEAD_BYTES``."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def same_text() -> Column:
    """Return a content hash to use as the grouping key for identical texts. Null is treated as empty."""
    return unhex(sha2(text_or_empty(), 256))


def assign_shards(
    df: DataFrame, num_shards: int, group_key: Column, size: Column
) -> DataFrame:
    """Assign each row to one of ``num_shards`` shards, co-locating rows with the same ``group_key``.

    Shard loads match sequential LPT exactly. Ties are broken by lowest shard number and lowest group key. Null keys
    form a regular group, and a null size is treated as zero. Every row gets its own slot, including duplicates. If
    there are fewer groups than shards, the trailing shards are empty. The full rows are shuffled once.

    Returns:
        ``row`` (a struct of all input columns), ``size``, ``shard`` and ``slot``. Within each shard, slots are
        consecutive from 0 and ordered by group.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = coalesce(size.cast("long"), lit(0))
    records = stage(
        df.select(
            struct("*").alias("row"), group_key.alias("group"), size.alias("size")
        ).withColumns(
            {"row_no": monotonically_increasing_id(), "tie": xxhash64(to_json("row"))}
        )
    )
    group_sizes = stage(records.groupBy("group").agg(F.sum("size").alias("group_size")))
    group_shards = stage(
        _schedule_groups(group_sizes, num_shards).withColumnRenamed(
            "group", "scheduled"
        )
    )
    assignments = stage(
        records.drop("row", "size")
        .join(group_shards, expr("group <=> scheduled"))
        .drop("scheduled")
    )

    shard_counts = dict(assignments.groupBy("shard").count().collect())
    shard_offsets = lit(
        list(
            accumulate(
                (shard_counts.get(shard, 0) for shard in range(num_shards)), initial=1
            )
        )
    )
    slot = (col("number") - shard_offsets[col("shard")]).alias("slot")
    slots = number_rows(
        assignments, ["shard", "group", "tie", "row_no"], "number"
    ).select("row_no", "shard", slot)
    return records.join(
        hint_shuffle_hash_if_small(slots, records.count()), "row_no"
    ).select("row", "size", "shard", "slot")


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write documents as Parquet partitioned by ``shard=<number>``, with identical texts in the same shard."""
    assigned = assign_shards(docs, num_shards, same_text(), stored_size())
    repartitioned = assigned.repartition("shard", floor(col("slot") / SLOTS_PER_RUN))
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def schedule_sizes(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple[int, Counter]]:
    """Yield (size, group count per shard) for each (size, group count) in ``histogram``, given largest size first."""
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in histogram:
        shard_counts = Counter()
        if size <= 0:
            shard_counts[heap[0][1]] = count
        elif count > 8 * num_shards:
            shard_counts = _fill_to_level(heap, size, count)
            heap = sorted(
                (load + shard_counts[shard] * size, shard) for load, shard in heap
            )
        for _ in range(count - shard_counts.total()):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            shard_counts[shard] += 1
        yield size, shard_counts


def _fill_to_level(heap: list[tuple[int, int]], size: int, count: int) -> Counter:
    """Assign groups in bulk by water-filling all shards to the highest common load reachable with ``count`` groups."""

    def count_groups_needed(level: int) -> Counter:
        return Counter(
            {shard: -((load - level) // size) for load, shard in heap if load < level}
        )

    levels = range(heap[0][0], heap[0][0] + size * count + 1)
    return count_groups_needed(
        levels[
            bisect_right(
                levels, count, key=lambda level: count_groups_needed(level).total()
            )
            - 1
        ]
    )


def _schedule_groups(group_sizes: DataFrame, num_shards: int) -> DataFrame:
    """Map each group to a shard by ranking groups by descending size and looking up the rank in that size's schedule."""
    histogram = (
        group_sizes.groupBy("group_size")
        .count()
        .orderBy(desc("group_size"))
        .toLocalIterator()
    )
    entries, rank = [], 0
    for size, shard_counts in schedule_sizes(histogram, num_shards):
        last_ranks = [
            rank + running_count for running_count in accumulate(shard_counts.values())
        ]
        entries.append(
            {"group_size": size, "shards": list(shard_counts), "last_ranks": last_ranks}
        )
        rank = last_ranks[-1]
    schedule = stage(
        group_sizes.sparkSession.createDataFrame(
            pa.Table.from_pylist(entries, _SCHEDULE_SCHEMA)
        )
    )

    ranked = number_rows(
        group_sizes.withColumn("falling", -col("group_size")),
        ["falling", "group"],
        "rank",
    )
    shard_index = F.size(
        F.filter("last_ranks", lambda last_rank: last_rank < col("rank"))
    )
    return ranked.join(schedule, "group_size").select(
        "group", col("shards")[shard_index].alias("shard")
    )
