"""Corpus-wide deduplication of exact and near-duplicate lines, using only DataFrame operations."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    array_union,
    btrim,
    coalesce,
    collect_set,
    count_if,
    encode,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from stillwell.llm.bloom import BloomLookup
from stillwell.llm.buckets import (
    find_connected_components,
    filter_shared_buckets,
    join_pair_details,
)
from stillwell.llm.columns import (
    WHITE_SPACE,
    WORD_PATTERN,
    nest_documents,
    doc_key,
    let,
    unnest_with_text,
)
from stillwell.llm.parity import similarity_prefilters, build_parity_sketches
from stillwell.llm.prefixes import build_prefix_postings
from stillwell.llm.staging import hint_shuffle_hash_if_small, stage

# Lines are shingled as UTF-16, which allows constant-time access to the n-th character.
_BYTES_PER_CHAR = 2

# The number of MinHash values per LSH band, and of shingles per input row of the MinHash aggregation.
_ROWS_PER_BAND = 4
_SHINGLES_PER_ROW = 24

# Hashes do not compress, so Parquet dictionary encoding and compression would only waste time.
_HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": False, "compression": "none"}


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity and LSH settings for line deduplication.

    Attributes:
        shingle_chars: Shingle length in characters. A shorter line is a single shingle. Leading and trailing
            whitespace is ignored, and a character beyond U+FFFF counts as two.
        threshold: Minimum Jaccard similarity for two lines to count as duplicates.
        bands: Number of LSH bands. A pair with similarity s collides in at least one band with probability
            1 - (1 - s^4)^bands. With eight bands, recall is 98.5% at 0.8, 99.7% at 0.85 and 99.98% at 0.9. Exact
            duplicates are always found.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8


def remove_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Keep the first line, by ``doc_id`` and then position, of each connected component of similar lines.

    Each distinct line gets a MinHash signature over all its character shingles. Lines that collide in a band become
    candidate pairs, which are verified by the Jaccard similarity of their full shingle sets and then clustered with
    union-find. Lines and shingles are identified by 64-bit hashes.

    Lines are split on ``\\n``, and blank lines are always kept. Null and empty texts are unchanged. Null ids sort
    first. Rows with the same id and text are treated as one document, and each receives its result. Very long lines
    are shingled in full, and empty input returns no rows.

    Returns:
        ``doc`` (a struct of all input columns), the deduplicated ``text`` and the ``lines_removed`` count.
    """

    def join_kept_lines(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    removals = _find_lines_to_remove(_explode_lines(docs), config)
    text = when(F.col("removed").isNull(), F.col("doc.text")).otherwise(
        let(split("doc.text", "\n"), join_kept_lines)
    )
    removed_count = coalesce(array_size("removed"), lit(0)).cast("long")
    return (
        nest_documents(docs, doc_key())
        .join(hint_shuffle_hash_if_small(removals, removals.count()), "doc_key", "left")
        .select("doc", text.alias("text"), removed_count.alias("lines_removed"))
    )


def drop_duplicate_lines_and_short_docs(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig(), least_words: int = 1
) -> DataFrame:
    """Apply :func:`remove_duplicate_lines` and return the documents with all their columns.

    A document is dropped if it had lines removed and has fewer than ``least_words`` words left.
    """
    has_min_words = F.col("text").rlike(
        rf"\A(?:[{WHITE_SPACE}]*+{WORD_PATTERN}+){{{least_words}}}+"
    )
    deduplicated = remove_duplicate_lines(docs, config)
    return unnest_with_text(
        deduplicated.filter((F.col("lines_removed") == 0) | has_min_words),
        F.col("text"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its corpus position as ``place`` and its hash as ``node``."""
    # Trimming a custom character set scans the whole line, so skip lines that start and end with a visible character.
    line = F.col("line")
    line_bytes = F.col("line").cast("binary")
    is_padded = least(substring(line_bytes, 1, 1), substring(line_bytes, -1, 1)) <= lit(
        b" "
    )
    return (
        docs.select(doc_key(), "text")
        .select("doc_key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn(
            "line", when(is_padded, btrim(line, lit(WHITE_SPACE))).otherwise(line)
        )
        .filter(line != "")
        .select(
            struct("doc_key", "line_no").alias("place"),
            "line",
            xxhash64("line").alias("node"),
        )
    )


def _find_lines_to_remove(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return the line numbers to remove for each affected ``doc_key``.

    Only lines with an exact duplicate or an LSH candidate are shuffled.
    """
    signatures = stage(_compute_band_keys(lines, config), _HASH_WRITE_OPTIONS)
    band_keys = array(*signatures.drop("node", "copies").columns)
    bucket_members = filter_shared_buckets(
        signatures.select("node", explode(band_keys).alias("bucket"))
    )

    exact_duplicates = signatures.filter(F.col("copies") > 1).select(
        "node", lit(False).alias("has_candidate")
    )
    candidates = exact_duplicates.union(
        bucket_members.select("node", lit(True))
    ).groupBy("node")
    lookup = BloomLookup(
        stage(candidates.agg(F.max("has_candidate").alias("has_candidate"))), ["node"]
    )
    occurrences = stage(
        lookup.inner_join(lines).select(
            "node", "place", when(F.col("has_candidate"), F.col("line")).alias("line")
        )
    )

    texts = stage(occurrences.select("node", "line").dropna().distinct())
    components = find_connected_components(
        bucket_members, _LineSimilarity(texts, config)
    )
    min_pos = F.min("place").alias("place")
    kept_lines = (
        components.find(occurrences.groupBy("node").agg(min_pos), "node", "root")
        .groupBy("root")
        .agg(min_pos)
    )
    removed_lines = occurrences.join(
        hint_shuffle_hash_if_small(kept_lines, occurrences.count()),
        "place",
        "left_anti",
    )
    by_document = removed_lines.groupBy(
        "place.doc_key.text_hash", "place.doc_key.doc_id"
    )
    removals = by_document.agg(collect_set("place.line_no").alias("removed"))
    return stage(
        removals.select(struct("doc_id", "text_hash").alias("doc_key"), "removed")
    )


def _compute_band_keys(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return each distinct ``node`` with its occurrence count as ``copies`` and one key column per LSH band.

    Shingles are exploded into rows and the minima computed as aggregates, because aggregates use code generation
    while higher-order array functions are interpreted. Each shingle is hashed once. Each band rotates that hash, and
    each row of the band XORs the leading bits with a different mask.
    """
    shingle_bytes = config.shingle_chars * _BYTES_PER_CHAR
    hash_cols = [f"hash_{i}" for i in range(_SHINGLES_PER_ROW)]
    # Shingle offsets within a row's chunk are constants, which avoids an overflow-checked addition per shingle.
    # A line's last chunk is shifted back to full length, which is safe because repeated shingles change no minimum.
    max_offset = (_SHINGLES_PER_ROW - 1) * _BYTES_PER_CHAR
    chunk_start = greatest(least("first", F.col("last") - max_offset), lit(1))

    def min_hash(band: int, row: int) -> Column:
        rotation = band * 64 // config.bands
        xor_mask = (row << 62) - (1 << 63)
        # Shift counts are modulo 64, so each row writes the same rotation differently to prevent subexpression
        # elimination. Spark would generate a method and a field per shared rotation, which cost more than the single
        # instruction they save.
        left = rotation + 64 * row
        right = -rotation % 64 + 64 * row
        permuted = [
            f"(shiftleft({col}, {left}) | shiftrightunsigned({col}, {right})) ^ {xor_mask}L"
            for col in hash_cols
        ]
        return F.min(expr(f"least({', '.join(permuted)})"))

    def hash_shingle(i: int) -> Column:
        return xxhash64(
            substring(
                "stretch",
                least(lit(1 + i * _BYTES_PER_CHAR), "last"),
                lit(shingle_bytes),
            )
        )

    def band_key(band: int) -> Column:
        return xxhash64(*[min_hash(band, row) for row in range(_ROWS_PER_BAND)]).alias(
            f"band_{band}"
        )

    return (
        lines.select("node", _encode_utf16(F.col("line")).alias("chars"))
        .withColumn("last", _last_shingle_start(F.col("chars"), shingle_bytes))
        .withColumn(
            "first",
            explode(sequence(lit(1), "last", lit(_SHINGLES_PER_ROW * _BYTES_PER_CHAR))),
        )
        .withColumn(
            "stretch", substring("chars", chunk_start, lit(max_offset + shingle_bytes))
        )
        .select(
            "node",
            "first",
            *[hash_shingle(i).alias(name) for i, name in enumerate(hash_cols)],
        )
        .groupBy("node")
        .agg(
            count_if(F.col("first") == 1).alias("copies"),
            *map(band_key, range(config.bands)),
        )
    )


@dataclass(frozen=True)
class _LineSimilarity:
    """Verifies candidate pairs by the Jaccard similarity of their lines in ``texts``."""

    texts: DataFrame
    matching: LineDedupConfig

    def confirm(self, pairs: DataFrame) -> DataFrame:
        numerator, denominator = Fraction(
            str(self.matching.threshold)
        ).as_integer_ratio()
        shingles = [self._shingles(F.col(f"{side}.line")) for side in "ab"]
        sets = (
            join_pair_details(pairs, self.texts)
            .select("a.node", "b.node", *shingles)
            .toDF("a", "b", "a_set", "b_set")
        )
        sets = sets.withColumn(
            "together", size(array_union("a_set", "b_set")).cast("long")
        )
        overlap = size(array_intersect("a_set", "b_set")).cast("long")
        union_size = F.col("together")
        # The union size alone rejects most dissimilar pairs, which avoids computing their intersection.
        may_match = (size("a_set") + size("b_set")).cast(
            "long"
        ) * denominator >= union_size * (numerator + denominator)
        # Wrapping the predicate in a generator blocks predicate pushdown, which would shingle each line repeatedly.
        is_similar = explode(
            array(may_match & (overlap * denominator >= union_size * numerator))
        )
        flagged_pairs = sets.select("a", "b", is_similar.alias("is_similar"))
        return flagged_pairs.filter("is_similar").select("a", "b")

    def sketches(self, nodes: DataFrame) -> DataFrame:
        return build_parity_sketches(self._sets(nodes))

    def prefixes(self, nodes: DataFrame) -> DataFrame:
        return build_prefix_postings(
            self._sets(nodes), nodes.count(), Fraction(str(self.matching.threshold))
        )

    def may_match(self) -> tuple[Column, Column]:
        return similarity_prefilters(Fraction(str(self.matching.threshold)))

    def _sets(self, nodes: DataFrame) -> DataFrame:
        members = array_distinct(self._shingles(F.col("line"))).alias("members")
        return self.texts.join(
            hint_shuffle_hash_if_small(nodes, self.texts.count()), "node"
        ).select("node", members)

    def _shingles(self, line: Column) -> Column:
        shingle_bytes = self.matching.shingle_chars * _BYTES_PER_CHAR

        def hash_shingles(chars: Column) -> Column:
            starts = sequence(
                lit(1), _last_shingle_start(chars, shingle_bytes), lit(_BYTES_PER_CHAR)
            )
            return transform(
                starts,
                lambda start: xxhash64(substring(chars, start, lit(shingle_bytes))),
            )

        return let(_encode_utf16(line), hash_shingles)


def _encode_utf16(line: Column) -> Column:
    """Encode a line as non-nullable UTF-16BE, so the generated code needs no null check per shingle."""
    return coalesce(encode(line, "UTF-16BE"), lit(b""))


def _last_shingle_start(chars: Column, shingle_bytes: int) -> Column:
    return greatest(length(chars) - shingle_bytes + 1, lit(1))
