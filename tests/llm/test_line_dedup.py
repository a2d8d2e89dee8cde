"""Tests for fuzzy line deduplication against a brute-force reference that compares every pair of lines."""

from pathlib import Path

from pyspark.sql.functions import collect_list, xxhash64

from stillwell.llm import line_dedup
from stillwell.llm.line_dedup import (
    remove_duplicate_lines,
    drop_duplicate_lines_and_short_docs,
)
from stillwell.llm.queries import deduplicate_lines
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_random_text,
    cluster_by_jaccard,
)
from tests.support.compare import assert_same_rows, read_table_rows, to_tuples
from tests.support.frames import make_df, get_physical_plan


def char_shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def reference_line_dedup(rows):
    lines = {line.strip() for _, text in rows for line in text.split("\n")} - {""}
    components = cluster_by_jaccard({line: char_shingles(line) for line in lines}, 80)
    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or components[line.strip()] not in seen:
                retained_lines.append(line)
                seen.add(components.get(line.strip()))
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def test_keeps_one_line_per_component(spark, chance):
    chain = [generate_random_text(chance, 120)]
    for _ in range(12):
        chain.append(replace_random_words(chance, chain[-1], 2))
    assert len(char_shingles(chain[0]) & char_shingles(chain[-1])) < 0.7 * len(
        char_shingles(chain[0])
    )
    lines = [
        *chain,
        *(
            replace_random_words(chance, chain[0], num_edits)
            for num_edits in [1] * 60 + [20] * 40
        ),
    ]
    lines += [generate_random_text(chance, 12) for _ in range(100)] + [
        "Home",
        " Home\r",
        "home",
        "",
        " ",
    ] * 60
    chance.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::90])) for doc_id in range(90)]
    result_df = remove_duplicate_lines(documents(spark, rows)).select(
        "doc.doc_id", "text", "lines_removed"
    )
    assert_same_rows(result_df, reference_line_dedup(rows))


def test_deduplicates_pairs_at_threshold_but_not_below(spark, chance):
    alphabet = "abcdefghijklmnopqrstuvwxyzäé澄川"
    originals = [
        "".join(chance.choices(alphabet, k=chance.choice([27, 107, 507])))
        for _ in range(1_200)
    ]
    rows = [
        (doc_id, f"{line}\n{line[: (len(line) - 7) * 4 // 5 + 7 - doc_id % 2]}")
        for doc_id, line in enumerate(originals)
    ]
    removed_counts = dict(
        to_tuples(
            remove_duplicate_lines(documents(spark, rows)).select(
                "doc.doc_id", "lines_removed"
            )
        )
    )
    assert sum(removed_counts[doc_id] for doc_id in range(0, 1_200, 2)) >= 0.97 * 600
    assert not any(removed_counts[doc_id] for doc_id in range(1, 1_200, 2))


def test_signatures_cover_all_shingles_without_per_shingle_additions(
    spark, chance, monkeypatch
):
    texts = [
        "".join(chance.choices("abcdefgé澄😀", k=length)) for length in range(1, 130)
    ]
    lines_df = line_dedup._explode_lines(
        documents(spark, [*enumerate(texts + texts[::7])])
    )
    band_keys_df = line_dedup._compute_band_keys(lines_df, line_dedup.LineDedupConfig())
    assert get_physical_plan(band_keys_df).count(" + ") < line_dedup._SHINGLES_PER_ROW
    monkeypatch.setattr(line_dedup, "_SHINGLES_PER_ROW", 2)
    assert_same_rows(
        band_keys_df,
        line_dedup._compute_band_keys(lines_df, line_dedup.LineDedupConfig()),
    )


def test_band_keys_match_reference_rotations_without_codegen_subexpression_methods(
    spark, chance, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    texts = [generate_random_text(chance, num_words) for num_words in (1, 2, 5, 40)]
    band_keys_df = line_dedup._compute_band_keys(
        line_dedup._explode_lines(documents(session, [*enumerate(texts)])),
        line_dedup.LineDedupConfig(),
    )
    band_keys_df.explain("codegen")
    generated_code = capsys.readouterr().out
    assert (
        "void hashAgg_doAggregate" in generated_code
        and "void hashAgg_subExpr" not in generated_code
    )

    def compute_minhash(hashes, rotation, band_row):
        return (
            min(
                (h << rotation | h % 2**64 >> 64 - rotation) % 2**64 ^ band_row << 62
                for h in hashes
            )
            - 2**63
        )

    shingle_rows = [
        (text, shingle.encode("utf-16-be"))
        for text in texts
        for shingle in char_shingles(text)
    ]
    hashes_df = (
        make_df(spark, shingle_rows, "text string, part binary")
        .groupBy("text")
        .agg(collect_list(xxhash64("part")))
    )
    bands = [
        [compute_minhash(hashes, rotation, band_row) for band_row in range(4)]
        for _, hashes in to_tuples(hashes_df)
        for rotation in range(0, 64, 8)
    ]
    expected_df = make_df(spark, bands, "a long, b long, c long, d long").select(
        xxhash64(*"abcd")
    )
    assert sorted(key for row in to_tuples(band_keys_df) for key in row[2:]) == sorted(
        key for (key,) in to_tuples(expected_df)
    )


def test_long_lines_with_shared_template_avoid_all_pairs_comparison(
    spark, chance, verified_pairs
):
    template = generate_random_text(chance, 700)
    lines = [f"{template} {generate_random_text(chance, 150)}" for _ in range(200)]
    lines += [replace_random_words(chance, line, 5) for line in lines[:10]]
    result_df = remove_duplicate_lines(documents(spark, [*enumerate(lines)])).filter(
        "lines_removed > 0"
    )
    assert_same_rows(
        result_df.select("doc.doc_id"), [(doc_id,) for doc_id in range(200, 210)]
    )
    assert sum(verified_pairs) < 5 * len(lines)


def test_preserves_edge_case_rows_and_drops_emptied_documents(spark_in_many_tasks):
    rows = [*make_edge_case_rows(), (9_200, "one\n \n"), (9_201, "two\n" * 50_000)]
    expected_df = documents(
        spark_in_many_tasks, [*make_edge_case_rows(), (9_201, "two\n")]
    )
    assert_same_rows(
        drop_duplicate_lines_and_short_docs(documents(spark_in_many_tasks, rows)),
        expected_df,
    )


def test_updates_n_chars_when_text_changes(spark):
    docs_df = make_df(
        spark, [(1, "é", 99), (2, "é\nü", 3)], "doc_id long, text string, n_chars long"
    )
    assert_same_rows(
        drop_duplicate_lines_and_short_docs(docs_df), [(1, "é", 99), (2, "ü", 1)]
    )


def test_query_matches_brute_force(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.001"))
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(folder, "documents")
    ]
    assert_same_rows(deduplicate_lines(spark, folder), reference_line_dedup(rows))


def test_query_removes_repeated_lines_without_false_positives(
    spark, sample_folder, sample_texts
):
    rows = to_tuples(deduplicate_lines(spark, sample_folder))
    assert sorted(row[0] for row in rows) == sorted(sample_texts)
    retained_lines = [
        line.strip() for _, text, _ in rows for line in text.split("\n") if line.strip()
    ]
    assert len(retained_lines) == len(set(retained_lines))
    shingles_by_line = {
        line.strip(): char_shingles(line.strip())
        for text in sample_texts.values()
        for line in text.split("\n")
    }
    removed_shingle_sets = [
        shingles_by_line[line] for line in set(shingles_by_line) - {"", *retained_lines}
    ]
    assert removed_shingle_sets
    for shingles in removed_shingle_sets:
        candidates = (
            other
            for other in shingles_by_line.values()
            if other is not shingles and 0.8 <= len(other) / len(shingles) <= 1.25
        )
        assert any(
            9 * len(shingles & other) >= 4 * (len(shingles) + len(other))
            for other in candidates
        )


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines_and_short_docs(documents(spark, [])).isEmpty()
