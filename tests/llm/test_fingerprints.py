"""Test that decoding fingerprints by peeling recovers exactly the paragraphs that differ between two versions."""

import random

import pytest
import xxhash
from pyspark.sql.functions import lit

from mastwatch.llm.fingerprints import (
    NUM_HASH_ROWS,
    LINE_PATTERN,
    CELLS_PER_ROW,
    compare_versions,
    fingerprint,
    diff_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    conflicting_columns_preserved,
    short_paragraphs,
    with_conflicting_columns,
)
from tests.support import collect_dicts


def whole_lines(text):
    return {line.strip(" \t\r") for line in text.split("\n")} - {""}


def hash_paragraphs(text, split=short_paragraphs):
    paragraphs = split(text or "")
    return {
        int.from_bytes(
            xxhash.xxh64_digest(paragraph.encode(), seed=42), "big", signed=True
        )
        for paragraph in paragraphs
    }


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def generate_long_line(seed, num_sentences):
    """Generate a single long line of synthetic sentences."""
    rng = random.Random(seed)
    vocabulary = ["mast", "régime", "塔", "🗼", "3.5", "x" * 40]
    sentences = (
        rng.choices(vocabulary, k=rng.randrange(1, 25)) for _ in range(num_sentences)
    )
    return "".join(
        " ".join(words) + rng.choice([". ", "!  ", "? ", "。"]) for words in sentences
    )


def make_versions_df(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, new_text string")


@pytest.mark.parametrize(
    ("split", "choice"),
    [(short_paragraphs, {}), (whole_lines, {"paragraph": LINE_PATTERN})],
)
def test_diff_and_jaccard_similarity_match_set_operations(spark, split, choice):
    rng = random.Random(0)
    random_pairs = [
        [make_paragraphs(rng.sample(range(60), rng.randrange(60))) for _ in "ab"]
        for _ in range(150)
    ]
    pairs = [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        *random_pairs,
        (make_paragraphs(range(20_000)), make_paragraphs(range(5_000, 22_000))),
    ]
    pairs += [
        (
            generate_long_line(seed, 60),
            generate_long_line(seed, 40) + generate_long_line(seed + 1, 20),
        )
        for seed in range(20)
    ]
    pairs += [
        ("🗼" * size + ". b. c", "a" * size + "。b")
        for size in (98, 99, 100, 298, 299, 300, 601)
    ]
    compared_df = compare_versions(make_versions_df(spark, pairs), "new", **choice)
    for (old, new), row in zip(
        pairs, collect_dicts(compared_df.orderBy("doc_id")), strict=True
    ):
        old_hashes = hash_paragraphs(old, split)
        new_hashes = hash_paragraphs(new, split)
        diff = row["new_difference"]
        assert diff["complete"]
        assert (diff["removed"], diff["added"]) == (
            sorted(old_hashes - new_hashes),
            sorted(new_hashes - old_hashes),
        )
        assert row["near_new"] == pytest.approx(
            len(old_hashes & new_hashes) / len(old_hashes | new_hashes)
            if old_hashes | new_hashes
            else 1
        )


def test_small_diff_decodes_from_fingerprints_and_large_diff_is_retried(spark):
    versions_df = make_versions_df(
        spark,
        [
            (make_paragraphs(range(5000)), make_paragraphs(range(1, 5001))),
            (make_paragraphs(range(500)), make_paragraphs(range(200, 700))),
        ],
    )
    fingerprints_df = versions_df.select(
        "doc_id", fingerprint("text").alias("old"), fingerprint("new_text").alias("new")
    )
    small_diff, large_diff = column_by_doc_id(
        fingerprints_df.withColumn("found", diff_fingerprints("old", "new")), "found"
    )
    assert (
        small_diff["complete"]
        and set(small_diff["removed"]) == hash_paragraphs(make_paragraphs([0]))
        and not large_diff["complete"]
    )
    assert max(map(len, column_by_doc_id(fingerprints_df, "old"))) < 1100
    cell_counts = [
        diff["cells"]
        for diff in column_by_doc_id(
            compare_versions(versions_df, "new"), "new_difference"
        )
    ]
    assert (
        cell_counts[0] == NUM_HASH_ROWS * CELLS_PER_ROW and 400 < cell_counts[1] < 4000
    )


def test_small_edit_to_single_line_text_yields_small_diff(spark):
    text = generate_long_line(0, 500)
    edited_texts = ["Two words " + text, text[:5000] + text[5020:], text + "The end."]
    for row in collect_dicts(
        compare_versions(
            make_versions_df(spark, [(text, edited) for edited in edited_texts]), "new"
        )
    ):
        assert (
            0.95 < row["near_new"] < 1
            and row["new_difference"]["cells"] == NUM_HASH_ROWS * CELLS_PER_ROW
        )


def test_fingerprint_ignores_order_duplicates_and_blank_lines(spark):
    (row,) = compare_versions(
        make_versions_df(spark, [("a\nb\nc", " c\r\n\nb\na\nb\n")]), "new"
    ).collect()
    assert row.fingerprint == row.new_fingerprint != "" and row.near_new == 1


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    versions_df = with_conflicting_columns(
        make_versions_df(spark, [("a\nb", "a")] * 2)
    ).withColumn("doc_id", lit(None))
    compared_df = compare_versions(versions_df.withColumn("fingerprint", lit(1)), "new")
    first, second = collect_dicts(compared_df)
    assert (
        first == second
        and first["near_new"] == 0.5
        and conflicting_columns_preserved([first])
    )
    assert compare_versions(make_versions_df(spark, []), "new").collect() == []
