"""Fingerprints for diffing document versions, built as invertible Bloom lookup tables (IBLTs) of paragraphs.

A paragraph is a trimmed, non-blank line. Long lines are split into several paragraphs; otherwise two versions
of a text without line breaks would be either identical or unrelated. Each paragraph's 64-bit digest is inserted
into one cell in each of three rows. A cell stores a count, the XOR of its digests and the XOR of their checksums.
Subtracting two tables cancels the shared paragraphs. The difference is decoded by peeling: a pure cell holds a
single digest, and removing that digest from its other cells exposes more pure cells, until the table is empty
(Goodrich and Mitzenmacher, 2011). If peeling stalls, the difference exceeds the table's capacity and is retried
with a larger table.

Everything runs as built-in array functions within a row, with no Python UDFs or shuffles. Tables are sparse,
so a table of n paragraphs costs O(n log n) regardless of its width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from mastwatch.functions.values import as_column
from mastwatch.llm.corpus import unused_column_name
from mastwatch.llm.spans import bind_once

NUM_HASH_ROWS = 3
# Cells per fingerprint row. 24 cells in total usually recover ten differing paragraphs, regardless of text length.
CELLS_PER_ROW = 8

# Java regexes matching one paragraph. The first matches a line of any length. The second stops at the first sentence
# end from character 100 on, or at character 300 at the latest, so that boundaries resynchronize soon after an edit.
LINE_PATTERN = r"[^\x20\t\r\n][^\n]*+"
SHORT_PARAGRAPH_PATTERN = (
    r"[^\x20\t\r\n](?:[^\n]{98,298}?(?:[.!?](?=\x20)|[。！？])|[^\n]{0,299}+)"
)

_GROWTH_FACTOR = 4
_MAX_RETRIES = 16
# A large enough table peels in O(log log n) passes. A table that needs more is treated as too small.
_MAX_PEELING_PASSES = 24

_CELL_FIELDS = ("place", "count", "digests", "checks")


def paragraph_digests(
    text: Column | str, paragraph: str = SHORT_PARAGRAPH_PATTERN
) -> Column:
    """Return the distinct ``xxhash64`` digests of a text's paragraphs, or an empty array for null."""
    paragraphs = regexp_extract_all(
        coalesce(as_column(text), lit("")), lit(paragraph), 0
    )
    return array_distinct(
        transform(paragraphs, lambda x: xxhash64(btrim(x, lit(" \t\r"))))
    )


def fingerprint(
    text: Column | str,
    width: int = CELLS_PER_ROW,
    paragraph: str = SHORT_PARAGRAPH_PATTERN,
) -> Column:
    """Hex-encode the non-empty cells of a text's IBLT. Null, empty or blank text yields an empty string."""
    return _encode_fingerprint(paragraph_digests(text, paragraph), width)


def diff_fingerprints(
    old: Column | str, new: Column | str, width: int = CELLS_PER_ROW
) -> Column:
    """Recover the digests unique to each version from the fingerprints alone, as (complete, removed, added, cells).

    Both fingerprints must use the same settings. If ``complete`` is false, the arrays hold only a partial diff.
    """
    return _peel_entries(
        concat(_parse_fingerprint(old, 1), _parse_fingerprint(new, -1)), lit(width)
    )


def compare_versions(
    rows: DataFrame,
    *versions: str,
    width: int = CELLS_PER_ROW,
    paragraph: str = SHORT_PARAGRAPH_PATTERN,
) -> DataFrame:
    """Compare each row's ``text`` with its other versions, read from the ``<version>_text`` columns.

    Adds or replaces ``fingerprint``, ``<version>_fingerprint``, ``<version>_difference`` (complete, removed, added,
    and the number of ``cells`` in the table that decoded) and ``near_<version>``: the Jaccard similarity of the
    paragraph sets, or 1 if both are empty. Null text is treated as empty; line order and duplicate lines are
    ignored. Rows are processed independently, so duplicate rows and other columns are preserved.
    """
    # Store the digests in temporary columns so that each text is split only once, regardless of retries.
    base_col, version_col = (
        unused_column_name(rows) + suffix for suffix in ("own", "theirs")
    )
    rows = rows.withColumn(base_col, paragraph_digests("text", paragraph))
    rows = rows.withColumn("fingerprint", _encode_fingerprint(col(base_col), width))
    for version in versions:
        digests_df = rows.withColumn(
            version_col, paragraph_digests(f"{version}_text", paragraph)
        )
        rows = _with_version_comparison(
            digests_df, version, col(base_col), col(version_col), width
        )
    return rows.drop(base_col, version_col)


def _with_version_comparison(
    rows: DataFrame, version: str, old: Column, new: Column, width: int
) -> DataFrame:
    fingerprint_col = f"{version}_fingerprint"
    diff_col = f"{version}_difference"

    def retry_diff(diff: Column, retry_width: Column) -> Column:
        # Each differing paragraph needs a cell, and the difference in paragraph counts is a lower bound on their number.
        is_too_small = retry_width * NUM_HASH_ROWS < F.abs(size(old) - size(new))
        entries = concat(
            _build_cell_entries(old, 1, retry_width),
            _build_cell_entries(new, -1, retry_width),
        )
        return when(diff["complete"] | is_too_small, diff).otherwise(
            _peel_entries(entries, retry_width)
        )

    retry_widths = array(
        *(
            _bigint_lit(width * _GROWTH_FACTOR**retry)
            for retry in range(1, _MAX_RETRIES + 1)
        )
    )
    initial_diff = diff_fingerprints("fingerprint", fingerprint_col, width)
    fingerprinted_df = rows.withColumn(fingerprint_col, _encode_fingerprint(new, width))
    diff_df = fingerprinted_df.withColumn(
        diff_col, aggregate(retry_widths, initial_diff, retry_diff)
    )

    num_removed, num_added = (
        size(col(diff_col)[field]) for field in ("removed", "added")
    )
    similarity = try_divide(size(old) - num_removed, size(old) + num_added)
    return diff_df.withColumn(f"near_{version}", coalesce(similarity, lit(1.0)))


def _bigint_lit(value: Column | int) -> Column:
    return lit(value).cast("bigint")


def _cell_struct(*values: Column) -> Column:
    return struct(*(value.alias(field) for value, field in zip(values, _CELL_FIELDS)))


def _build_cell_entries(digests: Column, sign: int, width: Column) -> Column:
    """Build one cell entry per digest and hash row, to insert (sign 1) or delete (sign -1) the digest."""

    def build_entry(digest: Column, row: int) -> Column:
        cell_index = _bigint_lit(width) * row + pmod(
            xxhash64(digest, lit(row), _bigint_lit(width)), _bigint_lit(width)
        )
        return _cell_struct(cell_index, _bigint_lit(sign), digest, xxhash64(digest))

    return flatten(
        transform(
            digests,
            lambda digest: array(
                *(build_entry(digest, row) for row in range(NUM_HASH_ROWS))
            ),
        )
    )


def _sum_entries_by_cell(entries: Column) -> Column:
    """Sort entries by cell index, merge each run of equal indices, and return the non-empty cells."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xor_sums = (
            acc[field].bitwiseXOR(entry[field]) for field in ("digests", "checks")
        )
        return _cell_struct(entry["place"], acc["count"] + entry["count"], *xor_sums)

    def merge_sorted_entries(sorted_entries: Column) -> Column:
        def mark_run_end(entry: Column, i: Column) -> Column:
            return when(
                ~entry["place"].eqNullSafe(get(sorted_entries, i + 1)["place"]), i + 1
            )

        def sum_runs(run_ends: Column) -> Column:
            def sum_run(end: Column, i: Column) -> Column:
                start = coalesce(get(run_ends, i - 1), lit(0))
                return aggregate(
                    F.slice(sorted_entries, start + 1, end - start),
                    _cell_struct(*[_bigint_lit(0)] * 4),
                    add_entry,
                )

            return transform(run_ends, sum_run)

        return bind_once(
            array_compact(transform(sorted_entries, mark_run_end)), sum_runs
        )

    return F.filter(
        bind_once(sort_array(entries), merge_sorted_entries),
        lambda cell: (cell["count"] != 0) | (cell["checks"] != 0),
    )


def _encode_fingerprint(digests: Column, width: int) -> Column:
    table = _sum_entries_by_cell(_build_cell_entries(digests, 1, lit(width)))
    cells = transform(
        table,
        lambda cell: concat_ws(":", *(F.hex(cell[field]) for field in _CELL_FIELDS)),
    )
    return array_join(cells, ",")


def _parse_fingerprint(encoded: Column | str, sign: int) -> Column:
    def parse_cell(hex_fields: Column) -> Column:
        cell_index, count, digests, checksums = (
            conv(hex_fields[i], 16, -10).cast("bigint") for i in range(4)
        )
        return _cell_struct(cell_index, count * sign, digests, checksums)

    return transform(
        array_remove(split(encoded, ","), ""),
        lambda text: bind_once(split(text, ":"), parse_cell),
    )


def _peel_entries(entries: Column, width: Column) -> Column:
    """Decode one version's entries plus another's negated entries into (complete, removed, added, cells)."""

    def build_state(
        table: Column, removed: Column, added: Column, made_progress: Column
    ) -> Column:
        return struct(
            table.alias("table"),
            removed.alias("removed"),
            added.alias("added"),
            made_progress.alias("moving"),
        )

    def find_pure_digests(table: Column, sign: int) -> Column:
        pure_cells = F.filter(
            table,
            lambda cell: (cell["count"] == sign)
            & (cell["checks"] == xxhash64(cell["digests"])),
        )
        return array_distinct(pure_cells["digests"])

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            made_progress = size(removed) + size(added) > 0
            remaining = _sum_entries_by_cell(
                concat(
                    state["table"],
                    _build_cell_entries(removed, -1, width),
                    _build_cell_entries(added, 1, width),
                )
            )
            table = when(made_progress, remaining).otherwise(state["table"])
            return build_state(
                table,
                concat(state["removed"], removed),
                concat(state["added"], added),
                made_progress,
            )

        pure_digests = array(
            find_pure_digests(state["table"], 1), find_pure_digests(state["table"], -1)
        )
        return when(state["moving"], bind_once(pure_digests, remove_digests)).otherwise(
            state
        )

    def build_result(final_state: Column) -> Column:
        changes = (
            sort_array(final_state[field]).alias(field)
            for field in ("removed", "added")
        )
        return struct(
            (size(final_state["table"]) == 0).alias("complete"),
            *changes,
            (_bigint_lit(width) * NUM_HASH_ROWS).alias("cells"),
        )

    empty_array = array().cast("array<bigint>")
    passes = sequence(lit(1), lit(_MAX_PEELING_PASSES))
    return aggregate(
        passes,
        build_state(_sum_entries_by_cell(entries), empty_array, empty_array, lit(True)),
        peel,
        build_result,
    )
