"""Exact substring deduplication across a corpus, using per-bucket suffix arrays.

Two suffixes match only if their first ``window`` bytes are equal, so Spark partitions the suffixes by the anchor
of that window (see ``anchors``), and each task sorts a few megabytes of them at a time (see ``suffix_sort``).
A suffix with a unique anchor cannot have a match, so it is filtered out before the shuffle. Hashes are only
used for partitioning; duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    transform,
)

from mastwatch.llm.anchors import MIN_NGRAM_BYTES, find_segments
from mastwatch.llm.arrays import (
    to_arrow_binary,
    from_arrow_binary,
    batch_by_size,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    run_offsets,
    run_start_mask,
    find_true_runs,
)
from mastwatch.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    sanitized_text,
    join_results,
)
from mastwatch.llm.spans import merge_spans, slice_outside_spans
from mastwatch.llm.suffix_sort import mark_repeated_windows
from mastwatch.llm.tasks import CHUNK_BYTES, Batches, map_batches, map_chunks
from mastwatch.operators.columns import union_by_name
from mastwatch.operators.keyed import lookup_join
from mastwatch.sources.storage import ScratchSpace, stage

WINDOW_BYTES = 200
# Anchors with more segments than this are subdivided to reduce skew. Affects performance, not results.
HOT_ANCHOR_THRESHOLD = 512

_SHARD_BYTES = 2 * CHUNK_BYTES
_SEGMENT_COLUMNS = (*DOC_KEY, "start", "anchor", "content")


def find_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Add or replace ``repeats``, the maximal repeated byte spans (start, end) of ``text``, and ``kept``, the rest.

    A UTF-8 byte is repeated if it lies in a substring of ``window`` bytes that also occurs elsewhere, in the same
    text or another. Every occurrence is marked, including the first, and matches never cross document boundaries.
    ``kept`` is binary because a span may split a character. Null text is treated as empty. Duplicate rows count
    as repeats of each other, a null doc_id is allowed, and other columns pass through.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        spans = coalesce(result["spans"], array())
        return {
            "repeats": spans,
            "kept": array_join(slice_outside_spans(sanitized_text(), spans), "").cast(
                "binary"
            ),
        }

    return join_results(docs, _find_repeated_spans(docs, window, crowd), build_columns)


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, dropping rows that become empty.

    Characters split by a span boundary are also removed. Text without repeats is unchanged, even if null or empty.
    """

    def remove_spans(result: Column) -> dict[str, Column]:
        fragments = slice_outside_spans(sanitized_text(), result["spans"])
        trimmed = transform(
            fragments,
            lambda x: btrim(make_valid_utf8(x), lit("\N{REPLACEMENT CHARACTER}")),
        )
        return {"rest": array_join(trimmed, "")}

    rows = docs.select(struct("*").dropFields("text").alias("others"), "doc_id", "text")
    deduped = join_results(
        rows, _find_repeated_spans(docs, window, crowd), remove_spans
    ).filter(~col("rest").eqNullSafe(""))
    text = coalesce("rest", "text")
    return deduped.select(
        *(
            (text if name == "text" else col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def _find_repeated_spans(docs: DataFrame, window: int, crowd: int) -> DataFrame:
    if window < MIN_NGRAM_BYTES:
        raise ValueError(f"the window must have at least {MIN_NGRAM_BYTES} bytes")
    with ScratchSpace(docs.sparkSession, "repeats") as scratch:
        segments = _find_candidate_segments(
            select_keyed_texts(docs), window, crowd, scratch
        )
        rebalanced, duplicate_spans = _split_hot_anchors(
            segments.filter("crowded").select(*_SEGMENT_COLUMNS), window, crowd, scratch
        )
        candidates = union_by_name(
            segments.filter("NOT crowded").select(*_SEGMENT_COLUMNS), *rebalanced
        )
        return stage(
            merge_spans(
                union_by_name(_sorted_out(candidates, window), *duplicate_spans).select(
                    *DOC_KEY, "start", "end"
                )
            )
        )


def _find_candidate_segments(
    texts: DataFrame, window: int, crowd: int, scratch: ScratchSpace
) -> DataFrame:
    """Return segments whose anchor occurs more than once, with their bytes and a ``crowded`` flag for hot anchors."""

    def segment_batch(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        batch_segments = find_segments(
            batch["text"], window, max(MIN_NGRAM_BYTES, window // 3)
        )
        return {
            key: batch[key].take(batch_segments.text) for key in DOC_KEY
        } | batch_segments._asdict()

    with ScratchSpace(texts.sparkSession, "anchors") as anchor_scratch:
        schema = f"{DOC_KEY_SCHEMA}, start int, size int, anchor bigint, sightings int"
        segment_metadata = anchor_scratch.stage(
            map_chunks(texts, "text", segment_batch, schema, 4 * CHUNK_BYTES)
        )
        repeated_anchors = (
            segment_metadata.groupBy("anchor")
            .agg(F.sum("sightings").alias("seen"))
            .filter("seen > 1")
        )
        segment_struct = struct(
            "start", "size", "anchor", (col("seen") > crowd).alias("crowded")
        )
        candidates = lookup_join(
            segment_metadata, repeated_anchors, ["anchor"], "inner"
        )
        doc_candidates = scratch.stage(
            candidates.groupBy(*DOC_KEY).agg(
                collect_set(segment_struct).alias("wanted")
            )
        )

    sources = texts.select(*DOC_KEY, col("text").cast("binary")).join(
        doc_candidates, list(DOC_KEY)
    )
    segments = sources.select(*DOC_KEY, "text", inline(sort_array("wanted")))
    content = substring("text", col("start") + 1, col("size"))
    return scratch.stage(
        segments.withColumn("content", content).select(*_SEGMENT_COLUMNS, "crowded")
    )


def _split_hot_anchors(
    hot_segments: DataFrame, window: int, crowd: int, scratch: ScratchSpace
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split hot anchors, returning small groups of segments to sort and the spans of exact duplicate segments.

    Hot anchors come from common passages, such as one shared by a third of all documents. Identical segments are
    counted map-side, before any shuffle, and one representative is kept. Segments at the passage's boundaries
    differ, so they are subdivided using longer n-grams and finally the whole window.
    """
    rebalanced, duplicate_spans = [], []
    for ngram_size in (max(MIN_NGRAM_BYTES, window - window // 12), window, None):
        if hot_segments.isEmpty():
            break
        first = F.min(struct(*DOC_KEY, "start")).alias("first")
        counts = scratch.stage(
            hot_segments.groupBy("anchor", "content").agg(
                first, count("*").alias("copies")
            )
        )
        duplicates = hot_segments.join(
            counts.filter("copies > 1"), ["anchor", "content"], "left_semi"
        )
        duplicate_spans.append(
            duplicates.withColumn("end", col("start") + length("content"))
        )
        distinct = counts.select("first.*", "anchor", "content")
        if ngram_size:
            hot_anchors = (
                distinct.groupBy("anchor").count().filter(col("count") > crowd)
            )
            subdivided = scratch.stage(
                _subdivide_segments(
                    lookup_join(distinct, hot_anchors, ["anchor"], "left_semi"),
                    window,
                    ngram_size,
                )
            )
            duplicate_spans.append(subdivided.filter("content IS NULL"))
            hot_segments = subdivided.filter("content IS NOT NULL")
            distinct = lookup_join(distinct, hot_anchors, ["anchor"], "left_anti")
        rebalanced.append(distinct)
    return rebalanced, duplicate_spans


def _subdivide_segments(segments: DataFrame, window: int, ngram_size: int) -> DataFrame:
    """Return each batch's distinct subsegments, plus rows with null ``content`` for the spans of its duplicates.

    Periodic text produces the same few segments many times, so they are deduplicated map-side.
    """

    def subdivide_batch(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        subsegments = find_segments(batch["content"], window, ngram_size)
        data, offsets = from_arrow_binary(batch["content"])
        contents = to_arrow_binary(
            data[
                concat_ranges(
                    offsets[subsegments.text] + subsegments.start, subsegments.size
                )
            ],
            lengths_to_offsets(subsegments.size),
        )
        content_ids = contents.dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        run_starts, run_ends = find_true_runs(
            counts[content_ids] > 1, run_offsets(run_start_mask(subsegments.text))
        )
        starts = batch["start"].to_numpy()[subsegments.text] + subsegments.start
        rows = np.append(first_indices, run_starts)
        return {key: batch[key].take(subsegments.text[rows]) for key in DOC_KEY} | {
            "start": starts[rows],
            "end": (starts + subsegments.size)[np.append(first_indices, run_ends - 1)],
            "anchor": subsegments.anchor[rows],
            "content": pa.concat_arrays(
                [contents.take(first_indices), pa.nulls(len(run_starts), pa.binary())]
            ),
        }

    schema = f"{DOC_KEY_SCHEMA}, start int, end int, anchor bigint, content binary"
    return map_chunks(
        segments, "content", subdivide_batch, schema, 4 * CHUNK_BYTES // window
    )


def _sorted_out(segments: DataFrame, window: int) -> DataFrame:
    """Partition segments by anchor and return the spans (start, end) covered by their repeated windows."""

    def find_spans(batches: Batches) -> Batches:
        for shard in _shard_by_anchor(batches):
            segment_indices, starts, ends = _find_repeats_in_segments(
                shard["content"], window
            )
            base_offsets = shard["start"].to_numpy()[segment_indices]
            spans = {
                "start": (base_offsets + starts).astype(np.int32),
                "end": (base_offsets + ends).astype(np.int32),
            }
            yield pa.record_batch(
                {key: shard[key].take(segment_indices) for key in DOC_KEY} | spans
            )

    partitioned = segments.repartition("anchor").sortWithinPartitions("anchor")
    return map_batches(partitioned, find_spans, f"{DOC_KEY_SCHEMA}, start int, end int")


def _shard_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor so that no anchor is split across shards."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(run_start_mask(rows["anchor"].to_numpy()))
        sizes = np.diff(from_arrow_binary(rows["content"])[1][offsets])
        *complete, last = (
            rows[offsets[shard.start] : offsets[shard.stop]]
            for shard in batch_by_size(sizes, _SHARD_BYTES)
        )
        yield from complete
        pending = [last]
    yield from pending


def _find_repeats_in_segments(
    contents: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index and segment-relative byte range (start, end) of each run of repeated windows."""
    encoded = contents.dictionary_encode()
    (text, offsets), content_ids = (
        from_arrow_binary(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    window_counts = np.diff(offsets) - window + 1
    positions = concat_ranges(offsets[:-1], window_counts)
    is_repeated = mark_repeated_windows(text, positions, window)
    # Identical segments were deduplicated before sorting, so mark all of their windows as repeated.
    is_repeated[positions[np.repeat(np.bincount(content_ids) > 1, window_counts)]] = (
        True
    )

    starts, ends = find_true_runs(is_repeated, offsets)
    first_runs = np.searchsorted(starts, offsets)
    run_counts = np.diff(first_runs)[content_ids]
    segment_indices = lengths_to_row_indices(run_counts)
    run_indices = concat_ranges(first_runs[content_ids], run_counts)
    base_offsets = offsets[content_ids[segment_indices]]
    return (
        segment_indices,
        starts[run_indices] - base_offsets,
        ends[run_indices] - base_offsets + window - 1,
    )
