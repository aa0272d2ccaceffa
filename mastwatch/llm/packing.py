"""Pack tokenized documents into training sequences using minimum bin slack bin packing.

Each document is split into full-length chunks plus a remainder. The packing plan is computed from the histogram
of chunk lengths, whose size is bounded by the sequence length regardless of corpus size. The plan assigns a slot
to the n-th chunk of each length, so Spark only has to rank the chunks within each length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from mastwatch.functions.values import floor_div
from mastwatch.llm.arrays import (
    to_arrow_binary,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
)
from mastwatch.llm.corpus import sanitized_text
from mastwatch.llm.tasks import CHUNK_BYTES, map_chunks
from mastwatch.llm.token_ids import ID_BYTES, load_id_encoder
from mastwatch.sources.storage import stage

SEQUENCE_LENGTH = 2048

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into chunks (doc_id, start, length, doc_tokens, ids).

    ``ids`` holds little-endian uint32 token ids. A document that fits in one sequence is never split, and null
    or empty text produces only ``eos_id``. Duplicate rows are chunked independently, a null doc_id stays null,
    and other columns are dropped.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        ids, offsets = load_id_encoder(tokenizer_path).encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        doc_indices = lengths_to_row_indices(chunk_counts)
        starts = concat_ranges(0, chunk_counts) * capacity
        lengths = np.minimum(capacity, doc_tokens[doc_indices] - starts)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_arrow_binary(
                np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(lengths)
            ),
        }

    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    return map_chunks(texts, "text", tokenize_batch, _CHUNK_SCHEMA, 4 * CHUNK_BYTES)


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks (doc_id, start, length, ...) of 1 to ``capacity`` tokens.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are assigned
    to slots in a deterministic pseudo-random order. All other columns pass through.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"))
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    plan = np.array(list(_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, plan.T)))
    )

    ranked = _rank_within_length(
        chunks, slots.groupBy("length").agg(F.max("end_rank").alias("pieces"))
    )
    assigned = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    relative_rank = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    return assigned.select(
        "piece.*",
        (col("first_sequence") + floor_div(relative_rank, per_sequence)).alias(
            "sequence_id"
        ),
        (col("first_offset") + relative_rank % per_sequence * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into sequences (sequence_id, n_tokens, ids, pieces).

    ``pieces`` lists the chunk boundaries needed to build an attention mask. ``ids`` is padded to ``capacity``
    unless the token count is a power of two.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    n_tokens = col("n_tokens")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
        * ID_BYTES
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, padded_bytes, lit(pad_id.to_bytes(ID_BYTES, "little"))).alias("ids"),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns (multisets of chunk lengths), each with the number of sequences that use it.

    A pattern starts with the longest remaining chunk, since it is the hardest to place, and is then filled as
    tightly as the remaining lengths allow. It is reused until too few chunks of one of its lengths remain, so
    the number of patterns depends on the capacity rather than the number of chunks.
    """
    remaining = Counter(
        {
            length: histogram[length]
            for length in sorted(histogram, reverse=True)
            if histogram[length]
        }
    )
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        n_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * n_sequences
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_sequences


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Return the multiset of available lengths with the largest sum up to ``max_sum``, preferring earlier lengths.

    Bit s of ``reachable`` is set if some subset sums to s. Copies of a length are added in groups of 1, 2, 4 and
    so on (binary splitting). Backtracking uses the bitset saved before each group to tell whether it was needed.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length, count in available.items():
        copies = min(count, max_sum // length)
        group_size = 1
        while copies:
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            copies -= group_size
            group_size = min(2 * group_size, copies)
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield one ``_SLOT_COLUMNS`` row per pattern and length, mapping a range of chunk ranks to positions."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * n_sequences, count, sequence_id, offset
            next_rank[length] += count * n_sequences
            offset += count * length
        sequence_id += n_sequences


def _rank_within_length(chunks: DataFrame, length_counts: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0, returning (piece, length, rank).

    The n chunks of a length are ranked in O(sqrt(n)) shards, which keeps both shard size and shard count small.
    """
    hashed = chunks.select(
        struct("*").alias("piece"), "length", xxhash64("doc_id", "start").alias("draw")
    )
    shard = pmod("draw", ceil(sqrt("pieces") / 4))
    sharded = hashed.join(broadcast(length_counts), "length").withColumn("shard", shard)
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("earlier", running_total - col("count"))
    )
    rank_in_shard = (
        row_number().over(Window.partitionBy("length", "shard").orderBy("draw")) - 1
    )
    rank = col("earlier") + rank_in_shard
    return sharded.join(shard_offsets, ["length", "shard"]).select(
        "piece", "length", rank.alias("rank")
    )
