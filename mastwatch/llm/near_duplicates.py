"""Near-duplicate detection by an exact Jaccard self-join on word shingles, reduced to connected components.

1. Prune documents that have too many unshared shingles to match anything. This eliminates most documents.
2. Deduplicate identical sets into one *node*, and order the nodes' shingles by frequency.
3. Generate each node's signatures from the extended prefix of that order (see ``compute_signatures``).
4. Verify nodes that share a signature, but only while they are in different components. Large clusters of near
   duplicates are first compared with their most central member, to avoid enumerating all their pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
    xxhash64,
)

from mastwatch.llm.arrays import (
    to_arrow_list,
    from_arrow_list,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from mastwatch.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    NULL_ID_SENTINEL,
    select_keyed_texts,
    select_one_row_per_key,
    join_results,
)
from mastwatch.llm.shingles import compute_shingle_sets
from mastwatch.llm.signatures import (
    CLASS_LIMITS,
    min_required_overlap,
    compute_signatures,
)
from mastwatch.llm.tasks import with_computed_columns, map_chunks
from mastwatch.operators.columns import union_by_name
from mastwatch.operators.graphs import connected_components
from mastwatch.operators.keyed import lookup_join
from mastwatch.sources.storage import ScratchSpace, stage

# Centre passes repeat, up to the pass limit, while any signature has more nodes than this threshold outside its
# largest component. All remaining pairs are then verified, so neither setting affects results.
_FEW_OUTSIDERS_THRESHOLD = 16
_CENTRE_PASSES = 3

_PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    ``class_limits`` affects speed, not results.
    """

    words: int = 5
    percent: int = 80
    class_limits: Sequence[int] = CLASS_LIMITS

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def reached(self, overlap: Column, size: str, other_size: str) -> Column:
        """Return whether two sets with the given sizes and overlap meet the similarity threshold."""
        return (
            overlap.cast("bigint") * (100 + self.percent)
            >= (col(size) + col(other_size)) * self.percent
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add or replace ``n_shingles`` and ``component_id``, the minimum doc_id in the row's connected component.

    Shingles come from ``compute_shingle_sets`` and are compared by hash. Text that is null or has no words never
    matches. Duplicate rows each get the result, a row with a null doc_id can match but never supplies a
    component's id, and other columns are preserved.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "n_shingles": result["size"],
            "component_id": nullif(result["leader"]["doc"], lit(NULL_ID_SENTINEL)),
        }

    return join_results(
        docs, _find_group_representatives(docs, similarity), build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum doc_id (nulls last) in each group, unchanged. Identical rows are deduplicated."""
    return select_one_row_per_key(
        docs,
        _find_group_representatives(docs, similarity).filter(
            col("leader") == struct(*DOC_KEY)
        ),
    )


def _find_group_representatives(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the shingle set ``size`` and the group's minimum key (``leader``) for each ``DOC_KEY``."""
    with ScratchSpace(docs.sparkSession, "near-duplicates") as scratch:
        texts = select_keyed_texts(docs)
        token_sets = scratch.stage(
            _build_token_sets(
                texts,
                scratch.stage(_count_unshared_shingles(texts, similarity)),
                similarity,
            )
        )
        distinct_sets = (
            token_sets.filter("digest IS NOT NULL")
            .select("digest", "size", "tokens")
            .dropDuplicates(["digest"])
        )
        nodes = scratch.stage(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        components = _find_connected_components(
            nodes,
            scratch.stage(_build_postings(nodes, similarity)),
            similarity,
            scratch,
        )

        members = token_sets.drop("tokens").distinct()
        candidates = scratch.stage(
            members.join(
                nodes.select("digest", "node").join(components, "node"), "digest"
            )
        )
        representatives = candidates.groupBy("component").agg(
            F.min(struct(*DOC_KEY)).alias("leader")
        )
        singletons = members.filter("digest IS NULL").withColumn(
            "leader", struct(*DOC_KEY)
        )
        return stage(
            union_by_name(
                lookup_join(candidates, representatives, ["component"]), singletons
            ).select(*DOC_KEY, "size", "leader")
        )


def _count_unshared_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return, for each ``DOC_KEY``, a lower bound on the number of shingles that occur in no other row.

    Only the low end of the hash range is counted, covering a few times the fraction of shingles that may differ
    in a match. Texts that are not pruned go through the join, so the cutoff only affects speed.
    """
    max_hash = min(2**63 - 1, -(2**63) + 2**64 * (100 - similarity.percent) * 9 // 400)

    def sample_shingles(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
        tokens, offsets = compute_shingle_sets(batch["text"], similarity.words)
        is_sampled = tokens <= max_hash
        return {name: batch[name] for name in DOC_KEY} | {
            "tokens": to_arrow_list(
                tokens[is_sampled], lengths_to_offsets(is_sampled)[offsets]
            )
        }

    sampled_df = map_chunks(
        texts, "text", sample_shingles, f"{DOC_KEY_SCHEMA}, tokens array<bigint>"
    )
    by_token = sampled_df.select(*DOC_KEY, explode("tokens").alias("token")).groupBy(
        "token"
    )
    unshared_tokens = by_token.agg(
        count("*").alias("rows"), *(F.max(name).alias(name) for name in DOC_KEY)
    ).filter("rows = 1")
    return unshared_tokens.groupBy(*DOC_KEY).agg(count("*").alias("unshared"))


def _build_token_sets(
    texts: DataFrame, unshared_counts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each row's shingle set ``size``, plus the set's ``digest`` and ``tokens`` if the row can match."""

    def shingle_batch(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray | list]:
        tokens, offsets = compute_shingle_sets(batch["text"], similarity.words)
        sizes = np.diff(offsets)
        max_shared = sizes - batch["unshared"].fill_null(0).to_numpy()
        candidate_mask = (sizes > 0) & (
            max_shared >= min_required_overlap(sizes, similarity.percent)
        )
        flagged_sets = zip(np.split(tokens, offsets[1:-1]), candidate_mask)
        return {name: batch[name] for name in DOC_KEY} | {
            "size": sizes,
            "digest": [
                (
                    hashlib.blake2b(token_set, digest_size=16).digest()
                    if is_candidate
                    else None
                )
                for token_set, is_candidate in flagged_sets
            ],
            "tokens": to_arrow_list(
                tokens[np.repeat(candidate_mask, sizes)],
                lengths_to_offsets(sizes * candidate_mask),
            ),
        }

    schema = f"{DOC_KEY_SCHEMA}, size bigint, digest binary, tokens array<bigint>"
    return map_chunks(
        texts.join(unshared_counts, list(DOC_KEY), "left"),
        "text",
        shingle_batch,
        schema,
    )


def _build_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build (signature, node, size, overlap) postings, where ``overlap`` is the maximum that the signature allows."""
    occurrences = nodes.select("node", "size", explode("tokens").alias("token"))
    frequencies = (
        occurrences.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    token_list = collect_list(struct("frequency", "token")).alias("shared")
    shared_tokens = (
        lookup_join(occurrences, frequencies, ["token"], "inner")
        .groupBy("node", "size")
        .agg(token_list)
    )

    def compute_batch_signatures(
        batch: pa.RecordBatch,
    ) -> dict[str, pa.Array | np.ndarray]:
        results = []
        for size, node_tokens in zip(batch["size"].to_pylist(), batch["shared"]):
            counts, tokens = (
                field.to_numpy() for field in node_tokens.values.flatten()
            )
            order = np.lexsort((tokens, counts))
            results.append(
                compute_signatures(
                    tokens[order],
                    counts[order],
                    size,
                    similarity.percent,
                    similarity.class_limits,
                )
            )
        row_indices = lengths_to_row_indices(
            [len(signatures) for signatures, _ in results]
        )
        signatures, overlaps = map(np.concatenate, zip(*results))
        return {name: batch[name].take(row_indices) for name in ("node", "size")} | {
            "signature": signatures,
            "overlap": overlaps,
        }

    candidates = shared_tokens.filter(
        F.size("shared").cast("bigint") * 100 >= col("size") * similarity.percent
    )
    return map_chunks(
        candidates,
        "shared",
        compute_batch_signatures,
        "signature bigint, node bigint, size bigint, overlap bigint",
    )


def _find_connected_components(
    nodes: DataFrame,
    postings: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return (node, component) for every node."""
    edges: list[DataFrame] = []

    def update_components(pairs: DataFrame) -> DataFrame:
        edges.append(scratch.stage(_verified(pairs, nodes, similarity)))
        updated_components = connected_components(
            nodes.select(col("node").alias("point")), union_by_name(*edges)
        )
        return scratch.stage(updated_components.withColumnRenamed("point", "node"))

    unresolved_df = postings.withColumns(
        {"component": col("node"), "outside": lit(True)}
    )
    for seed in range(_CENTRE_PASSES):
        components = update_components(
            _pair_with_centres(unresolved_df, similarity, seed)
        )
        labelled_df = scratch.stage(
            unresolved_df.select(*postings.columns).join(components, "node")
        )
        unresolved_df = scratch.stage(
            _filter_unresolved_postings(labelled_df, similarity)
        )
        if (
            edges[-1].isEmpty()
            or unresolved_df.filter(
                col("outsiders") > _FEW_OUTSIDERS_THRESHOLD
            ).isEmpty()
        ):
            break
    if unresolved_df.isEmpty():
        return components
    parity_bitmaps = scratch.stage(_build_parity_bitmaps(nodes))
    return update_components(
        _generate_remaining_pairs(unresolved_df, parity_bitmaps, similarity)
    )


def _filter_unresolved_postings(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep postings that could still merge components, flagging those ``outside`` their signature's largest component.

    An outside node must be able to match the signature's smallest set, and an inside node the best-case outside node.
    This resolves a large cluster's signatures even when they are shared by copies too heavily edited to match.
    """
    bounds = F.min("size").alias("size"), F.max("overlap").alias("overlap")
    component_stats = postings.groupBy("signature", "component").agg(
        count("*").alias("nodes"), *bounds
    )
    largest_component = F.max(struct("nodes", "component"))["component"].alias(
        "largest"
    )
    signature_stats = component_stats.groupBy("signature").agg(
        largest_component, F.min("size").alias("smallest")
    )
    is_outside = col("component") != col("largest")
    can_match_smallest = similarity.reached(col("overlap"), "size", "smallest")
    unresolved_signatures = (
        lookup_join(component_stats, signature_stats, ["signature"], "inner")
        .filter(is_outside & can_match_smallest)
        .groupBy(*signature_stats.columns)
        .agg(F.sum("nodes").alias("outsiders"), struct(*bounds).alias("best"))
    )
    can_match_outside = similarity.reached(
        least("overlap", "best.overlap"), "size", "best.size"
    )
    unresolved_df = lookup_join(
        postings, unresolved_signatures, ["signature"], "inner"
    ).filter(when(is_outside, can_match_smallest).otherwise(can_match_outside))
    return unresolved_df.select(
        *postings.columns, "outsiders", is_outside.alias("outside")
    )


def _candidate_struct() -> Column:
    return struct("node", "size", "overlap", "component")


def _pair_with_centres(
    postings: DataFrame, similarity: SimilarityConfig, seed: int
) -> DataFrame:
    """Pair each signature's nodes with the outside node that has the fewest rarer tokens, which is likely the original."""
    sort_key = struct(col("size") - col("overlap"), xxhash64("node", lit(seed)))
    centres = (
        postings.filter("outside")
        .groupBy("signature")
        .agg(min_by(_candidate_struct(), sort_key).alias("partner"))
    )
    return _filter_candidate_pairs(
        lookup_join(postings, centres, ["signature"], "inner"), similarity
    )


def _build_parity_bitmaps(nodes: DataFrame) -> DataFrame:
    """Build a bitmap per node holding the parity of its token count in 1024 bins (Sandes et al., "Bitmap filter")."""

    def pack_bitmaps(token_sets: pa.Array) -> dict[str, pa.Array]:
        tokens, offsets = from_arrow_list(token_sets)
        bitmaps = np.zeros((len(token_sets), _PARITY_WORDS), np.int64)
        np.bitwise_xor.at(
            bitmaps,
            (lengths_to_row_indices(np.diff(offsets)), tokens // 64 % _PARITY_WORDS),
            1 << tokens % 64,
        )
        return {
            "parity": to_arrow_list(
                bitmaps.ravel(), np.arange(len(token_sets) + 1) * _PARITY_WORDS
            )
        }

    return with_computed_columns(
        nodes, col("tokens"), pack_bitmaps, "parity array<bigint>"
    ).select("node", "parity")


def _generate_remaining_pairs(
    postings: DataFrame, parity_bitmaps: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each outside node with the nodes in other components that share its signature.

    Incompatible set sizes are pruned first. The join itself then rejects most pairs just below the threshold, since
    the Hamming distance between two parity bitmaps is a lower bound on the number of differing tokens.
    """
    join_keys = ["signature", "partner_size"]
    sizes = postings.groupBy("signature", col("size").alias("partner_size")).agg(
        F.max("overlap").alias("best")
    )
    is_size_compatible = similarity.reached(
        least("overlap", "best"), "size", "partner_size"
    )
    probes = (
        lookup_join(postings.filter("outside"), sizes, ["signature"], "inner")
        .filter(is_size_compatible)
        .join(parity_bitmaps, "node")
    )
    partners = postings.join(parity_bitmaps, "node").select(
        "signature", "size", _candidate_struct(), "parity"
    )
    pairs = probes.join(partners.toDF(*join_keys, "partner", "theirs"), join_keys)
    hamming_distance = sum(
        bit_count(col("parity")[i].bitwiseXOR(col("theirs")[i]))
        for i in range(_PARITY_WORDS)
    )
    max_overlap = (col("size") + col("partner_size") - hamming_distance) / 2
    return _filter_candidate_pairs(
        pairs.filter(similarity.reached(max_overlap, "size", "partner_size")),
        similarity,
    )


def _filter_candidate_pairs(
    pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct cross-component pairs (one, other) whose overlap bound meets the similarity threshold."""
    can_match = similarity.reached(
        least("overlap", "partner.overlap"), "size", "partner.size"
    )
    candidates = pairs.filter(
        can_match & (col("component") != col("partner.component"))
    )
    node_cols = ("node", "partner.node")
    return candidates.select(
        least(*node_cols).alias("one"), greatest(*node_cols).alias("other")
    ).distinct()


def _verified(
    pairs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    for side in ("one", "other"):
        pairs = pairs.join(
            nodes.select("node", "size", "tokens").toDF(
                side, f"{side}_size", f"{side}_tokens"
            ),
            side,
        )
    overlap = F.size(array_intersect("one_tokens", "other_tokens"))
    return pairs.filter(similarity.reached(overlap, "one_size", "other_size")).select(
        "one", "other"
    )
