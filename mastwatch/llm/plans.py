"""Predefined pipelines over a corpus directory with ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
)

from mastwatch.llm import piece_codec
from mastwatch.llm.corpus import in_fold, read_documents, read_table, sanitized_text
from mastwatch.llm.credentials import scan_secrets
from mastwatch.llm.fingerprints import fingerprint
from mastwatch.llm.languages import fit_languages, identify_languages
from mastwatch.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from mastwatch.llm.neighbours import find_nearest_neighbours
from mastwatch.llm.packing import tokenize_and_chunk, pack_chunks
from mastwatch.llm.repeats import find_repeats
from mastwatch.llm.token_counts import count_tokens
from mastwatch.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from mastwatch.llm.words import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 4096

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed 2048-token sequences, with a checksum in place of its ids."""
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")).select(
        *PIECE_COLUMNS
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 4096-token context window."""
    return count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding self-matches."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), 20
    ).rows


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte windows, with a hash of the remainder."""
    return find_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - length("kept")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A third of the labels are held out for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = piece_codec.encode(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "lossless"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )
    return grouped.select("doc_id", "n_shingles", "component_id")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a hash of high-confidence findings, plus all findings as ``kind:start:end``."""

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def count_strong_findings(kind: str) -> Column:
        return (
            size(F.filter(strong_findings, lambda x: x.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    strong_findings = F.filter("secrets", lambda x: x.strong)
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_strong_findings, ("assign", "access", "hex")),
        sha2(format_findings(strong_findings), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document, to be stored and compared against later versions."""
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def _text_bytes() -> Column:
    return octet_length(sanitized_text()).cast("bigint")
