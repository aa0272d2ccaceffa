"""Build packed training sequences from raw documents: ``python corpus_pipeline.py CORPUS OUT``.

Each stage takes a session, the previous stage's output and the corpus directory. All stages except the last
preserve the input schema. Null and empty texts pass through every stage and are packed as a single
end-of-document token. See the operators' docstrings for other edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from mastwatch.llm.corpus import read_documents, read_table
from mastwatch.llm.credentials import redact_secrets
from mastwatch.llm.near_duplicates import drop_near_duplicates
from mastwatch.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from mastwatch.llm.plans import BYTE_TOKENIZER, END_OF_DOCUMENT, PIECE_COLUMNS
from mastwatch.llm.repeats import remove_repeats
from mastwatch.llm.toxicity import drop_toxic, fit_toxicity
from mastwatch.llm.words import resolve_tokenizer_path
from mastwatch.session import build_session
from mastwatch.sources.storage import ScratchSpace, stage


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the corpus's labelled documents."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
        ),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and drop documents that become empty."""
    return _update_n_chars(remove_repeats(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret and its associated credential fields with placeholders."""
    return _update_n_chars(redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence."""
    packed_chunks = pack_chunks(
        tokenize_and_chunk(
            docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT
        )
    )
    return packed_chunks.withColumn("ids_crc32", crc32("ids")).select(
        *PIECE_COLUMNS, "ids"
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result as Parquet for the next stage to read."""
    *cleaning_stages, (_, final_transform) = STAGES
    docs = read_documents(spark, sf_dir)
    with ScratchSpace(spark, "corpus") as scratch:
        for _, transform in cleaning_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir))


def _update_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the edited text if the column exists."""
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


def main() -> None:
    """Run the pipeline, and save one row per sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("corpus pipeline"), args.corpus)
    ).write.parquet(args.out)


if __name__ == "__main__":
    main()
