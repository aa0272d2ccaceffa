"""Test operator execution: shuffles, Python UDF usage and cleanup of intermediate files."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from mastwatch.llm import credentials, plans
from mastwatch.llm.__main__ import main
from mastwatch.llm.corpus import read_table
from mastwatch.llm.fingerprints import compare_versions
from mastwatch.llm.repeats import find_repeats
from mastwatch.llm.token_counts import count_tokens
from mastwatch.sources.storage import get_shared_dir
from tests.llm.support import column_by_doc_id, make_documents_df, generate_text, stored


@pytest.fixture
def physical_plan(capsys):
    return lambda df: df.explain() or capsys.readouterr().out


@pytest.mark.parametrize(
    "plan",
    [
        plans.document_token_counts,
        plans.piece_encodings,
        plans.toxicity_scores,
        plans.document_languages,
    ],
)
def test_per_document_plans_use_one_arrow_udf_and_no_shuffle(
    spark, small_corpus, physical_plan, plan
):
    df = plan(spark, small_corpus)
    plan_text = physical_plan(df.where(col(df.columns[-1]).isNotNull()))
    assert re.findall("Exchange|ArrowEvalPython|BatchEvalPython", plan_text) == [
        "ArrowEvalPython"
    ]


def test_secrets_and_fingerprints_use_built_in_functions_only(
    spark, small_corpus, physical_plan, monkeypatch
):
    monkeypatch.setattr(credentials, "stage", lambda df: df)
    docs = read_table(spark, small_corpus, "documents").withColumn(
        "old_text", col("text")
    )
    plan_text = physical_plan(compare_versions(credentials.redact_secrets(docs), "old"))
    assert (
        re.findall("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plan_text)
        == []
    )


def test_only_final_result_remains_in_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark), "mastwatch")
    dirs_before = set(shared_dir.glob("*/"))
    repeats_df = find_repeats(make_documents_df(spark, [generate_text(1)] * 2))
    assert len(set(shared_dir.glob("*/")) - dirs_before) == 1 and column_by_doc_id(
        repeats_df, "kept"
    ) == [b"", b""]


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, piece_path, piece_library
):
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    assert column_by_doc_id(
        count_tokens(docs, piece_path).drop("text"), "n_tokens"
    ) == [len(piece_library.encode("a\ufffdb"))]


def test_cli_writes_plan_output(spark, small_corpus, tmp_path):
    main(["document_fingerprints", small_corpus, str(tmp_path / "stamps.parquet")])
    assert len(stored(tmp_path, "stamps")) == len(stored(small_corpus))
