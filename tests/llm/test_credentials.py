"""Test secret scanning against Python regular expressions. All keys, usernames and hosts here are fake."""

import hashlib
import random
import re
from pathlib import Path

from mastwatch.llm import plans
from mastwatch.llm.credentials import redact_secrets, scan_secrets
from mastwatch.sources.storage import get_shared_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_doc_id,
    conflicting_columns_preserved,
    make_documents_df,
    stored,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_dicts, settings, collect_tuples

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp/ForTheTest+0123456789MadeUpKeyXyz"
FAKE_HEX_DIGEST = "0123456789abcdef" * 2

STRONG_PATTERNS = {
    "assign": (
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def expected_strong_report(doc_id, text):
    findings = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, min_length)) in enumerate(
            STRONG_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = (
        sum(pattern_index == i for _, pattern_index, _ in findings) for i in range(3)
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in findings).encode()).hexdigest(),
    )


def kinds(spark, texts):
    return [
        [finding["kind"] for finding in findings]
        for findings in column_by_doc_id(
            scan_secrets(make_documents_df(spark, texts)), "secrets"
        )
    ]


def test_strong_findings_match_python_regex(spark, small_corpus, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        " ",
        "\n",
        "\n\n",
        "abc",
        "🦩",
        "é",
    ]
    fragments += [
        "AKIA",
        FAKE_ACCESS_KEY_ID,
        FAKE_ACCESS_KEY_ID[:-1],
        FAKE_HEX_DIGEST[:23],
        FAKE_HEX_DIGEST,
        FAKE_SECRET_KEY,
        "user",
    ]
    random_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefgh",
        *random_texts,
        *(row["text"] for row in stored(small_corpus)),
    ]
    report_df = plans.secret_findings(spark, write_corpus(tmp_path, texts))
    assert collect_tuples(report_df.drop("spans")) == [
        expected_strong_report(doc_id, text) for doc_id, text in enumerate(texts)
    ]
    assert all(
        len(row.spans.split(",")) >= row.n_assign + row.n_access + row.n_hex
        for row in report_df.collect()
    )


def test_weak_matches_require_complementary_match_in_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=made_up host=db.example.test": [],
        f"{FAKE_SECRET_KEY} pwd=x1": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": ["access", "key"],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}": ["key", "access"],
        f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}": ["access"],
        f"{'é ' * 333}{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}": [
            "access",
            "key",
        ],
        "login: made_up, password: x1": ["account", "short"],
        "redis://cache.example.test:6379 token=madeup123": ["url", "assign"],
        "Server=db.example.test;Uid=made_up;Pwd=x1": ["host", "account", "pin"],
    }
    assert kinds(spark, list(cases)) == list(cases.values())


def test_redaction_replaces_only_secret_values(spark):
    texts = [
        f'🦩 token = "{FAKE_HEX_DIGEST}" é {FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}.',
        "user=made_up",
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(make_documents_df(spark, texts), "#")
    assert column_by_doc_id(redacted_df, "text") == [
        '🦩 token = "#" é # #.',
        *texts[1:],
    ]


def test_large_credential_dump_is_fully_redacted(spark):
    redacted_df = redact_secrets(
        make_documents_df(
            spark,
            [f"é {FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}\n" * 20_000 + "f" * 300_000],
        ),
        "#",
    )
    assert column_by_doc_id(redacted_df, "text") == ["é # #\n" * 20_000 + "#"]


def test_handles_duplicate_rows_extra_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [f"a {FAKE_ACCESS_KEY_ID}"] * 3 + [f"bb {FAKE_ACCESS_KEY_ID}"],
            [7, 7, None, 7],
        )
    )
    rows = collect_dicts(scan_secrets(docs))
    assert sorted(finding["start"] for row in rows for finding in row["secrets"]) == [
        2,
        2,
        2,
        3,
    ]
    assert (
        conflicting_columns_preserved(rows)
        and redact_secrets(docs).columns == docs.columns
    )
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_staged_file_count_is_bounded_with_many_shuffle_partitions(spark):
    num_cores = spark.sparkContext.defaultParallelism
    shared_dir = Path(get_shared_dir(spark))
    files_before = set(shared_dir.rglob("part-*"))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(8 * num_cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert (
            kinds(spark, [f"{FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}"] * 40 * num_cores)
            == [["access", "key"]] * 40 * num_cores
        )
    assert len(set(shared_dir.rglob("part-*")) - files_before) <= 2 * num_cores
