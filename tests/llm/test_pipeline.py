"""End-to-end pipeline tests on synthetic documents. The toxic word and the password are fake test data."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import generate_text, write_corpus


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, byte_path
):
    passage = generate_text(1000, 60)
    clean_texts = [
        *(generate_text(seed) for seed in range(100)),
        generate_text(100, 3000),
        None,
        "",
    ]
    toxic_texts = [
        f"{generate_text(seed, 50)} zonk {generate_text(seed + 100, 50)} zonk"
        for seed in range(200, 225)
    ]
    duplicates = [
        clean_texts[0],
        clean_texts[1].upper().replace("É", "é"),
        f"{clean_texts[2]} and more",
    ]
    expected_edits = {
        f"{generate_text(400)}<{passage}>": f"{generate_text(400)}<>",
        f"[{passage}]{generate_text(401)}": f"[]{generate_text(401)}",
        f"{generate_text(402)} password=madeup123 end": f"{generate_text(402)} password=[REDACTED] end",
    }
    texts = [*clean_texts, *expected_edits, *toxic_texts, *duplicates, passage]
    labels = [(doc_id, 0) for doc_id in range(80)] + [
        (texts.index(text), 1) for text in toxic_texts[:20]
    ]

    ids_by_doc = defaultdict(list)
    for chunk in (
        corpus_pipeline.run(spark, write_corpus(tmp_path, texts, labels))
        .orderBy("start")
        .collect()
    ):
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    decoded = dict(
        zip(
            ids_by_doc,
            Tokenizer.from_file(byte_path).decode_batch(
                [ids[:-1] for ids in ids_by_doc.values()]
            ),
        )
    )
    assert decoded == {
        doc_id: text or ""
        for doc_id, text in enumerate([*clean_texts, *expected_edits.values()])
    }


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
