"""Test corpus builders, edge-case texts and reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

# Synthetic inputs: empty, whitespace-only, non-printable and non-ASCII texts, plus the tokenizers' special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "\0\0 nul\0 ",
    "İstanbul ΣΟΦΟΣ straße ﬁn",
    "梦里不知身是客 🦩🦩 \U0010ffff",
    "no break   em 　 wide  \u0085 next",
    "<s> </s> <unk> <0x41>  <|endoftext|> x<|endoftext|>",
    "it's  they'll   12345 ... ---- ====",
    " " * 70 + "indented" + " " * 33,
    "na" * 700,
]

# Column names that could collide with the operators' internal columns.
_CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "start",
    "end",
    "size",
    "spans",
    "length",
    "rank",
    "score",
    "row",
    "pos",
    "_",
    "a.b",
)


def generate_text(seed, num_words=120):
    """Generate synthetic text. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = "ta ri mo ne ku sel an dor vi é bu lin".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_table(texts, ids=None, langs=None):
    ids = range(len(texts)) if ids is None else ids
    langs = langs or [None] * len(texts)
    char_counts = [None if text is None else len(text) for text in texts]
    return pa.table(
        [list(ids), texts, langs, [None] * len(texts), char_counts], DOCUMENT_SCHEMA
    )


def make_documents_df(spark, texts, ids=None, langs=None):
    return spark.createDataFrame(make_documents_table(texts, ids, langs)).repartition(3)


def make_labels_table(labels):
    return pa.Table.from_pylist(
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels], LABEL_SCHEMA
    )


def write_corpus(corpus_dir, texts, labels=(), ids=None):
    pq.write_table(make_documents_table(texts, ids), corpus_dir / "documents.parquet")
    pq.write_table(make_labels_table(labels), corpus_dir / "labels.parquet")
    return str(corpus_dir)


def stored(data_dir, table="documents"):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("mine")))


def conflicting_columns_preserved(rows, *overwritten_columns):
    return all(
        row[name] == "mine"
        for row in rows
        for name in _CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )


def column_by_doc_id(df, column):
    """Collect a column's values, ordered by doc_id."""
    return [
        row[column]
        for row in sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])
    ]


def shingles(text, shingle_size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_groups(texts, shingle_size, threshold_percent):
    """Return, for each text, the smallest index in its connected component of near-duplicates."""
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    component_ids = list(range(len(texts)))
    neighbours = defaultdict(list)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= threshold_percent * len(a | b):
            neighbours[i].append(j)
            neighbours[j].append(i)
    for root in range(len(texts)):
        stack = [root] if component_ids[root] == root else []
        while stack:
            unvisited = [j for j in neighbours[stack.pop()] if component_ids[j] != root]
            for j in unvisited:
                component_ids[j] = root
            stack += unvisited
    return component_ids


def brute_force_repeats(texts, window_size):
    """Return, for each text, its repeated spans and the bytes that remain after removing them."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [content[i : i + window_size] for i in range(len(content) - window_size + 1)]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        mask = bytearray(len(content))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[i : i + window_size] = b"x" * window_size
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_repeated in zip(content, mask) if not is_repeated
                ),
            )
        )
    return results


def short_paragraphs(text):
    """Split a text into distinct paragraphs of at most 300 characters.

    Each line is split at the first sentence boundary from the 100th character on, or else at the 300th character.
    """
    paragraphs = set()
    for line in text.split("\n"):
        while line := line.strip(" \t\r"):
            positions = range(100, min(len(line), 300) + 1)
            sentence_ends = (
                i
                for i in positions
                if line[i - 1] in "。！？" or line[i - 1 : i + 1] in (". ", "! ", "? ")
            )
            split_index = next(sentence_ends, 300)
            paragraphs.add(line[:split_index].rstrip(" \t\r"))
            line = line[split_index:]
    return paragraphs
