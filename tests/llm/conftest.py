"""Shared fixtures for the tokenizers and the small corpus."""

import os

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from mastwatch.llm.plans import BYTE_TOKENIZER, PIECE_MODEL
from mastwatch.llm.words import resolve_tokenizer_path


@pytest.fixture(scope="session")
def small_corpus(sample_archive):
    return os.path.join(os.path.dirname(sample_archive), "sf0.001")


@pytest.fixture(scope="session")
def piece_path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="session")
def piece_library(piece_path):
    return SentencePieceProcessor(model_file=piece_path)


@pytest.fixture(scope="session")
def byte_path():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def byte_ids(byte_path):
    tokenizer = Tokenizer.from_file(byte_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
