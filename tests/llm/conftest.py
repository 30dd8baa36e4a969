"""Small frames for the tests of the operators on text, pages, chats and embeddings."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def model() -> bytes:
    from skywx.llm.jobs import PIECE_MODEL
    from skywx.llm.piece_codec import read_model

    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


@pytest.fixture
def words():
    """Draws made-up words; the same ones in every run."""
    draw = random.Random(4)

    def some(number: int, letters: str = "abdeilmnorst") -> list[str]:
        return ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(number)]

    return some


@pytest.fixture
def documents(spark):
    """Builds documents from texts, numbered from 1, or from (id, text) pairs."""

    def build(texts, lang="en", source="a"):
        rows = [text if isinstance(text, tuple) else (number, text) for number, text in enumerate(texts, 1)]
        return spark.createDataFrame([(i, text, lang, source, None if text is None else len(text)) for i, text in rows], DOCUMENTS)

    return build
