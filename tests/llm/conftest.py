"""Small document tables for the text operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts (ids 0, 1, 2, ...) or (doc_id, text) pairs."""

    def make(texts, columns: str = COLUMNS):
        rows = [x if isinstance(x, tuple) else (i, x) for i, x in enumerate(texts)]
        return spark.createDataFrame([(i, text, None, None, None if text is None else len(text)) for i, text in rows], columns)

    return make


WORDS = "amber birch cedar delta ember fjord grove heath inlet joist knoll larch maple north ocean pearl quartz river stone tulip".split()


def sentence(seed: int, size: int = 60) -> str:
    """Words in an order that depends on the seed."""
    return " ".join(WORDS[(seed * 7919 + i * i * (seed + 3) + i * 31) % len(WORDS)] + str((seed + i) % 97) for i in range(size))
