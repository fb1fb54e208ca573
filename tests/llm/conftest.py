from __future__ import annotations

import pytest

TEXT_SCHEMA = "doc_id long, text string, lang string, source string, score int, found int, layout int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with further columns whose names operators use themselves."""
    def make(texts):
        return spark.createDataFrame([(i, t, None, "a", 1, 2, 3) for i, t in enumerate(texts)], TEXT_SCHEMA)
    return make


def invented_words(seed: int, count: int) -> str:
    """Made-up text without repeated word windows."""
    return " ".join(f"w{seed}x{(i * 7919 + seed) % 100003}" for i in range(count))
