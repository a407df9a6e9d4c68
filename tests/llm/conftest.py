"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

from tests.conftest import scratch, spark  # the shared session

__all__ = ["scratch", "spark", "documents", "words"]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, note string"


def words(seed: int, n: int, of: int = 5000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near-copies, shared passages, nulls, empty and very long texts, and a repeated row."""
    base, passage = words(1, 300), words(2, 80)
    changed = [*base[:150], "other", *base[151:]]
    texts = [
        base, base, changed, words(3, 40) + passage + words(4, 30), passage + words(5, 200), words(6, 49), words(6, 50), words(7, 50), words(7, 50),
        ["same"] * 500, ["same"] * 400, words(8, 60_000), [], ["one"], ["one"],
    ]
    rows = [(i, " ".join(t), "en" if i % 2 else None, "a" if i < 9 else None, None, "x") for i, t in enumerate(texts)]
    rows += [(90, None, None, None, None, None), (91, " \t\n ", "en", "b", 3, "y"), (92, "Ünï çödé　…", "fr", "b", 9, "y"), (None, "no id", "en", "b", 5, "y")]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA).repartition(5)
