"""Rows made up for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: null ids and texts, empty and long texts, repeated rows,
    repeated ids, shared passages and lines, odd blanks, and a column whose name is
    one that operators use themselves."""
    rng = random.Random(7)
    words = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "é", "ou", "Ir", "ß")]
    passage = " ".join(rng.choices(words, k=45))
    line = "A line that several documents share"
    rows = []
    for i in range(120):
        own = [" ".join(rng.choices(words, k=rng.choice([3, 12, 30]))) for _ in range(rng.choice([1, 2, 6]))]
        if i % 5 == 0:
            own.insert(rng.randrange(len(own) + 1), passage)
        if i % 7 == 0:
            own.insert(0, rng.choice([line, f"\t{line.upper()} \r", f" {line}"]))
        rows.append((i, "\n".join(own), "x"))
    rows += [
        (None, rows[5][1], None), (None, None, "y"), (200, None, "z"), (201, "", "z"), (202, " \n\t\n ", "z"),
        (203, "a\x85b\xa0c d \x1f e", "z"), (204, " ".join(rng.choices(words, k=30_000)), "z"),
        (205, ("again and again " * 40).strip(), "z"), (7, "another text under a known id", "z"), rows[10], rows[10],
    ]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, version string").repartition(5)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, version string")
