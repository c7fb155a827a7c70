"""Dropping repeated lines against a plain loop over all documents. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

from adtally.llm.repeated_lines import WHITE_SPACE, drop_repeated_lines

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least_chars=10, least_documents=2):
    holders = defaultdict(set)
    key = lambda line: line.strip(WHITE_SPACE).translate(LOWER)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= least_chars:
                holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc is None or len(key(x)) < least_chars or len(holders[key(x)]) < least_documents
                or min(holders[key(x)]) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def result(docs, **options):
    return sorted((tuple(r) for r in drop_repeated_lines(docs, **options).collect()), key=str)


def test_odd_texts(spark):
    rows = [
        (1, "All rights reserved.\nFirst text\n"), (2, "  ALL rights reserved.\t\r\nSecond text\n\n"),
        (3, "all rights reserved.\nall rights reserved."), (4, None), (5, ""), (6, "\n\n"), (7, "short\nshort"),
        (8, "short"), (9, "ÀÉ rights reserved"), (10, "àé rights reserved"), (11, " all rights reserved."),
        (12, "Twice here only\nTwice here only"), (13, "x" * 300_000 + "\n" + "line %d of many\n" * 2000),
        (14, "line %d of many"), (None, "All rights reserved."), (3, "all rights reserved.\nanother version"),
        (2, "  ALL rights reserved.\t\r\nSecond text\n\n"), (15, "All rights reserved."),
    ]
    docs = spark.createDataFrame([(*r, "en", 0) for r in rows], "doc_id long, text string, lines string, at int")
    assert result(docs) == plain(rows)
    assert result(docs, least_chars=1, least_documents=3) == plain(rows, 1, 3)
    assert result(docs.limit(0)) == []


def test_lines_that_a_third_of_documents_hold(spark):
    rng = random.Random(3)
    rows = [(i, "\n".join([*(f"line number {rng.randrange(900)}" for _ in range(rng.randrange(6))),
                           *(["Subscribe to our newsletter"] * (i % 3 == 0))])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert result(docs) == plain(rows)
