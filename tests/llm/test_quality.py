"""Ordinal grading on made-up texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np

from adtally.llm.quality import grade_documents, train_grades


def _graded(n, seed):
    """Made-up documents: grade 0 holds an insult, 1 is full of marks or repeats, 2 is plain."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(rng.randint(20, 200))]
        grade = rng.choice([0, 1, 2, 2, 2])
        if grade == 0:
            words[rng.randrange(len(words))] = rng.choice(["Scoundrel!", "rascal"])
        elif grade == 1:
            words = [w + "%%" for w in words] if rng.random() < 0.5 else [w for w in words for _ in (0, 1)]
        rows.append((i, " ".join(words), grade))
    return rows


def test_grades_of_unseen_documents(spark):
    rows = _graded(1500, 1)
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = train_grades(df.drop("grade"), df.where("doc_id < 1000").select("doc_id", "grade"), 2)
    assert (np.diff(model.thresholds) > 0).all()
    got = {r.doc_id: r for r in grade_documents(df, model).collect()}
    right = [(got[i].top_probability >= 0.5) == (grade == 2) for i, _, grade in rows if i >= 1000]
    assert len(got) == len(rows) and np.mean(right) > 0.97
    mean = [np.mean([got[i].expected_grade for i, _, g in rows if g == k and i >= 1000]) for k in range(3)]
    assert mean[0] < mean[1] < mean[2]


def test_odd_rows_and_no_grades(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (3, "?!"), (None, "x " * 20000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([(1, None), (None, 2), (9, 1)], "doc_id long, grade int")
    got = grade_documents(df, train_grades(df, none, 2)).collect()
    assert len(got) == 5 and all(r.top_probability > 0.99 for r in got)
    assert grade_documents(df.limit(0), train_grades(df, none, 2)).count() == 0
