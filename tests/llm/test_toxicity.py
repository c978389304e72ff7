import os
import random
import zlib

import numpy as np
import pytest

from signalyard.llm import queries
from signalyard.llm.pu_learning import (
    SparseExamples,
    fit_non_negative_pu,
    negative_risk,
)
from signalyard.llm.toxicity import estimate_class_prior, train_toxicity_model
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    read_stored_rows,
)

# Made-up words are used in place of real insults.
INSULTS = ["grobnak", "Grobnaks!", "GROBNAKISH", "zürpel,", "ZÜRPELN"]


def test_risk_stays_non_negative_when_positives_can_be_memorised():
    positives = SparseExamples(np.ones(50, int), np.arange(50))
    unlabelled = SparseExamples(
        np.ones(200, int), np.where(np.arange(200) < 40, np.arange(200), 50)
    )
    parameters = fit_non_negative_pu(positives, unlabelled, 51, prior=0.2)
    assert (
        negative_risk(positives.scores(parameters), unlabelled.scores(parameters), 0.2)
        > -0.01
    )
    assert (
        unlabelled.scores(parameters)[40:].max()
        < 0.1
        < 0.9
        < unlabelled.scores(parameters)[:40].min()
    )


def test_detects_unlabelled_toxic_texts_without_flagging_edge_cases(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{random_text(rng, 60)} {rng.choice(INSULTS) if n % 8 == 0 else ''}",
            n % 8 == 0,
        )
        for n in range(1600)
    ]
    duplicated_text = f"{random_text(rng, 80)} harmless grobnak"
    rows += [(2000 + n, f"{duplicated_text} {n}", True) for n in range(60)] + [
        (3000 + n, text, False) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    long_text = random_text(rng, 200_000)
    rows += [
        rows[0],
        (None, "harmless", False),
        (4000, long_text, False),
        (4001, f"{long_text} grobnakery", True),
    ]
    docs = spark.createDataFrame(rows, f"{DOCS_SCHEMA}, label boolean")
    model = train_toxicity_model(
        docs,
        docs.filter("label and doc_id % 16 = 0 or doc_id between 2000 and 2059"),
        prior=0.125,
    )
    scores = docs.select("label", model.score("text")).collect()
    assert all(0 <= score <= 1 and (score >= 0.3) == toxic for toxic, score in scores)
    assert docs.limit(0).select(model.score("text")).collect() == []


def test_scores_equal_class_prior_without_training_data(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], DOCS_SCHEMA)
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = train_toxicity_model(
        docs.limit(0), labels.limit(0), estimate_class_prior(labels)
    )
    assert [
        score for (score,) in docs.select(model.score("text")).collect()
    ] == pytest.approx([0.1, 0.1])


def test_toxicity_scores(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = queries.toxicity_scores(spark, data_dir).collect()
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "toxic"))
    assert sorted((row.doc_id,) for row in rows) == sorted(
        read_stored_rows(data_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    predicted, toxic = np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    ).T
    assert toxic[predicted == 1].mean() > 0.9 and predicted[toxic == 1].mean() > 0.8
