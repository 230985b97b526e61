"""All sentences, insults and identity groups in this file are synthetic test data."""

import random
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from quotemill.llm.queries import toxicity_scores
from quotemill.llm.tables import read_table
from quotemill.llm.toxicity import (
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    with_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_words

GROUPS = ("martians", "venusians", "jovians", "lunarians")
TRAINING = TrainingConfig(identity_terms=(GROUPS,))
LABELS_SCHEMA = "doc_id long, toxic int"


def fit_model(
    spark, examples: list[tuple[str, int]], config: TrainingConfig = TRAINING
):
    docs_df = make_df(spark, enumerate(text for text, _ in examples))
    labels_df = make_df(spark, enumerate(label for _, label in examples), LABELS_SCHEMA)
    return fit_toxicity(docs_df, labels_df, config)


@pytest.fixture(scope="module")
def biased_examples() -> list[tuple[str, int]]:
    """Return examples with one group only in toxic text and the others only in non-toxic text."""
    rng = random.Random(13)

    def make_sentence(*words: str) -> str:
        return " ".join([*random_words(rng, 6, 40), *words]) + "."

    insults = ["idiots", "morons", "vermin", "scum", "trash", "clowns"]
    toxic = [
        make_sentence(rng.choice(["Martians"] * 5 + [""]), rng.choice(insults))
        for _ in range(120)
    ]
    non_toxic = [make_sentence(rng.choice(["", *GROUPS[1:]])) for _ in range(400)]
    return [(text, 1) for text in toxic] + [(text, 0) for text in non_toxic]


@pytest.fixture(scope="module")
def model(spark, biased_examples):
    return fit_model(spark, biased_examples)


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    pairs = list(
        generate_counterfactuals(
            "It rains. The Martians cook! Nonmartians too", TRAINING
        )
    )
    assert sorted(pairs) == [
        (" the martians cook", f" the {group} cook") for group in sorted(GROUPS[1:])
    ]


def test_counterfactual_pairing_reduces_bias_and_still_detects_insults(
    spark, biased_examples, model
):
    neutral_texts = pa.array([f"My neighbors are {group}." for group in GROUPS])
    toxic_texts = pa.array(
        [f"My neighbors are {group}, and «VERMIN»." for group in GROUPS]
    )
    baseline_model = fit_model(spark, biased_examples, replace(TRAINING, pairing=0))
    assert baseline_model.scores(neutral_texts)[0] > 0.7
    assert (
        model.scores(neutral_texts).max() < 0.1
        and model.scores(toxic_texts).min() > 0.7
    )


def test_scores_edge_case_rows_without_truncation(spark, model):
    filler = " ".join(random_words(random.Random(14), 200_000, 10**6))
    rows = [(None, text) for text in 2 * EDGE_CASE_TEXTS] + [
        (1, filler),
        (2, f"{filler} morons"),
    ]
    docs_df = make_df(spark, rows).withColumns(
        {"score": lit("x"), "predicted": lit("y")}
    )
    scored_rows = with_toxicity(docs_df, model).collect()
    assert Counter((row.doc_id, row.predicted) for row in scored_rows) == {
        (None, 0): 16,
        (1, 0): 1,
        (2, 1): 1,
    }
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert with_toxicity(make_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "examples, share",
    [
        ([], 0.5),
        ([(None, 0), ("", 0), ("b", 0), ("b", 0), ("c", 0), ("d", None)], 0.5 / 4),
    ],
)
def test_predicts_class_prior_when_a_class_is_missing(spark, examples, share):
    scores = fit_model(spark, examples).scores(pa.array(["", "d"]))
    assert scores == pytest.approx([share, share], abs=0.01)


def test_training_respects_max_examples(spark):
    examples = [(f"w{i}", 0) for i in range(50)]
    model = fit_model(spark, examples, replace(TRAINING, max_examples=9))
    assert model.scores(pa.array([""])) == pytest.approx([0.5 / 10], abs=0.01)


def test_duplicate_labels_do_not_count_toward_max_examples(spark):
    docs_df = make_df(spark, [(doc_id, f"w{doc_id}") for doc_id in range(9)])
    labels_df = make_df(spark, 50 * [(doc_id, 0) for doc_id in range(9)], LABELS_SCHEMA)
    model = fit_toxicity(docs_df, labels_df, replace(TRAINING, max_examples=9))
    assert model.scores(pa.array([""])) == pytest.approx([0.5 / 10], abs=0.01)


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).join(
        read_table(spark, large_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_df.filter("held_out").collect()
    )
    tp = confusion_matrix[1, 1]
    # About 1 in 15 documents labeled toxic is a short text with no insult, which limits recall.
    assert (
        tp / (tp + confusion_matrix[1, 0]) > 0.88
        and tp / (tp + confusion_matrix[0, 1]) > 0.95
    )
