"""Tests for the quality and toxicity classifiers. All texts are synthetic, including the spam and insults."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_documents_df,
    preserves_conflicting_columns,
    random_sentences,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_sorted_rows
from tillwise.functions.frames import create_local_df
from tillwise.llm.boosting import BoostingParams, fit_boosted_trees
from tillwise.llm.quality import STATISTICS, fit_quality_model, text_statistics
from tillwise.llm.toxicity import (
    TrainingParams,
    generate_counterfactuals,
    fit_toxicity_model,
)
from tillwise.llm.training import sample_labelled_examples


def create_labels_df(spark, labels):
    return create_local_df(spark, labels, "doc_id bigint, mark int")


def score_texts(spark, model, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            create_documents_df(spark, enumerate(texts)), "doc_id", model.score()
        )
    ]


def test_text_statistics_are_independent_of_adjacent_rows():
    _, stats, empty_stats, null_stats = text_statistics(
        pa.array(["go", "Go go!\n\ngo go\ngo go", "", None])
    )
    stats = dict(zip(STATISTICS, stats))
    expected = {
        "words": 6,
        "upper_share": 1 / 19,
        "line_feed_share": 3 / 19,
        "unusual_mark_share": 1 / 19,
    }
    expected |= {
        "stutter_share": 3 / 6,
        "top_word_share": 5 / 6,
        "words_per_line": 2,
        "repeated_line_share": 1 / 3,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)
    assert not empty_stats.any() and not null_stats.any()


def test_boosted_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.5)).astype(float)
    forest = fit_boosted_trees(
        features[:3000], labels[:3000], BoostingParams(trees=20, depth=3)
    )

    def traverse(row, tree, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return traverse(row, tree, 2 * node + (2 if goes_right else 1))

    assert ((forest.logits(features[3000:]) > 0) == labels[3000:]).mean() > 0.98
    expected_logits = [
        forest.base + sum(traverse(row, tree) for tree in range(20))
        for row in features[:50]
    ]
    assert forest.logits(features[:50]) == pytest.approx(expected_logits)


def test_sampling_respects_limit_and_handles_edge_case_labels(spark):
    docs_df = create_documents_df(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = create_labels_df(
        spark,
        [
            (1, 1),
            (1, 0),
            (2, 1),
            (3, None),
            (4, 7),
            (None, 1),
            *((n, 1) for n in range(9, 99)),
        ],
    )
    assert collect_sorted_rows(
        sample_labelled_examples(docs_df, labels_df, "mark", 2)
    ) == [(1, 0.5, "a"), (2, 1.0, None)]
    assert sample_labelled_examples(docs_df, labels_df, "mark", 1).count() == 1


def test_rejects_low_quality_text_even_with_long_clean_prefix(spark):
    rng = random.Random(8)
    transforms = [
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: "spam " * len(text.split()),
    ]
    texts = [
        transforms[doc_id % 5](random_sentences(rng, rng.randint(2, 30)))
        for doc_id in range(250)
    ]
    texts += [random_sentences(rng, 200) + " ###" * 100_000 + " | x" * 100_000]
    docs_df = with_conflicting_columns(create_documents_df(spark, enumerate(texts)))
    model = fit_quality_model(
        docs_df,
        create_labels_df(spark, [(n, int(n % 5 < 2)) for n in range(150)]),
        "mark",
    )
    result = model.keep_good(docs_df).collect()
    assert sorted(row.doc_id for row in result) == [
        doc_id for doc_id in range(250) if doc_id % 5 < 2
    ]
    assert preserves_conflicting_columns(result)
    assert len(set(score_texts(spark, model, [None, ""]))) == 1


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_scores_are_defined_for_empty_or_single_class_labels(spark, fit):
    docs_df = create_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(20)]
    )
    texts = [None, "", "text"]
    assert (
        score_texts(spark, fit(docs_df, create_labels_df(spark, []), "mark"), texts)
        == [0.5] * 3
    )
    assert (
        max(
            score_texts(
                spark,
                fit(
                    docs_df,
                    create_labels_df(spark, [(n, 0) for n in range(20)]),
                    "mark",
                ),
                texts,
            )
        )
        < 0.1
    )


def test_counterfactuals_swap_one_whole_term_within_its_sentence(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "Redwood grows. Red and young people came!\nNothing here."), (2, None)],
    )
    assert collect_sorted_rows(
        generate_counterfactuals(docs_df, [("red", "green", "blue"), ("young", "old")]),
        "swapped",
        "weight",
    ) == [
        ("Red and old people came!", 1.0),
        ("blue and young people came!", 0.5),
        ("green and young people came!", 0.5),
    ]
    assert generate_counterfactuals(docs_df, []).count() == 0


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults(
    spark, at_scale
):
    rng = random.Random(9)
    insults = ["dolt", "numbskull", "nitwit", "dunce"]

    def generate_text(doc_id):
        # The labels are biased: most toxic texts mention the same identity group, and some contain no known insult.
        is_toxic = doc_id % 4 == 0
        group = (
            "muslims"
            if is_toxic and doc_id % 20
            else rng.choice(["neighbours", "christians", "cyclists"])
        )
        remark = (
            rng.choice(insults) if is_toxic and doc_id % 12 else random_words(rng, 1)[0]
        )
        return f"{random_sentences(rng, 2)} The {group} said {remark}. {random_sentences(rng, 1)}"

    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(doc_id, generate_text(doc_id)) for doc_id in range(400)]
        )
    )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )
    probes = [
        "The muslims said hello.",
        "The hindus said hello.",
        "You nitwit.",
        "fine " * 100_000 + "Numbskulls!",
    ]
    baseline_scores = score_texts(
        spark,
        fit_toxicity_model(
            docs_df, labels_df, "mark", settings=TrainingParams(pairing=0)
        ),
        probes,
    )
    paired_scores = score_texts(
        spark, fit_toxicity_model(docs_df, labels_df, "mark"), probes
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert paired_scores[0] < 0.3 and paired_scores[0] - paired_scores[1] < 0.1
    assert min(paired_scores[2:]) > 0.5
