"""Tests for gradient-boosted trees and the quality classifier built on them."""

import numpy as np
from pyspark.sql import functions as F

from barloom.llm import queries, recipe
from barloom.llm.boosting import fit_boosted_trees
from barloom.llm.quality import (
    filter_by_quality,
    quality_score,
    text_statistics,
    train_classifier,
)
from tests.llm.corpora import random_text, table, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(seed: int) -> str:
    return random_text(40, seed).upper().replace(" ", "!!! ")


def test_trees_generalize_feature_interaction_to_held_out_rows():
    rows = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(float)
    probabilities = fit_boosted_trees(rows[:2000], labels[:2000]).probabilities(
        rows[2000:]
    )
    assert np.mean((probabilities > 0.5) == labels[2000:]) > 0.97


def test_vectorized_prediction_matches_per_tree_traversal():
    rows = np.random.default_rng(1).integers(0, 5, size=(200, 3)).astype(float)
    model = fit_boosted_trees(
        rows, (rows.sum(axis=1) > 6).astype(float), trees=8, depth=3
    )
    for row, probability in zip(rows, model.probabilities(rows), strict=True):
        margin = model.prior
        for feature, threshold, leaf in zip(*model[1:], strict=True):
            node = 0
            while node < 7:
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf[node - 7]
        assert np.isclose(probability, 1 / (1 + np.exp(-margin)))


def test_statistics_cover_the_whole_text():
    stats = text_statistics(b"The cat sat.\nThe cat sat.\n\nEND")
    assert (stats["words"], stats["longest_word"]) == (7, 4)
    assert np.allclose([stats["stop_words"], stats["repeated_triples"]], [2 / 7, 1 / 7])
    assert np.allclose(
        [stats["repeated_lines"], stats["finished_lines"]], [1 / 3, 2 / 3]
    )
    assert set(text_statistics(b"").values()) == {0}


def test_classifier_meets_accuracy_target_on_held_out_documents(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir)
    labelled = scored.join(recipe.read_table(spark, sample_dir, "labels"), "doc_id")
    held_out = labelled.where("held_out").toPandas()
    assert (
        len(held_out) > 50 and (held_out.predicted == held_out.quality).mean() >= 0.95
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    documents = table(spark, [(doc_id, make_spam_text(doc_id)) for doc_id in range(60)])
    labels = documents.where(recipe.is_held_out(F.col("doc_id"))).withColumn(
        "quality", F.lit(0)
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    classifier = recipe.quality_classifier(documents, str(tmp_path))
    assert classifier.prior == 0 and not classifier.leaf.any()


def test_scores_and_filters_edge_case_rows(spark):
    train_rows = [
        (n, random_text(40, n) if n % 2 else make_spam_text(n)) for n in range(80)
    ]
    long_text = random_text(200_000, 7)
    edge_cases = [
        (100, None),
        (101, ""),
        (None, random_text(40, 1)),
        (102, long_text),
        *[train_rows[1]] * 2,
    ]
    documents = with_conflicting_columns(table(spark, train_rows + edge_cases))
    labels = [(n, n % 2) for n in range(80)] + [(1, 1), (3, None), (None, 0), (999, 0)]
    classifier = train_classifier(
        documents, table(spark, labels, LABELS_SCHEMA), max_rows=60
    )

    scores = dict(
        documents.select("doc_id", quality_score(F.col("text"), classifier)).collect()
    )
    assert (
        scores[100] == scores[101] and scores[None] == scores[1] > 0.9 > 0.1 > scores[0]
    )
    result = filter_by_quality(documents, classifier)
    ids = [row.doc_id for row in result.select("doc_id").collect()]
    assert (
        result.columns == documents.columns
        and ids.count(1) == 3
        and 102 in ids
        and 0 not in ids
    )


def test_empty_training_data_produces_neutral_scores(spark):
    classifier = train_classifier(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert filter_by_quality(table(spark, []), classifier).count() == 0
    assert (
        spark.range(1).select(quality_score(F.lit("any"), classifier)).first()[0] == 0.5
    )
