"""Test the classifiers on held-out labels."""

import numpy as np
import pytest

from starloom.learning.classifiers import ARTIFACT_CLASSIFIER, STAR_GALAXY_CLASSIFIER
from starloom.learning.crossfit import Classifier
from starloom.sources.tables import read_table

CLASSIFIERS = pytest.mark.parametrize(
    ("classifier", "table"),
    [(ARTIFACT_CLASSIFIER, "detections"), (STAR_GALAXY_CLASSIFIER, "source_profiles")],
    ids=["artifacts", "stars"],
)


def roc_area(scores_pdf, classifier):
    labelled_pdf = scores_pdf[scores_pdf[classifier.label].isin([0, 1])]
    ranks = labelled_pdf[classifier.score].rank()
    is_positive = labelled_pdf[classifier.label] == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def assert_every_row_is_scored(scores_pdf, input_df, classifier):
    assert sorted(scores_pdf[classifier.key]) == sorted(
        set(input_df.toPandas()[classifier.key])
    )
    assert scores_pdf[classifier.score].between(0, 1).all()


@CLASSIFIERS
def test_held_out_auc_and_saved_model_scores(
    spark, sample_dir, tmp_path, classifier, table
):
    input_df = read_table(spark, sample_dir, table)
    scores_pdf = classifier.learn(input_df, str(tmp_path)).toPandas()
    assert_every_row_is_scored(scores_pdf, input_df, classifier)
    assert roc_area(scores_pdf, classifier) >= 0.85
    assert spark.read.parquet(f"{tmp_path}/quality").first().roc_area == pytest.approx(
        roc_area(scores_pdf, classifier), abs=0.002
    )

    rescored_pdf = classifier.apply(
        input_df.where(f"{classifier.label} IS NULL").drop(classifier.label),
        str(tmp_path),
    ).toPandas()
    expected_scores = scores_pdf.set_index(classifier.key).loc[
        rescored_pdf[classifier.key], classifier.score
    ]
    np.testing.assert_allclose(rescored_pdf[classifier.score], expected_scores)


@CLASSIFIERS
def test_scores_all_rows_when_few_are_labelled(
    spark, odd_dir, tmp_path, classifier, table
):
    input_df = read_table(spark, odd_dir, table)
    assert_every_row_is_scored(
        classifier.learn(input_df, str(tmp_path)).toPandas(), input_df, classifier
    )


def test_duplicate_rows_do_not_leak_labels(spark, tmp_path):
    rng = np.random.default_rng(2)
    features = [f"f{n}" for n in range(40)]
    rows = [
        (key, int(rng.integers(2)), *rng.normal(size=40).tolist()) for key in range(240)
    ] * 5
    classifier = Classifier(
        "key", "label", {f"plain_{name}": name for name in features}, "score"
    )
    scores_pdf = classifier.learn(
        spark.createDataFrame(rows, ["key", "label", *features]), str(tmp_path)
    ).toPandas()
    assert roc_area(scores_pdf, classifier) == pytest.approx(0.5, abs=0.12)
