"""Cross-fitted logistic regression: labeled rows are scored out of fold to avoid label leakage."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from starloom.functions.numbers import double, is_finite
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import Sql, add_columns, aggregate_by
from starloom.sinks.tables import overwrite_table

N_FOLDS = 3
# maxIter is effectively unlimited, so training runs until it converges within the tolerance.
REGRESSION_PARAMS = {"maxIter": 2**31 - 1, "regParam": 1e-3, "tol": 1e-3}

# Number of score histogram bins used to compute ROC AUC for the quality report.
SCORE_BINS = 10_000


@dataclass(frozen=True)
class Classifier:
    """Binary classifier defined by a key column, a 0/1 label column, named features and an output score column.

    A feature expression may reference earlier features. A model is a list of weights: the intercept, then two
    per feature, one for its value and one for its missing-value indicator (null or non-finite).
    """

    key: str
    label: str
    features: Mapping[str, Sql]
    score: str

    def learn(self, df: DataFrame, output_folder: str) -> DataFrame:
        """Train and return deduplicated scores in [0, 1], saving the `model` and held-out `quality` in `output_folder`.

        Labeled rows are assigned to folds by key hash, so duplicates share a fold, and each fold is scored by a
        model trained on the other folds. The saved model averages their weights and scores the unlabeled rows.
        """
        fold_expr = f"if({self.label} IN (0, 1), int(pmod(xxhash64({self.key}), {N_FOLDS})), {N_FOLDS})"
        features_df = add_columns(df, **self.features, fold=fold_expr).select(
            self.key, self.label, "fold", *self.features
        )
        labeled_df = checkpoint(features_df.filter(f"fold < {N_FOLDS}").distinct())
        fold_labels = labeled_df.select("fold", self.label).distinct().collect()

        def fit_excluding_fold(held_out_fold: int) -> list[float]:
            if len({label for fold, label in fold_labels if fold != held_out_fold}) < 2:
                return [0.0] * (1 + len(self._terms()))
            return self._fit(labeled_df.filter(f"fold != {held_out_fold}"))

        with ThreadPoolExecutor(N_FOLDS) as pool:
            fold_weights = list(pool.map(fit_excluding_fold, range(N_FOLDS)))
        weight_literals = [
            _array_literal(weights)
            for weights in (*fold_weights, np.mean(fold_weights, axis=0))
        ]
        feature_names = ", ".join(f"'{name}'" for name in self.features)
        model_df = df.sparkSession.sql(
            f"SELECT array({feature_names}) AS features, {weight_literals[-1]} AS weights"
        )
        overwrite_table(model_df, f"{output_folder}/model")
        weights_expr = f"array({', '.join(weight_literals)})[fold]"
        overwrite_table(
            self.quality(self._scored(labeled_df, weights_expr)),
            f"{output_folder}/quality",
        )
        return (
            self._scored(features_df, weights_expr)
            .select(self.key, self.label, self.score)
            .distinct()
        )

    def apply(self, df: DataFrame, output_folder: str) -> DataFrame:
        """Score new rows with the model saved by `learn`."""
        model = df.sparkSession.read.parquet(f"{output_folder}/model").first()
        if model.features != list(self.features):
            raise ValueError(
                f"The model in {output_folder} was made for the features {model.features}."
            )
        return self._scored(
            add_columns(df, **self.features), _array_literal(model.weights)
        ).select(self.key, self.score)

    def quality(self, scores_df: DataFrame) -> DataFrame:
        """Return a single row with the label count of each class and the ROC AUC, counting ties as one half."""
        binned_df = add_columns(
            scores_df, score_bin=f"floor({self.score} * {SCORE_BINS})"
        )
        histogram_df = aggregate_by(
            binned_df,
            ["score_bin"],
            yes=f"count_if({self.label} = 1)",
            no=f"count_if({self.label} = 0)",
        )
        mann_whitney_expr = """aggregate(
            sort_array(collect_list(struct(score_bin, yes, no))), struct(0D AS wins, 0D AS below),
            (sofar, bin) -> struct(sofar.wins + bin.yes * (sofar.below + bin.no / 2), sofar.below + bin.no))"""
        return aggregate_by(
            histogram_df,
            [],
            n_positive="coalesce(sum(yes), 0)",
            n_negative="coalesce(sum(no), 0)",
            roc_area=f"try_divide({mann_whitney_expr}.wins, double(sum(yes)) * sum(no))",
        )

    def _terms(self) -> list[Sql]:
        return [
            f"if({is_finite(name)}, {branches})"
            for name in self.features
            for branches in (f"{name}, 0D", "0D, 1D")
        ]

    def _fit(self, train_df: DataFrame) -> list[float]:
        terms_df = train_df.selectExpr(
            f"{self.label} AS label", f"array({', '.join(self._terms())}) AS terms"
        )
        model = LogisticRegression(**REGRESSION_PARAMS).fit(
            terms_df.select("label", array_to_vector("terms").alias("features"))
        )
        return [model.intercept, *model.coefficients]

    def _scored(self, features_df: DataFrame, weights_expr: Sql) -> DataFrame:
        logit_expr = " + ".join(
            f"_weights[{index}] * {term}"
            for index, term in enumerate(["1", *self._terms()])
        )
        return add_columns(
            features_df,
            _weights=weights_expr,
            **{self.score: f"1 / (1 + exp(-({logit_expr})))"},
        )


def _array_literal(values: Sequence[float]) -> Sql:
    return f"array({', '.join(map(double, values))})"
