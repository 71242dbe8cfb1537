"""Train and apply the classifiers on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.learning.classifiers import ARTIFACT_CLASSIFIER, STAR_GALAXY_CLASSIFIER
from starloom.plans.lineage import new_scratch_path
from starloom.sources.tables import read_table


def classify_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every detection from 0 (real) to 1 (artifact)."""
    return ARTIFACT_CLASSIFIER.learn(
        read_table(spark, data_dir, "detections"), new_scratch_path(spark, "artifacts")
    )


def classify_star_galaxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every light profile from 0 (galaxy) to 1 (star)."""
    return STAR_GALAXY_CLASSIFIER.learn(
        read_table(spark, data_dir, "source_profiles"),
        new_scratch_path(spark, "stellarity"),
    )
