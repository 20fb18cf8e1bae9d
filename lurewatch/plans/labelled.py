"""Load a data directory's labelled datasets for the learning and quality queries."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.operators.baseline import Baseline, fit_baseline
from lurewatch.operators.datasets import usable
from lurewatch.sources.catalog import load


def load_labelled_set(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Load the usable rows of the 'train' or 'test' set."""
    return usable(load(spark, data_dir, f"{split}_texts"))


def load_and_fit_baseline(spark: SparkSession, data_dir: str) -> Baseline:
    """Load the training set and fit a new baseline model on it."""
    return fit_baseline(load_labelled_set(spark, data_dir, "train"))
