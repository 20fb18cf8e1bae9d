"""Read and write factor weights as YAML.

The `factor_weights` section maps each factor name to an integer. The optional `added_factors`
section defines additional factors by mapping each name to a SQL predicate. Predicates may call the
functions registered by `register_text_functions`.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from lurewatch.factors import (
    AddedFactor,
    FactorRegistry,
    get_added_factors,
    get_factor_names,
)
from lurewatch.sources import storage
from lurewatch.sql_functions import register_text_functions

try:
    import yaml
except ImportError:
    yaml = None

WEIGHTS_SECTION = "factor_weights"
ADDED_FACTORS_SECTION = "added_factors"

# Jobs accept weights as a file path, a mapping of factor names to weights, or None.
WeightsSource = str | Mapping[str, int] | None


def read_weights(
    spark: SparkSession,
    source: WeightsSource,
    added_factors: Sequence[AddedFactor] = (),
) -> FactorRegistry:
    """Build a registry of the source's factors and `added_factors`, using the source's weights.

    Without a source, each factor keeps its default weight. Weights for unknown names are ignored.
    A file may repeat a definition from `added_factors`, but must not conflict with it.
    """
    if not isinstance(source, str):
        return FactorRegistry([*get_added_factors(source), *added_factors], source)
    config = _load_config(spark, source)
    weights = config.get(WEIGHTS_SECTION)
    predicates = config.get(ADDED_FACTORS_SECTION) or {}
    if not isinstance(weights, dict):
        raise ValueError(f"{source} has no {WEIGHTS_SECTION} mapping")
    if not isinstance(predicates, dict) or not all(
        isinstance(predicate, str) for predicate in predicates.values()
    ):
        raise ValueError(
            f"{ADDED_FACTORS_SECTION} in {source} must map names to SQL conditions"
        )
    if predicates:
        register_text_functions(spark)
    try:
        config_factors = [
            AddedFactor(str(name), weights.get(name), predicate)
            for name, predicate in predicates.items()
        ]
        remaining_factors = [
            factor
            for factor in added_factors
            if predicates.get(factor.name) != factor.test
        ]
        return FactorRegistry([*config_factors, *remaining_factors], weights)
    except ValueError as error:
        raise ValueError(f"{source}: {error}") from error


def write_weights(spark: SparkSession, path: str, weights: Mapping[str, int]) -> None:
    """Write a file for `read_weights`. Added factors' predicates are saved only if they are SQL."""
    storage.write_text(spark, path, _to_yaml(weights))


def pin_weights(
    spark: SparkSession, output_path: str, weights: Mapping[str, int]
) -> None:
    """Record a streaming job's weights. Reject changes on restart, which would mix score scales."""
    path = f"{output_path}/weights-in-use.yaml"
    if not storage.exists(spark, path):
        write_weights(spark, path, weights)
    elif storage.read_text(spark, path) != _to_yaml(weights):
        raise ValueError(f"{output_path} was begun with other weights or factors")


def _load_config(spark: SparkSession, path: str) -> dict:
    if yaml is None:
        raise ImportError("Reading a weights file needs PyYAML")
    storage.require_path(spark, path, "Weights file")
    try:
        config = yaml.safe_load(storage.read_text(spark, path))
    except yaml.YAMLError as error:
        raise ValueError(f"{path} is not valid YAML: {error}") from error
    return config if isinstance(config, dict) else {}


def _to_yaml(weights: Mapping[str, int]) -> str:
    sql_factors = (
        factor for factor in get_added_factors(weights) if isinstance(factor.test, str)
    )
    sections = {
        WEIGHTS_SECTION: {name: weights[name] for name in get_factor_names(weights)},
        ADDED_FACTORS_SECTION: {
            f.name: json.dumps(f.test, ensure_ascii=False) for f in sql_factors
        },
    }
    return "".join(
        f"{section}:\n"
        + "".join(f"  {name}: {value}\n" for name, value in entries.items())
        for section, entries in sections.items()
        if entries
    )
