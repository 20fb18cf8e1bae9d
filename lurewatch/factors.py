"""User-defined risk factors with custom predicates.

A `FactorRegistry` maps factor names to weights and also stores the predicates of custom factors.
It is accepted wherever weights are, so one definition applies to scans, reports, evaluations and
streaming jobs.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import expr

from lurewatch.lexicon import FACTOR_NAMES, STANDARD_WEIGHTS
from lurewatch.operators.frames import referenced_columns
from lurewatch.schemas import GRAPH_DDL, GRAPH_FIELDS, TABLE_SCHEMAS

# Columns a predicate may reference: the mail, its links, its intent graph and the graph's source.
MAIL_INPUT_SCHEMA = f"{TABLE_SCHEMAS['mails']}, links array<string>"
GRAPH_INPUT_SCHEMA = f"{GRAPH_DDL}, graph_source string"

# Each factor becomes a column, so its name must not collide with these or the input columns.
_RESULT_COLUMNS = frozenset(
    """band factors fallback_reason label link_count mbox_id model msg_index offline_score outcome
    path pred_label probability reason response_id rule_label score sender_address standard_score
    status subtype text text_id triggered window_start""".split()
)

# Reserved names that weight tuning uses alongside the factor names.
_TUNING_NAMES = frozenset(
    """candidate_rank distance f1 factor fn fp legitimate mail_count none pattern phishing profile
    removed section tp weight weights""".split()
)


@dataclass(frozen=True)
class AddedFactor:
    """A custom risk factor: a name, a weight and a predicate on one mail and its intent graph.

    `test` is a SQL condition or a zero-argument function that returns a boolean column. It may
    reference columns in `MAIL_INPUT_SCHEMA` and `GRAPH_INPUT_SCHEMA`. Missing fields are null, such
    as the sender of a text-only input, and a null result does not trigger the factor.
    """

    name: str
    weight: int
    test: str | Callable[[], Column]

    def __post_init__(self):
        input_columns = re.findall(
            r"(?:^|, )(\w+) ", f"{MAIL_INPUT_SCHEMA}, {GRAPH_INPUT_SCHEMA}"
        )
        if not re.fullmatch("[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"A factor's name is a lower-case identifier, not {self.name!r}"
            )
        if self.name in _RESULT_COLUMNS.union(_TUNING_NAMES, input_columns):
            raise ValueError(f"The name {self.name} is taken by a column of the scan")

    def condition(self) -> Column:
        """Return the predicate as a column expression, without null handling."""
        return expr(self.test) if isinstance(self.test, str) else self.test()

    def fires(self) -> Column:
        """Return the predicate aliased to the factor's name, treating null as false."""
        return self.condition().eqNullSafe(True).alias(self.name)

    @cached_property
    def reads(self) -> frozenset[str]:
        """The input columns referenced by the predicate. Raises ValueError if it is invalid."""
        empty_df = SparkSession.active().createDataFrame(
            [], f"{MAIL_INPUT_SCHEMA}, {GRAPH_INPUT_SCHEMA}"
        )
        try:
            # Filter analysis rejects aggregates, window functions and non-boolean expressions.
            empty_df.filter(self.condition())
            return referenced_columns(empty_df, self.fires())
        except AnalysisException as error:
            error_message = str(error).splitlines()[0]
            raise ValueError(
                f"The test of {self.name} is unfit: {error_message}"
            ) from error

    @property
    def reads_graph(self) -> bool:
        """Whether the predicate references graph columns, which a model response can change."""
        return not self.reads.isdisjoint([*GRAPH_FIELDS, "graph_source"])


class FactorRegistry(Mapping[str, int]):
    """Mapping of factor names to weights, in reporting order: standard first, then custom.

    If provided, `weights` overrides all defaults and must include every factor.
    """

    def __init__(
        self,
        added: Iterable[AddedFactor] = (),
        weights: Mapping[str, int] | None = None,
    ):
        self.added = tuple(added)
        defaults = STANDARD_WEIGHTS | {
            factor.name: factor.weight for factor in self.added
        }
        if len(defaults) < len(FACTOR_NAMES) + len(self.added):
            raise ValueError("Every factor needs a name of its own")
        self._weights = {
            name: (defaults if weights is None else weights).get(name)
            for name in defaults
        }
        if invalid_names := [
            name for name, weight in self._weights.items() if type(weight) is not int
        ]:
            raise ValueError(
                f"There is no integer weight for {', '.join(invalid_names)}"
            )

    def add(
        self, name: str, weight: int, test: str | Callable[[], Column]
    ) -> "FactorRegistry":
        """Return a new registry with the given factor appended."""
        added = [*self.added, AddedFactor(name, weight, test)]
        return FactorRegistry(added, {**self, name: weight})

    def __getitem__(self, name: str) -> int:
        return self._weights[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._weights)

    def __len__(self) -> int:
        return len(self._weights)


def get_added_factors(weights: Mapping) -> tuple[AddedFactor, ...]:
    """Return a registry's custom factors, or an empty tuple for a plain weights mapping."""
    return weights.added if isinstance(weights, FactorRegistry) else ()


def get_factor_names(weights: Mapping) -> tuple[str, ...]:
    """Return all standard and custom factor names for `weights`, in reporting order."""
    return FACTOR_NAMES + tuple(factor.name for factor in get_added_factors(weights))
