"""Settings for the rule mining and recommendation pipelines."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartlore.functions.thresholds import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    validate_positive,
    validate_fraction,
)
from cartlore.operators.balancing import rebalance
from cartlore.operators.mining import mine_itemsets
from cartlore.operators.recommend import Recommender
from cartlore.operators.rules import generate_rules


@dataclass(frozen=True)
class RunSettings:
    """Thresholds and options for a run, with methods that apply them to its three steps.

    Attributes:
        strict: fail on an invalid line of text instead of quarantining it.
        strategy: the mining strategy; see ``mine_itemsets``.
        n_groups: the number of groups to split the search into.
        n_profile_partitions: the number of partitions to rebalance profiles into before scoring.
            By default, text input is rebalanced across all cores and tables are not repartitioned.
    """

    min_support: float = DEFAULT_MIN_SUPPORT
    min_confidence: float = DEFAULT_MIN_CONFIDENCE
    strict: bool = False
    strategy: str = "sharded"
    n_groups: int | None = None
    n_profile_partitions: int | None = None

    def __post_init__(self) -> None:
        validate_fraction("min_support", self.min_support)
        validate_fraction("min_confidence", self.min_confidence)
        validate_positive("n_groups", self.n_groups)
        validate_positive("n_profile_partitions", self.n_profile_partitions)

    def mine(self, baskets: DataFrame, cache_input: bool = True) -> DataFrame:
        """Mine frequent itemsets from the baskets."""
        return mine_itemsets(
            baskets,
            self.min_support,
            strategy=self.strategy,
            n_groups=self.n_groups,
            cache_input=cache_input,
        )

    def rules(self, itemsets: DataFrame) -> DataFrame:
        """Generate association rules from the itemsets."""
        return generate_rules(itemsets, self.min_confidence)

    @contextmanager
    def recommending(
        self, profiles: DataFrame, rules: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame with the top recommendation for each profile.

        Materialize it inside the ``with`` block, because the rules are released on exit.
        """
        if self.n_profile_partitions:
            profiles = rebalance(profiles, self.n_profile_partitions)
        with Recommender(rules) as recommender:
            yield recommender.best(profiles)


DEFAULT_SETTINGS = RunSettings()
