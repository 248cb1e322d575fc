"""Candidate features for feature selection: passthrough numeric columns and the one-hot encoded time of day."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from staycast.operators.features import TIMES_OF_DAY, all_not_null_sql
from staycast.schemas import KEY, NUMERIC_PREPARED_COLUMNS
from staycast.sources.tables import collect_bounded

ENCODED_COLUMN = "arrivaltimeofday"
CANDIDATE_GROUPS = ("categorical_features", "numerical_features")


@dataclass(frozen=True)
class Encoding:
    """The ``categories`` to one-hot encode and the ``plain`` columns to pass through unchanged."""

    categories: Sequence[str]
    plain: Sequence[str]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        feature_groups: Mapping[str, StructType],
        encode_categoricals: bool = True,
    ) -> "Encoding":
        """Select candidates from the categorical and numerical feature groups, and fit the categories on ``train_df``.

        If ``encode_categoricals`` is false, only the numerical group is used.
        """
        group_names = (
            CANDIDATE_GROUPS if encode_categoricals else ("numerical_features",)
        )
        group_columns = dict.fromkeys(
            column
            for name in group_names
            if name in feature_groups
            for column in feature_groups[name].names
        )
        passthrough_columns = [
            column
            for column in group_columns
            if column in NUMERIC_PREPARED_COLUMNS and column != KEY
        ]
        if not encode_categoricals:
            return cls([], passthrough_columns)
        categories_df = (
            train_df.filter(all_not_null_sql([*passthrough_columns, ENCODED_COLUMN]))
            .select(ENCODED_COLUMN)
            .distinct()
        )
        return cls(
            sorted(
                row[0]
                for row in collect_bounded(
                    categories_df, "times of day", len(TIMES_OF_DAY)
                )
            ),
            passthrough_columns,
        )

    @classmethod
    def needed_for(cls, features: Collection[str]) -> "Encoding":
        """Return the encoding that produces the indicator columns among a model's input ``features``."""
        indicators = {
            f"{ENCODED_COLUMN}_{category}": category
            for category in sorted(TIMES_OF_DAY)
        }
        passthrough_columns = [name for name in features if name not in indicators]
        return cls(
            [category for name, category in indicators.items() if name in features],
            passthrough_columns,
        )

    @property
    def candidates(self) -> list[str]:
        return [
            *(f"{ENCODED_COLUMN}_{category}" for category in self.categories),
            *self.plain,
        ]

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add one 0/1 indicator column per category. Null and unseen values are encoded as all zeros."""
        indicators = [
            col(ENCODED_COLUMN).eqNullSafe(category).cast("double")
            for category in self.categories
        ]
        return df.withColumns(dict(zip(self.candidates, indicators, strict=False)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null in any passthrough column and add the indicator columns."""
        return self.with_indicators(df.filter(all_not_null_sql(self.plain)))

    def to_document(self) -> dict[str, list[str]]:
        return {
            "candidates": self.candidates,
            "categories": list(self.categories),
            "plain": list(self.plain),
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Sequence[str]]) -> "Encoding":
        return cls(document["categories"], document["plain"])
