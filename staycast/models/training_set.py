"""Labeled training data, partitioned and cached for repeated fitting."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, when, xxhash64

from staycast.functions.fragments import typed_array, quoted
from staycast.models.binning import (
    BinEdges,
    compute_bin_edges,
    build_binned_blocks,
    persisted,
)
from staycast.operators.features import require_columns
from staycast.schemas import LABEL
from staycast.session import cached

# Every partition sends statistics for every splittable tree node, so tiny partitions add more overhead than speedup.
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 500_000
PREFERRED_PARTITIONS = 64


@dataclass(frozen=True)
class TrainingSet:
    """A dataset of ``size`` labeled rows, ``positives`` of them canceled, with ``features`` as the model inputs.

    ``rows`` is repartitioned, sorted and cached on first read. Single-pass, order-independent work reads ``source``.
    ``binned`` returns the bin edges and binned blocks for all feature columns, computed once on first use.
    """

    source: DataFrame
    rows: DataFrame
    features: Sequence[str]
    size: int
    positives: int
    binned: Callable[[], tuple[BinEdges, RDD]]

    @property
    def can_be_learned(self) -> bool:
        """Whether there is at least one feature and both classes are present."""
        return bool(self.features) and 0 < self.positives < self.size

    @property
    def input_types(self) -> dict[str, str]:
        types = dict(self.rows.dtypes)
        return {name: types[name] for name in self.features}

    def narrowed(self, features: Sequence[str]) -> "TrainingSet":
        return replace(self, features=tuple(features))

    def edges(self) -> BinEdges:
        edges, _ = self.binned()
        return {name: edges[name] for name in self.features}

    def blocks(self) -> RDD:
        """Return the ``build_binned_blocks`` output for ``features``, with rows keyed by a hash of ``row_pos``."""
        edges, blocks = self.binned()
        column_indices = [list(edges).index(name) for name in self.features]
        if column_indices == list(range(len(edges))):
            return blocks
        return blocks.map(
            lambda block: (*block[:2], block[2].take(column_indices, axis=0))
        )

    def vectors(self, balanced: bool = False) -> DataFrame:
        """Return the rows in MLlib's input format. If ``balanced``, both classes get the same total ``weight``.

        The column metadata saves MLlib a scan to infer the number of classes and features.
        """
        feature_array = expr(typed_array(map(quoted, self.features), "double"))
        class_size = when(col(LABEL) == 1, self.positives).otherwise(
            self.size - self.positives
        )
        return self.rows.select(
            array_to_vector(feature_array).alias(
                "features", metadata={"ml_attr": {"num_attrs": len(self.features)}}
            ),
            col(LABEL)
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}),
            (self.size / 2 / class_size if balanced else lit(1.0)).alias("weight"),
        )


@contextmanager
def training_set(rows: DataFrame, features: Sequence[str]) -> Iterator[TrainingSet]:
    """Yield a ``TrainingSet`` cached until exit. ``rows`` is scanned repeatedly, so materialize costly inputs first.

    MLlib's bootstrap sampling depends on each row's partition and position. Partitioning and sorting by ``row_pos``
    makes both depend only on the data, so a seed produces the same model on any cluster and with any file layout.
    """
    require_columns(rows, ["row_pos", LABEL, *features])
    size, positives = rows.agg(count("*"), count_if(col(LABEL) == 1)).first()
    num_partitions = max(
        2,
        min(PREFERRED_PARTITIONS, size // MIN_PARTITION_ROWS),
        math.ceil(size / MAX_PARTITION_ROWS),
    )
    source = rows.selectExpr("row_pos", LABEL, *map(quoted, features))
    partitioned_df = source.repartition(num_partitions, "row_pos").sortWithinPartitions(
        "row_pos"
    )
    binned_cache, lock = [], Lock()

    def get_binned() -> tuple[BinEdges, RDD]:
        with lock:
            if not binned_cache:
                edges = compute_bin_edges(source, features, size)
                blocks = build_binned_blocks(
                    source, xxhash64("row_pos"), col(LABEL), edges, size
                )
                stack.enter_context(persisted(blocks)).count()
                binned_cache.append((edges, blocks))
        return binned_cache[0]

    with cached(partitioned_df) as cached_df, ExitStack() as stack:
        yield TrainingSet(
            source, cached_df, tuple(features), size, positives, get_binned
        )
