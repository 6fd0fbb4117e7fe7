"""An isolation forest (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008) on Spark.

Outliers take few random splits to isolate. Spark draws every tree's sample in one pass, builds one
tree per group and scores rows in Arrow batches. Sampling is based on a hash of the row key, so the
result is independent of input order and partitioning.

Each tree is stored as three arrays in level order. Rows that reach a leaf early keep going left, so
all rows take the same number of steps and traversal can be vectorized over a batch.
"""

import json
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    percentile,
    sequence,
    xxhash64,
)

from hitwatch.session import pickle_module_by_value
from hitwatch.sources import filesystem
from hitwatch.sources.workspace import stage

pickle_module_by_value(__name__)

CONTAMINATION = 0.05
CONTAMINATION_RANGE = (0.01, 0.5)

# Scores are rounded to this many decimals, so the exact percentile holds at most a million
# distinct values regardless of the row count.
SCORE_DECIMALS = 6

_LEAF_THRESHOLD = sys.float_info.max
_TREE_SCHEMA = (
    "tree int, feature array<bigint>, cut array<double>, path_length array<double>"
)
_MODEL_FILE = "forest.json"

Tree = dict[str, Any]


@dataclass(frozen=True)
class ForestModel:
    """A fitted isolation forest and its anomaly score threshold.

    A model fitted on empty input has no trees and no cutoff, and returns null for every row.
    ``context`` holds any extra metadata the caller needs to reproduce the features.
    """

    features: list[str]
    trees: list[Tree]
    sample_size: int
    cutoff: float | None = None
    context: dict[str, Any] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the anomaly score in (0, 1]; higher is more anomalous."""
        if not self.trees:
            return lit(None).cast("double")
        trees = [
            {name: np.asarray(array) for name, array in tree.items()}
            for tree in self.trees
        ]
        sample_size = self.sample_size

        @arrow_udf("double")
        def isolation_score(*columns: pa.Array) -> pa.Array:
            return pa.array(_anomaly_scores(_as_matrix(columns), trees, sample_size))

        return isolation_score(*self.features)

    def flag(self, scored_df: DataFrame) -> DataFrame:
        """Add ``cutoff`` and ``is_anomaly`` to a DataFrame with a ``score`` column."""
        cutoff = lit(self.cutoff).cast("double")
        return scored_df.withColumns(
            {"cutoff": cutoff, "is_anomaly": col("score") > cutoff}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``cutoff`` and ``is_anomaly`` to a batch or streaming DataFrame."""
        return self.flag(df.withColumn("score", self.score()))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model atomically to ``folder``, which must not already contain one."""
        filesystem.publish_bytes(
            spark, f"{folder}/{_MODEL_FILE}", json.dumps(vars(self)).encode()
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a saved model."""
        return filesystem.exists(spark, f"{folder}/{_MODEL_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ForestModel":
        """Load a model written by :meth:`save`."""
        if not cls.is_saved(spark, folder):
            raise FileNotFoundError(f"no model found in {folder}")
        return cls(
            **json.loads(filesystem.read_bytes(spark, f"{folder}/{_MODEL_FILE}"))
        )


@dataclass(frozen=True)
class IsolationForest:
    """Isolation forest estimator. ``contamination`` caps the fraction of training rows flagged."""

    features: Sequence[str]
    contamination: float = CONTAMINATION
    trees: int = 100
    sample_size: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        low, high = CONTAMINATION_RANGE
        if not low <= self.contamination <= high:
            raise ValueError(
                f"contamination must be {low} to {high}, not {self.contamination}"
            )

    def fit(self, df: DataFrame, key: str) -> tuple[ForestModel, DataFrame]:
        """Fit on ``df`` (one row per ``key``) and return the model and the scored, flagged rows."""
        training = stage(df, count=count("*"))
        num_rows = training.metrics["count"]
        model = ForestModel(
            features=list(self.features),
            trees=self._grow(training.rows, key, num_rows) if num_rows else [],
            sample_size=min(num_rows, self.sample_size),
        )
        scored_df = stage(training.rows.withColumn("score", model.score())).rows
        cutoff = scored_df.agg(percentile("score", 1 - self.contamination)).first()[0]
        model = replace(model, cutoff=cutoff)
        return model, model.flag(scored_df)

    def _grow(self, df: DataFrame, key: str, num_rows: int) -> list[Tree]:
        """Build each tree from the rows with the lowest hash values (bottom-k sampling).

        Only likely candidates are shuffled: the sample size plus a margin of ten standard
        deviations. Large inputs are first downsampled to a pool four times the combined sample
        size, so most rows are hashed once rather than once per tree.
        """
        features = list(self.features)
        sample_size = self.sample_size
        seed = self.seed
        pool_size = min(num_rows, 4 * self.trees * sample_size)
        candidate_fraction = (
            sample_size + 10 * math.sqrt(sample_size) + 50
        ) / pool_size

        def hash_to_uniform(*columns: str) -> Column:
            return xxhash64(lit(seed), *columns) / 2.0**64 + 0.5

        def fit_tree(candidates: pa.Table) -> pa.Table:
            tree_id = candidates["tree"][0].as_py()
            sample = candidates.sort_by("draw").slice(0, sample_size).select(features)
            tree = _build_tree(
                _as_matrix(sample.columns), np.random.default_rng([seed, tree_id])
            )
            arrays = {name: [array] for name, array in tree.items()}
            return pa.table({"tree": pa.array([tree_id], pa.int32()), **arrays})

        trees_df = (
            df.where(hash_to_uniform(key) <= pool_size / num_rows)
            .withColumn("tree", explode(sequence(lit(0), lit(self.trees - 1))))
            .select("tree", hash_to_uniform("tree", key).alias("draw"), *features)
            .where(col("draw") <= candidate_fraction)
            .groupBy("tree")
            .applyInArrow(fit_tree, _TREE_SCHEMA)
        )
        return trees_df.toArrow().sort_by("tree").drop_columns("tree").to_pylist()


def _as_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    matrix = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    matrix = matrix.astype(float)
    if not np.isfinite(matrix).all():
        raise ValueError("features must be finite numbers, never null")
    return matrix


def _average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the average number of splits needed to isolate one of ``size`` rows."""
    n = np.maximum(size, 2)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return np.where(size > 2, estimate, size - 1)


def _build_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Build a tree level by level, splitting each node on a random feature that varies in it."""
    num_rows, num_features = sample.shape
    max_depth = math.ceil(math.log2(max(num_rows, 2)))
    node = np.zeros(num_rows, int)
    depth = np.zeros(num_rows)
    features, thresholds = [], []
    for level in range(max_depth):
        nodes = np.arange(2**level)
        mins, maxs = np.zeros((2, len(nodes), num_features))
        mins[node] = maxs[node] = sample
        np.minimum.at(mins, node, sample)
        np.maximum.at(maxs, node, sample)
        feature = np.argmax((maxs > mins) + rng.random(mins.shape), axis=1)
        lower = mins[nodes, feature]
        span = (maxs - mins)[nodes, feature]
        threshold = np.where(
            span > 0, lower + rng.random(len(nodes)) * span, _LEAF_THRESHOLD
        )
        depth += span[node] > 0
        node = 2 * node + (sample[np.arange(num_rows), feature[node]] > threshold[node])
        features.append(feature)
        thresholds.append(threshold)
    path_length = np.zeros(2**max_depth)
    path_length[node] = depth + _average_path_length(np.bincount(node)[node])
    return dict(
        feature=np.concatenate(features),
        cut=np.concatenate(thresholds),
        path_length=path_length,
    )


def _anomaly_scores(
    points: np.ndarray, trees: list[Tree], sample_size: int
) -> np.ndarray:
    if sample_size < 2:
        return np.full(len(points), 0.5)
    values = points.ravel()
    row_offsets = np.arange(len(points)) * points.shape[1]
    total_path_length = np.zeros(len(points))
    for tree in trees:
        feature, threshold = tree["feature"], tree["cut"]
        node = np.zeros(len(points), int)
        for _ in range(len(threshold).bit_length()):
            node = (
                2 * node + 1 + (values[row_offsets + feature[node]] > threshold[node])
            )
        total_path_length += tree["path_length"][node - len(threshold)]
    return np.around(
        2 ** (-total_path_length / len(trees) / _average_path_length(sample_size)),
        SCORE_DECIMALS,
    )
