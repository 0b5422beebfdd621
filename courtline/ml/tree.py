"""Binary classification tree split on deviance (entropy), without pruning.

MLlib grows the tree level by level: each level is one pass in which every
task sums class counts per node, feature and candidate threshold, and the
driver picks the best split per node. Continuous predictors are binned into
quantile-based candidate thresholds, so the cost per level does not depend on
the number of distinct values.

Growth stops at a node with fewer than ``min_child`` rows on a side of every
split, at ``max_depth``, or when the best split gains less than
``min_gain_share`` of the root's entropy. A classic deviance tree instead
refuses to split a node whose own deviance is under a share of the root's;
MLlib has no such node threshold, so the gain floor is the nearest rule it
offers, and the two trees are alike but not equal.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES_VECTOR = "_features"


@dataclass
class TreeFit:
    features: list[str]
    model: DecisionTreeClassificationModel

    def transform(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        assembled = VectorAssembler(inputCols=list(self.features), outputCol=FEATURES_VECTOR,
                                    handleInvalid="error").transform(df)
        scored = self.model.setPredictionCol(prediction).transform(assembled)
        return scored.drop(FEATURES_VECTOR, "rawPrediction", "probability")

    @property
    def depth(self) -> int:
        return self.model.depth

    @property
    def num_nodes(self) -> int:
        return self.model.numNodes


def _entropy_bits(share: float) -> float:
    if share <= 0.0 or share >= 1.0:
        return 0.0
    return -(share * math.log2(share) + (1 - share) * math.log2(1 - share))


def fit_tree(train: DataFrame, label: str, features: Sequence[str], max_depth: int = 30,
             min_child: int = 5, min_gain_share: float = 0.01, max_bins: int = 128,
             seed: int = 10000) -> TreeFit:
    """Grow a deviance tree of ``label`` on ``features`` over ``train``.

    ``train`` should be materialised: each tree level reads it once.
    """
    share = train.agg(F.avg(F.col(label).cast("double"))).first()[0]
    root = _entropy_bits(float(share or 0.0))
    assembled = VectorAssembler(inputCols=list(features), outputCol=FEATURES_VECTOR,
                                handleInvalid="error").transform(
        train.withColumn(label, F.col(label).cast("double")))
    clf = DecisionTreeClassifier(labelCol=label, featuresCol=FEATURES_VECTOR,
                                 impurity="entropy", maxDepth=max_depth,
                                 minInstancesPerNode=min_child,
                                 minInfoGain=min_gain_share * root, maxBins=max_bins,
                                 seed=seed, cacheNodeIds=True, checkpointInterval=10)
    return TreeFit(list(features), clf.fit(assembled))
