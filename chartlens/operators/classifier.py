"""A forest that tells two classes apart, grown, saved and applied by Spark's tasks.

The driver holds only the first splits of each tree, down to nodes that fit one task. All else lies in a table of subtrees,
which rows are sent to for their votes. So neither the number of rows nor the depth of the trees shows on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.operators.forests import BLOCK_ROWS, SUBTREE, Tree, binned, grow, packed, reached, tree_shares
from chartlens.session import scratch_path, written


class ForestWriter(MLWriter):
    """Saves a forest's parameters as usual, and its subtrees beside them."""

    def __init__(self, forest: TwoClassForest):
        super().__init__()
        self.forest = forest

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.forest, path, self.sparkSession)
        self.forest.subtrees(self.sparkSession).write.parquet(f"{path}/subtrees")


class ForestReader(DefaultParamsReader):
    def load(self, path: str) -> TwoClassForest:
        forest = super().load(path)
        forest.folder = f"{path}/subtrees"
        return forest


class TwoClassForest(Model, MLReadable, MLWritable):
    """Adds ``raw`` (votes for class 0 and 1), ``probability`` and ``prediction`` to rows."""

    features = Param(Params._dummy(), "features", "names of the input columns")
    cuts = Param(Params._dummy(), "cuts", "limits of each feature's bins")
    tops = Param(Params._dummy(), "tops", "first splits of each tree: feature, cut, left child and value of the nodes")
    shares = Param(Params._dummy(), "shares", "importance of each feature")
    folder: str | None = None

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return ForestReader(cls)

    @property
    def getNumTrees(self) -> int:
        return len(self.getOrDefault("tops"))

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault("shares"))

    def subtrees(self, spark) -> DataFrame:
        return spark.read.schema(SUBTREE).parquet(self.folder)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = written(dataset.withColumn("_row", F.monotonically_increasing_id()), "forest-rows")
        features, cuts = self.getOrDefault("features"), [np.array(c, float) for c in self.getOrDefault("cuts")]
        tops = [Tree(*top) for top in self.getOrDefault("tops")]

        def send(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Each block's rows by tree and node; where a tree has ended already, their votes instead of values."""
            number = TaskContext.get().partitionId() << 32
            for table in tables:
                for start in range(0, len(table), BLOCK_ROWS):
                    block = table.iloc[start:start + BLOCK_ROWS]
                    x, ids = binned(block, features, cuts), block["_row"].to_numpy()
                    yield pd.DataFrame([(number, -1, 0, ids.tobytes(), None, None)])
                    for t, top in enumerate(tops):
                        node, value = top.nodes(x), np.array(top.value, float)
                        for n in np.unique(node):
                            own = np.flatnonzero(node == n).astype(np.int32)
                            ended = not np.isnan(value[n])
                            yield pd.DataFrame([(number, t, n, own.tobytes(), None if ended else x[:, own].tobytes(),
                                                 np.full(len(own), value[n]).tobytes() if ended else None)])
                    number += 1

        def vote(parts: pd.DataFrame, subtrees: pd.DataFrame) -> pd.DataFrame:
            if len(parts) and len(subtrees):
                kinds = (np.int8, np.uint8, np.int32, float)
                *nodes, value = (np.frombuffer(subtrees[c][0], kind) for c, kind in zip(("feature", "cut", "left", "value"), kinds))
                parts["votes"] = [value[reached(*nodes, np.frombuffer(x, np.uint8).reshape(len(features), -1))].tobytes() for x in parts.x]
            return parts[["block", "tree", "node", "own", "votes"]]

        def add_up(parts: pd.DataFrame) -> pd.DataFrame:
            parts = parts.sort_values(["tree", "node"])  # sums of doubles depend on the order
            ids = np.frombuffer(parts.own.iloc[0], np.int64)
            yes = np.zeros(len(ids))
            for own, votes in zip(parts.own[1:], parts.votes[1:]):
                if votes is not None:
                    yes[np.frombuffer(own, np.int32)] += np.frombuffer(votes)
            return pd.DataFrame({"_row": ids, "_votes": yes})

        sent = "block long, tree int, node int, own binary, x binary, votes binary"
        dealt = written(rows.select("_row", *features).mapInPandas(send, sent), "forest-rows-by-node")
        voted = (dealt.where("x is not null").groupBy("tree", "node").cogroup(self.subtrees(rows.sparkSession).groupBy("tree", "node"))
                 .applyInPandas(vote, "block long, tree int, node int, own binary, votes binary"))
        votes = voted.unionByName(dealt.where("x is null").drop("x")).groupBy("block").applyInPandas(add_up, "_row long, _votes double")
        no, yes = F.lit(float(len(tops))) - F.col("_votes"), F.col("_votes")
        return rows.join(votes, "_row").select(
            *dataset.columns, array_to_vector(F.array(no, yes)).alias("raw"),
            array_to_vector(F.array(no / len(tops), yes / len(tops))).alias("probability"), (yes > no).cast("double").alias("prediction"))


def fit_classifier(train: DataFrame, features: Sequence[str], label: str, trees: int, depth: int, seed: int) -> TwoClassForest:
    """A forest for the classes 0 and 1 in ``label``; each split considers the square root of the number of features."""
    rows, folder = packed(train, features, label, centred=False), scratch_path(train.sparkSession, "forest-subtrees")
    gains, tops = grow(rows, features, trees, depth, 1.0, seed, math.ceil(math.sqrt(len(features))), folder)
    forest = TwoClassForest()
    forest._set(features=list(features), cuts=[c.tolist() for c in rows.cuts], shares=tree_shares(gains).tolist(),
                tops=[[top.feature, top.cut, top.left, top.value] for top in tops])
    forest.folder = folder
    return forest
