"""A random forest trained with Spark ML and evaluated on NumPy arrays inside tasks.

Running inference in the task that reads a text avoids shuffling findings and texts.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.workspace import Workspace


@dataclass(frozen=True)
class Forest:
    """A random forest stored as flat node arrays. Both child indices of a leaf point to itself."""

    roots: np.ndarray
    children: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    chances: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's probability of label 1, averaged over the trees."""
        nodes = np.tile(self.roots, (len(rows), 1))
        while True:
            values = np.take_along_axis(rows, self.features[nodes], axis=1)
            next_nodes = self.children[
                nodes, (values > self.thresholds[nodes]).astype(int)
            ]
            if (next_nodes == nodes).all():
                return self.chances[nodes].mean(axis=1)
            nodes = next_nodes


def train_forest(
    examples: DataFrame, workspace: Workspace, trees: int, depth: int
) -> Forest:
    """Train a forest to predict ``label`` from the ``features`` array. Both labels must be present."""
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=64, seed=0
    )
    model = classifier.fit(examples.withColumn("features", array_to_vector("features")))
    model.save(model_path := workspace.new_path())
    node = F.col("nodeData")
    is_leaf = node["leftChild"] < 0
    label_counts = node["impurityStats"]
    nodes = examples.sparkSession.read.parquet(f"{model_path}/data").select(
        F.col("treeID").alias("tree"),
        node["id"].alias("number"),
        F.when(is_leaf, node["id"]).otherwise(node["leftChild"]),
        F.when(is_leaf, node["id"]).otherwise(node["rightChild"]),
        F.greatest(node["split"]["featureIndex"], F.lit(0)),
        F.coalesce(F.get(node["split"]["leftCategoriesOrThreshold"], 0), F.lit(0.0)),
        F.coalesce(
            F.try_divide(label_counts[1], label_counts[0] + label_counts[1]), F.lit(0.5)
        ),
    )
    nodes = nodes.toArrow().sort_by([("tree", "ascending"), ("number", "ascending")])
    tree_ids, node_ids, left, right, *node_attributes = (
        column.to_numpy() for column in nodes.columns
    )
    roots = np.flatnonzero(node_ids == 0)
    return Forest(
        roots, np.column_stack((left, right)) + roots[tree_ids, None], *node_attributes
    )
