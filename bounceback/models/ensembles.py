"""Serialize fitted trees in MLlib's model format for scoring, persistence and explanation."""

import json
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from bounceback.sources import files
from bounceback.workspace import make_temp_path, create_literal_table


def save_ensemble(
    nodes: DataFrame,
    weights: Sequence[float],
    model_class: str,
    tree_class: str,
    settings: Estimator,
    params: Sequence[str],
    sizes: Mapping[str, int],
) -> str:
    """Write ``nodes`` (columns ``treeID`` and ``nodeData``) as an MLlib model and return its path.

    The metadata includes ``sizes`` and the impurity, depth and extra ``params`` from ``settings``.
    """
    spark = nodes.sparkSession

    def build_metadata(
        class_name: str, param_names: Sequence[str], **counts: int
    ) -> str:
        param_map = {
            name: settings.getOrDefault(name)
            for name in ("impurity", "maxDepth", *param_names)
        }
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": settings.uid,
            "timestamp": 0,
        }
        body = {
            "sparkVersion": spark.version,
            "paramMap": param_map,
            "defaultParamMap": {},
        }
        return json.dumps(header | body | counts)

    tree_metadata = build_metadata(tree_class, ())
    model_metadata = build_metadata(model_class, params, numTrees=len(weights), **sizes)
    model_path = make_temp_path(spark)
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    tables = {
        "data": nodes,
        "treesMetadata": create_literal_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(files.join(model_path, name))
    files.write_text(spark, files.join(model_path, "metadata"), model_metadata)
    return model_path
