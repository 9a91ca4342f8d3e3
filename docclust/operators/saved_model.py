"""Save a fitted clustering, and score new text with it in a later process."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from docclust.operators.features import IDF_SCHEMA, FeatureModel
from docclust.operators.lloyd import KMeansResult, assign_dataframe
from docclust.sources.sinks import path_exists, require_new


@dataclass(frozen=True)
class SavedClustering:
    """The centroids of a fit, without the vectors it was fitted on."""

    runs: list[dict]
    features_col: str

    def score(self, df: DataFrame, keep: tuple[str, ...] = (), group_col: str | None = None) -> DataFrame:
        """Assign rows carrying ``features``, exactly as the fit itself does: ``run_id, <keep>, cluster_id, distance``."""
        return assign_dataframe(df, self.runs, None, self.features_col, group_col, keep_cols=tuple(keep))


def save_clustering(path: str, features: FeatureModel, fit: KMeansResult) -> None:
    """Write bucket weights, centroids and their member counts to the new folder ``path``; fails if it exists."""
    require_new(fit.spark, path)
    members = {(r["run_id"], r["cluster_id"]): r["count"] for r in fit.assignments.groupBy("run_id", "cluster_id").count().collect()}
    doc = {
        "num_features": features.num_features,
        "hasher": features.hasher,
        "idf": [list(r) for r in features.idf.collect()],
        "features_col": fit.features_col,
        "runs": [{**run, "C": run["C"].tolist()} for run in fit.scoring_model()],
        "centroids": [[*row, members.get(row[:2], 0)] for row in map(tuple, fit.centroids.collect())],
    }
    fit.spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1).write.text(path)


def load_clustering(spark: SparkSession, path: str) -> tuple[FeatureModel, SavedClustering]:
    """What ``save_clustering`` wrote to ``path``."""
    doc = json.loads(spark.read.text(path, wholetext=True).first()["value"])
    rows = sorted(doc["idf"])
    features = FeatureModel(doc["num_features"], doc["hasher"], [r[3] for r in rows], spark.createDataFrame([tuple(r) for r in rows], IDF_SCHEMA))
    runs = [{**run, "C": np.array(run["C"], np.float64).reshape(len(run["ids"]), -1)} for run in doc["runs"]]
    return features, SavedClustering(runs, doc["features_col"])


def model_table(spark: SparkSession, path: str) -> DataFrame:
    """A saved single clustering as rows ``item, cluster_id, n_docs, values``.

    One row ``weights`` (``cluster_id`` -1) holds the bucket weights and the
    number of documents they were fitted on, and a row ``centroid`` for every
    centroid of the last assignment holds its coordinates and its members.
    """
    doc = json.loads(spark.read.text(path, wholetext=True).first()["value"])
    weights = sorted(doc["idf"])
    rows = [("weights", -1, weights[0][2] if weights else 0, [r[3] for r in weights])]
    rows += [("centroid", cluster_id, n, values) for _, cluster_id, values, n in doc["centroids"]]
    return spark.createDataFrame(rows, "item string, cluster_id int, n_docs long, values array<double>")


def load_or_fit(spark: SparkSession, path: str, fit: Callable[[], tuple[FeatureModel, KMeansResult]]) -> tuple[FeatureModel, SavedClustering]:
    """The clustering saved at ``path``; the first call fits and saves it.

    A scoring stream that starts with this keeps its centroids over restarts,
    whatever has become of the documents since. A folder left by a save that
    did not finish is an error; name another one.
    """
    if not path_exists(spark, path):
        save_clustering(path, *fit())
    return load_clustering(spark, path)
