"""Readers of fitted models: feature lists, coefficients, weights, trees, centres.

All of these are bounded by the model's size (terms, weights, trees, k), not
by the data, so reading them on the driver is safe.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel, MultilayerPerceptronClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel


def stage(model: PipelineModel, kind: type):
    for s in model.stages:
        if isinstance(s, kind):
            return s
    raise ValueError(f"model has no {kind.__name__} stage")


def feature_list(model: PipelineModel) -> list[str]:
    """The ordered input columns the model was trained on."""
    try:
        return list(stage(model, VectorAssembler).getInputCols())
    except ValueError:
        from pyspark.ml.feature import SQLTransformer

        first = stage(model, SQLTransformer).getStatement()
        return [first.split("coalesce(`", 1)[1].split("`", 1)[0]]


def logistic_terms(model: PipelineModel) -> list[tuple[str, float]]:
    """(term, coefficient) on the raw feature scale, then the intercept."""
    lr = stage(model, LogisticRegressionModel)
    names = feature_list(model)
    return [(n, float(w)) for n, w in zip(names, lr.coefficients.toArray())] + [("intercept", float(lr.intercept))]


def mlp_layers(model: PipelineModel) -> list[int]:
    return list(stage(model, MultilayerPerceptronClassificationModel).getLayers())


def mlp_weights(model: PipelineModel) -> list[tuple[int, int, int, float]]:
    """(layer, unit, input, weight) for every weight; input -1 is the bias.

    MLlib stores, per layer, an (outputs x inputs) matrix in column-major
    order followed by the layer's biases.
    """
    m = stage(model, MultilayerPerceptronClassificationModel)
    flat = m.weights.toArray()
    layers = list(m.getLayers())
    out, pos = [], 0
    for layer, (n_in, n_out) in enumerate(zip(layers[:-1], layers[1:]), start=1):
        for j in range(n_in):
            for i in range(n_out):
                out.append((layer, i, j, float(flat[pos + j * n_out + i])))
        pos += n_in * n_out
        for i in range(n_out):
            out.append((layer, i, -1, float(flat[pos + i])))
        pos += n_out
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


def gbt_trees(model: PipelineModel) -> list[tuple[int, float, int, int]]:
    """(tree, weight, depth, n_leaves) in boosting order."""
    g = stage(model, GBTRegressionModel)
    out = []
    for t, (tree, w) in enumerate(zip(g.trees, g.treeWeights)):
        out.append((t, float(w), int(tree.depth), int((tree.numNodes + 1) // 2)))
    return out


def kmeans_centres(model: PipelineModel) -> list[list[float]]:
    """Centres in the model's published numbering (ascending coordinates)."""
    from scorelane.models.estimators import ordered_centres

    return ordered_centres([c.tolist() for c in stage(model, KMeansModel).clusterCenters()])
