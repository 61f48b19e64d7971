"""Scoring with explicit model terms, as column expressions.

These restate a fitted model's arithmetic in built-in Spark expressions --
no Python per row -- so a model exported as numbers (coefficients, network
weights, centres) can score any table, and so saved models can be checked
against their own terms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def logistic_scores(df: DataFrame, terms: Sequence[tuple[str, float]], keep: Sequence[str] = ("id",)) -> DataFrame:
    """margin m = b + sum(w_i * x_i); probability 1/(1+exp(-m)); prediction 1.0 when p > 0.5."""
    weights = dict(terms)
    margin = F.lit(weights.pop("intercept"))
    for name, w in weights.items():
        margin = margin + F.lit(w) * F.col(name)
    scored = df.select(*keep, margin.alias("margin"))
    p = _sigmoid(F.col("margin"))
    return scored.select(*keep, "margin", p.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def _dense(inputs: Column, weights: list[list[float]], biases: list[float], sigmoid: bool) -> Column:
    """One layer on an ``array<double>`` of activations: W x + b, optionally through a sigmoid."""
    units = F.array(
        *[
            F.struct(F.array(*[F.lit(float(w)) for w in row]).alias("w"), F.lit(float(b)).alias("b"))
            for row, b in zip(weights, biases)
        ]
    )

    def unit(u: Column) -> Column:
        z = u["b"] + F.aggregate(F.zip_with(u["w"], inputs, lambda w, a: w * a), F.lit(0.0), lambda acc, v: acc + v)
        return _sigmoid(z) if sigmoid else z

    return F.transform(units, unit)


def _forward(x: Column, layers: list[tuple[list[list[float]], list[float]]]) -> Column:
    """The network's output array; each layer is computed once and bound for the next one."""
    weights, biases = layers[0]
    last = len(layers) == 1
    out = _dense(x, weights, biases, sigmoid=not last)
    if last:
        return out
    return F.transform(F.array(out), lambda h: _forward(h, layers[1:])).getItem(0)


def mlp_scores(
    df: DataFrame,
    features: Sequence[str],
    layers: Sequence[int],
    weights: Sequence[tuple[int, int, int, float]],
    keep: Sequence[str] = ("id",),
) -> DataFrame:
    """Forward pass of a sigmoid network with a softmax output.

    ``weights`` are (layer, unit, input, weight) rows, input -1 being the
    bias.  The whole pass is one expression in which each layer's
    activations are computed once, so filters on the scores stay small.
    Outputs raw0..raw(n-1), the last-class probability and the argmax
    prediction (ties to the lower class).
    """
    w = {(l, u, i): v for l, u, i, v in weights}
    spec = []
    for layer in range(1, len(layers)):
        n_in, n_out = layers[layer - 1], layers[layer]
        spec.append(([[w[(layer, u, i)] for i in range(n_in)] for u in range(n_out)], [w[(layer, u, -1)] for u in range(n_out)]))
    x = F.array(*[F.col(c).cast("double") for c in features])
    out = df.select(*keep, _forward(x, spec).alias("_raw"))
    n = layers[-1]
    raws = [F.col("_raw").getItem(u) for u in range(n)]
    top = F.greatest(*raws)
    denom = sum((F.exp(r - top) for r in raws[1:]), F.exp(raws[0] - top))
    prob = F.exp(raws[-1] - top) / denom
    pred = F.lit(0.0)
    for u in range(n - 1, 0, -1):
        best = F.lit(True)
        for v in range(n):
            if v < u:
                best = best & (raws[u] > raws[v])
            elif v > u:
                best = best & (raws[u] >= raws[v])
        pred = F.when(best, F.lit(float(u))).otherwise(pred)
    return out.select(
        *keep, *[r.alias(f"raw{u}") for u, r in enumerate(raws)], prob.alias("probability"), pred.alias("prediction")
    )


def nearest_centre(features: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance, ties to the lower index."""
    items = []
    for j, centre in enumerate(centres):
        d = None
        for f, v in zip(features, centre):
            diff = F.col(f) - F.lit(float(v))
            d = diff * diff if d is None else d + diff * diff
        items.append(F.struct(d.alias("d"), F.lit(j).alias("j")))
    return F.array_min(F.array(*items)).getField("j")


def assign_clusters(df: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]], out: str = "prediction") -> DataFrame:
    """Tag rows with their nearest centre's index."""
    return df.withColumn(out, nearest_centre(features, centres).cast("int"))
