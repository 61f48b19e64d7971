"""The model families, with the parameters the jobs train with.

Every trainer returns a ``PipelineModel`` whose first stage assembles the
feature columns, so the saved model carries its own ordered feature list and
the scorer never restates it.  Seeds are always passed explicitly: PySpark's
default seed is derived from a per-process string hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, SQLTransformer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelane.operators.features import assembler
from scorelane.sources.files import cached

LOGISTIC_PARAMS = dict(
    maxIter=10, regParam=0.3, elasticNetParam=0.8, standardization=True, fitIntercept=True,
    tol=1e-6, threshold=0.5, family="binomial", aggregationDepth=2,
)
MLP_LAYERS = (9, 5, 12, 2)
MLP_PARAMS = dict(maxIter=100, tol=1e-6, seed=-763139545, blockSize=128, solver="l-bfgs", stepSize=0.03)
GBT_PARAMS = dict(
    maxIter=90, maxDepth=5, maxBins=32, stepSize=0.1, subsamplingRate=1.0, lossType="squared",
    seed=-131597770, minInstancesPerNode=1, checkpointInterval=10, featureSubsetStrategy="all",
)
#: Combinations of bins that one task of a boosting round takes.
CELLS_PER_TASK = 50_000
KMEANS_PARAMS = dict(maxIter=5, tol=1e-4, initMode="k-means||", initSteps=2, seed=-1689246527, distanceMeasure="euclidean")


def fit_on_cached(train: DataFrame, features: Sequence[str], estimator, keep: Sequence[str] = ()) -> PipelineModel:
    """Assemble the features once, keep those rows in memory for the iterations, fit, release.

    Iterative fits pass over their input many times; without this each pass
    would re-read and re-clean the source.  Only the feature vector and the
    ``keep`` columns (label) are cached.
    """
    assemble = assembler(features)
    rows = cached(assemble.transform(train).select("features", *keep))
    try:
        fitted = estimator.fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel(stages=[assemble, fitted])


def fit_logistic(train: DataFrame, features: Sequence[str], label: str, **overrides) -> PipelineModel:
    """Binary elastic-net logistic regression on standardised features."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, **{**LOGISTIC_PARAMS, **overrides})
    return fit_on_cached(train, features, lr, [label])


def fit_mlp(train: DataFrame, features: Sequence[str], label: str, layers: Sequence[int] = MLP_LAYERS, **overrides) -> PipelineModel:
    """Feed-forward network: sigmoid hidden layers, softmax output, L-BFGS."""
    mlp = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol=label, layers=list(layers), **{**MLP_PARAMS, **overrides}
    )
    return fit_on_cached(train, features, mlp, [label])


def split_values(rows: DataFrame, features: Sequence[str], bins: int) -> dict[str, list[float]]:
    """At most ``bins`` values of each feature, ascending: all if there are so few, otherwise evenly spaced in rank."""
    ranks = [i / 1000 for i in range(1001)]
    found = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), ranks, 10_000).alias(f) for f in features]).first()
    values = {}
    for f in features:
        ranked = found[f] or [0.0]
        distinct = sorted(set(ranked))
        values[f] = distinct if len(distinct) <= bins else sorted({ranked[(2 * i + 1) * 1000 // (2 * bins)] for i in range(bins)})
    return values


def nearest_value(feature: str, values: Sequence[float]) -> Column:
    """The value nearest to the feature; the lower one at a midpoint, where trees go left."""
    nearest = F.lit(values[-1])
    for low, high in reversed(list(zip(values, values[1:]))):
        nearest = F.when(F.col(feature) <= (low + high) / 2, low).otherwise(nearest)
    return nearest


def binned_rows(rows: DataFrame, features: Sequence[str], label: str, bins: int) -> DataFrame:
    """One row per occupied combination of the features' bins: the bins' values, the mean label and the number of rows.

    Trees split between bins only, so for squared loss these rows say all that the single ones do, and there are at most
    ``bins`` to the power of the number of features, however many rows there were.
    """
    values = split_values(rows, features, bins)
    cells = rows.select(*[nearest_value(f, values[f]).alias(f) for f in features], F.col(label).cast("double").alias(label))
    return cells.groupBy(*features).agg(F.avg(label).alias(label), F.count("*").cast("double").alias("n_rows"))


def fit_gbt(train: DataFrame, features: Sequence[str], label: str, **overrides) -> PipelineModel:
    """Gradient-boosted regression trees.

    With squared loss, and every row used in every round, they are fitted on weighted combinations of bins.
    """
    params = {**GBT_PARAMS, **overrides}
    gbt = GBTRegressor(featuresCol="features", labelCol=label, **params)
    if (params["lossType"], params["subsamplingRate"], params["minInstancesPerNode"]) != ("squared", 1.0, 1):
        return fit_on_cached(train, features, gbt, [label])
    cells = cached(binned_rows(train, features, label, params["maxBins"]))
    try:
        # Every round runs several small jobs; few combinations need few tasks.
        few = cells.coalesce(1 + cells.count() // CELLS_PER_TASK)
        return fit_on_cached(few, features, gbt.setWeightCol("n_rows"), [label, "n_rows"])
    finally:
        cells.unpersist()


def nearest_centre_sql(features: Sequence[str], centres: Sequence[Sequence[float]]) -> str:
    """SQL for the index of the nearest centre by squared Euclidean distance, ties to the lower index."""
    items = []
    for j, centre in enumerate(centres):
        terms = " + ".join(
            f"(`{f}` - CAST('{float(v)!r}' AS DOUBLE)) * (`{f}` - CAST('{float(v)!r}' AS DOUBLE))"
            for f, v in zip(features, centre)
        )
        items.append(f"named_struct('d', {terms}, 'j', {j})")
    return f"array_min(array({', '.join(items)})).j"


def ordered_centres(centres: Sequence[Sequence[float]]) -> list[list[float]]:
    """Centres sorted by their first coordinate, ties by the next ones."""
    return sorted([list(map(float, c)) for c in centres])


def fit_kmeans(train: DataFrame, features: Sequence[str], k: int, **overrides) -> PipelineModel:
    """Euclidean k-means; clusters are renumbered by ascending centre coordinates.

    MLlib numbers clusters arbitrarily, so the model ends with a stage that
    assigns each row to the nearest centre in sorted order.  Numbers are then
    stable across refits that find the same centres.  The assembled training
    rows are kept in memory for the iterations and released afterwards.
    """
    km = KMeans(featuresCol="features", k=k, **{**KMEANS_PARAMS, **overrides})
    return with_features(fit_on_cached(train, features, km).stages[-1], features)


def with_features(model: Model, features: Sequence[str]) -> PipelineModel:
    """A fitted model, such as one saved alone, together with the steps that it needs around it.

    The features are packed in the given order, which must be that of its training, and clusters get their lasting numbers.
    """
    stages = [assembler(features), model.setFeaturesCol("features")]
    if isinstance(model, KMeansModel):
        model.setPredictionCol("_raw_cluster")
        nearest = nearest_centre_sql(features, ordered_centres([c.tolist() for c in model.clusterCenters()]))
        stages.append(SQLTransformer(statement=f"SELECT *, CAST({nearest} AS INT) AS prediction FROM __THIS__"))
    return PipelineModel(stages=stages)


# Review text: letters and digits of any script form words; everything else
# (punctuation, spaces, no-break and zero-width spaces) separates them.
WORD_GAPS = r"[^\p{L}\p{N}]+"
REVIEW_HASH_FEATURES = 1 << 18


def fit_text_classifier(train: DataFrame, text: str, label: str, **overrides) -> PipelineModel:
    """Bag-of-words logistic regression on one text column.

    Null text counts as empty.  Words are lower-cased runs of letters and
    digits, so leading or trailing white space never changes a prediction.
    """
    to_text = SQLTransformer(statement=f"SELECT *, coalesce(`{text}`, '') AS _text FROM __THIS__")
    tokens = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=WORD_GAPS, gaps=True, toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=REVIEW_HASH_FEATURES)
    idf = IDF(inputCol="_tf", outputCol="features", minDocFreq=2)
    params = dict(maxIter=100, tol=1e-4, regParam=0.01, elasticNetParam=0.0, family="binomial", standardization=False)
    lr = LogisticRegression(featuresCol="features", labelCol=label, **{**params, **overrides})
    return Pipeline(stages=[to_text, tokens, tf, idf, lr]).fit(train)
