"""Train, score and evaluate classifiers of scoreless first innings.

Features are the three prediction columns (probability, away batting rate and
home pitching rate) unless a caller names more. Models are MLlib pipelines (assembler plus
estimator), saved with MLlib's own writer and loaded as ``PipelineModel``.
Metrics are one aggregate of four conditional counts, computed on executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstpitch.functions.columns import stable_unit
from firstpitch.operators.results import FEATURES, require_features

SEED = 42
TEST_SHARE = 0.2
MAX_TREE_ROWS = 1_000_000  # labelled rows that a tree model is fitted on

ROWS_PER_TASK = 5_000  # training rows that are worth a task of their own


def training_split(df: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE, key=("game_id",)) -> DataFrame:
    """Adds split 'train' or 'test'. Membership is a hash of the seed and the
    key only, so it ignores row order and partitioning (unlike randomSplit)."""
    u = stable_unit(seed, *key)
    return df.withColumn("split", F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")))


def logistic(n_train: float, max_iter: int = 1000, tol: float = 1e-9) -> LogisticRegression:
    """L2 penalty of strength 1 on the summed log loss (C = 1): MLlib averages
    the loss, so regParam = 1 / n; features are not standardised."""
    return LogisticRegression(
        maxIter=max_iter,
        regParam=1.0 / max(n_train, 1),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=tol,
    )


def forest(seed: int = SEED) -> RandomForestClassifier:
    """100 bootstrapped trees, sqrt of the features per split, as deep as MLlib
    allows (30). Node ids are cached (and checkpointed every 10 levels into
    the checkpoint folder) and node statistics get a larger aggregation
    budget, so deep trees need fewer passes over the data."""
    return RandomForestClassifier(
        numTrees=100,
        featureSubsetStrategy="sqrt",
        maxDepth=30,
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=1024,
        checkpointInterval=10,
    )


def boosted(seed: int = SEED, depth: int = 4) -> GBTClassifier:
    """100 rounds of log-loss boosting, rate 0.1, at least 20 rows per leaf;
    depth 4 keeps every tree within 31 leaves (16 at most)."""
    return GBTClassifier(
        maxIter=100, stepSize=0.1, maxDepth=depth, minInstancesPerNode=20, seed=seed, cacheNodeIds=True, checkpointInterval=10
    )


def boosted_depth(train: DataFrame, label: str = "nrfi_hit", depths=(1, 4), key=("game_id",)) -> int:
    """The tree depth that errs least on a fifth of the training rows after
    fitting on the others; few noisy games call for shallow trees."""
    parts = training_split(train, seed=SEED + 1, key=key).cache()
    fitted, held = parts.filter(F.col("split") == "train"), parts.filter(F.col("split") == "test")
    loss = MulticlassClassificationEvaluator(metricName="logLoss")
    scores = {d: loss.evaluate(fit(fitted, boosted(depth=d), label).transform(held.withColumn("label", F.col(label).cast("double")))) for d in depths}
    parts.unpersist()
    return min(depths, key=lambda d: (scores[d], d))


def bounded(train: DataFrame, rows: int, max_rows: int = MAX_TREE_ROWS, key=("game_id",)) -> DataFrame:
    """At most about ``max_rows`` of the ``rows`` training rows, chosen by a hash
    of the key. Trees are built on Spark's driver and grow with their rows."""
    return train.filter(stable_unit(SEED + 2, *key) < F.lit(max_rows / rows)) if rows > max_rows else train


def dealt(train: DataFrame, rows: int, key=("game_id",)) -> DataFrame:
    """The training rows in as many tasks as run at once, if there are enough of them.
    Trees read their rows at every level, and as a table they are so small that few tasks
    would. Rows are in order of the key, so reruns on as many cores give the same trees."""
    tasks = min(rows // ROWS_PER_TASK + 1, train.sparkSession.sparkContext.defaultParallelism)
    return train.repartition(tasks, *key).sortWithinPartitions(*key) if tasks > 1 else train


def fit(train: DataFrame, estimator, label: str = "nrfi_hit", features: list[str] = FEATURES) -> PipelineModel:
    require_features(train)
    estimator.setLabelCol("label").setFeaturesCol("features")
    rows = train.select(*features, F.col(label).cast("double").alias("label"))
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[assembler, estimator]).fit(rows)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds an integer ``prediction`` class (no probability is used)."""
    require_features(df)
    scored = model.transform(df)
    keep = [c for c in df.columns if c != "prediction"]
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def metrics(df: DataFrame, label: str = "nrfi_hit", prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """rows, accuracy, and precision and recall of class 1 (0 on a zero
    denominator), from one aggregate; for each value of the columns ``by``."""
    y, p = F.col(label), F.col(prediction)
    agg = df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(n: Column, d: Column) -> Column:
        return F.coalesce(F.try_divide(n.cast("double"), d.cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    rows = tp + fp + fn + tn
    return agg.select(
        *by,
        rows.alias("rows"),
        ratio(tp + tn, rows).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
    )


def confusion_matrix(df: DataFrame, label: str = "nrfi_hit", prediction: str = "prediction") -> DataFrame:
    """Exactly four rows (actual, predicted, count); the counted side has at
    most four rows and is broadcast onto the fixed 2 x 2 grid."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = df.groupBy(F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return grid.join(F.broadcast(counts), ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).alias("count")
    )


def rule_prediction(df: DataFrame) -> DataFrame:
    """The rule pick as a prediction column (probability >= 50 and away
    batting rate <= 78)."""
    from firstpitch.operators.results import rule_pick

    return df.withColumn("prediction", rule_pick(df))


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
