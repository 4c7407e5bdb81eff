"""Supervised classifiers with MLlib: high-risk tagged SSH events and high-value web events.

Train/test splits and cross-validation folds come from a seeded hash of the
row key, so they do not change with partitioning (unlike ``randomSplit``).
Both labels leak from a feature (risk score; transaction value), so their
metrics show that the pipeline works, not that it has skill.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions import times as tm
from loglake.ml import registry
from loglake.operators import tagged
from loglake.plans import cloud
from loglake.plans import web
from loglake.plans.defaults import SEED
from loglake.workspace import run_dir

RISK_FEATURES = ["hour_of_day", "has_failed_login", "has_invalid_user", "has_connection_refused", "risk_score"]
HIGH_RISK = 7
DEFAULT_HOUR = 12
TRAIN_SHARE = 0.8
MAX_ITER = 100
REG_PARAM = 0.01
HIGH_VALUE_INDEXED = ["event_type", "device_type", "event_category"]
HIGH_VALUE_NUMERIC = ["duration_seconds", "value", "hour_of_day", "is_mobile"]


# --------------------------------------------------------------------------- splits

def key_hash_split(df: DataFrame, seed: int = SEED, share: float = TRAIN_SHARE,
                   file_col: str = "SourceFile", line_col: str = "LineId") -> DataFrame:
    """``split``: train when the first 8 hex digits of md5('seed:file:line') are below share * 2^32."""
    text = F.concat(F.lit(f"{seed}:"), F.col(file_col), F.lit(":"), F.col(line_col).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return df.withColumn("split", F.when(h < F.lit(share * 2 ** 32), "train").otherwise("test"))


def row_hash_unit(cols, seed: int = SEED) -> Column:
    """A number in [0, 1) from a seeded 64-bit hash of the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11).cast("double") / float(2 ** 53)


# --------------------------------------------------------------------------- metrics

def confusion_of(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn, precision, recall and F1 in one pass (0 on a zero denominator)."""
    lab, pr = F.col(label), F.col(prediction)
    agg = pred.agg(
        F.count_if((lab == 1) & (pr == 1)).alias("tp"),
        F.count_if((lab == 0) & (pr == 1)).alias("fp"),
        F.count_if((lab == 0) & (pr == 0)).alias("tn"),
        F.count_if((lab == 1) & (pr == 0)).alias("fn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.withColumn("precision", prec).withColumn("recall", rec).withColumn(
        "f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def exact_auc(pred: DataFrame, label: str = "label", score: str = "probability") -> float | None:
    """Area under the ROC curve over all thresholds (ties count one half); None if a class is empty.

    MLlib sorts the scores distributed and integrates the un-binned curve.
    """
    counts = pred.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(pred.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def auc_frame(spark: SparkSession, pred: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    counts = pred.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).first()
    return spark.createDataFrame(
        [(exact_auc(pred, label, score), counts["p"], counts["n"])], "auc double, positives bigint, negatives bigint"
    )


# --------------------------------------------------------------------------- risk classifier (tagged SSH)

def risk_features_of(gold: DataFrame) -> DataFrame:
    message = F.concat_ws(" ", F.col("EventTemplate"), F.col("Content"))
    hour, _, _ = tm.parse_hms(F.col("Time"))

    def has(text: str) -> Column:
        return F.coalesce(message.contains(text), F.lit(False)).cast("int")

    return gold.select(
        "SourceFile", "LineId",
        F.coalesce(hour, F.lit(DEFAULT_HOUR)).alias("hour_of_day"),
        has("Failed").alias("has_failed_login"),
        has("Invalid user").alias("has_invalid_user"),
        has("Connection refused").alias("has_connection_refused"),
        "risk_score",
        (F.col("risk_score") >= HIGH_RISK).cast("int").alias("label"),
    )


def risk_features(spark: SparkSession, root: str) -> DataFrame:
    """Hour, three message flags, risk score and the high-risk label of tagged gold events."""
    return risk_features_of(_tagged_gold_with_time(spark, root))


def _tagged_gold_with_time(spark: SparkSession, root: str) -> DataFrame:
    parsed = tagged.calendar_parts(cloud.parsed_lines(spark, root))
    scored = tagged.security_category(parsed)
    return scored.select(
        F.col("source_file").alias("SourceFile"), F.col("line_no").alias("LineId"), "Time", "EventTemplate",
        "Content", "risk_score",
    )


def hash_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 train/test assignment of tagged gold events by key hash."""
    return key_hash_split(risk_features(spark, root)).select("SourceFile", "LineId", "split")


def risk_pipeline(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=RISK_FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param),
        ]
    )


def persist_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted pipeline and return it as reloaded from storage.

    Scoring runs with the stored model: it is the artefact later jobs use, and
    unlike the in-memory one it carries no training summary (which holds the
    session and cannot be shipped to executors once the session has observed
    metrics).
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def _predictions(model: PipelineModel, rows: DataFrame, keys) -> DataFrame:
    out = model.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.select(*keys, F.col("label").cast("int").alias("label"), p1.alias("probability"),
                      (p1 > 0.5).cast("int").alias("prediction"))


def train_risk_classifier(spark: SparkSession, root: str, out: str):
    """Fit on the train split, score the test split, save model, metrics and the run record."""
    rows = key_hash_split(risk_features(spark, root))
    rows.write.mode("overwrite").parquet(f"{out}/features")
    rows = spark.read.parquet(f"{out}/features").withColumn("label", F.col("label").cast("double"))
    fitted = risk_pipeline().fit(rows.filter(F.col("split") == "train"))
    model = persist_model(fitted, f"{out}/model")
    _predictions(model, rows.filter(F.col("split") == "test"), ["SourceFile", "LineId"]).write.mode(
        "overwrite"
    ).parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    m = confusion_of(pred).first()
    auc = exact_auc(pred)
    registry.record_run(
        spark, f"{out}/runs", "risk_logreg", {"max_iter": MAX_ITER, "reg_param": REG_PARAM, "random_state": SEED},
        {"auc": auc, "precision": m["precision"], "recall": m["recall"], "f1": m["f1"]}, f"{out}/model", RISK_FEATURES,
    )
    return pred


def risk_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Test-split predictions of the high-risk classifier."""
    return train_risk_classifier(spark, root, run_dir(spark, "risk-classifier"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of the risk classifier on its test rows."""
    return auc_frame(spark, train_risk_classifier(spark, root, run_dir(spark, "risk-auc")))


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the risk classifier on its test rows."""
    return confusion_of(train_risk_classifier(spark, root, run_dir(spark, "risk-metrics")))


# --------------------------------------------------------------------------- high-value classifier (web events)

def high_value_rows(spark: SparkSession, root: str) -> DataFrame:
    """Enriched valid web events with an integer label; rows whose label is not 0/1 dropped."""
    enriched = web.transform(web.web_events(spark, root))
    label = F.when(F.col("high_value").isin("0", "1"), F.col("high_value").cast("double"))
    rows = enriched.withColumn("label", label).filter(F.col("label").isNotNull())
    unit = row_hash_unit([F.col(c) for c in web.ENRICHED_COLUMNS])
    return rows.withColumn("split", F.when(unit < TRAIN_SHARE, "train").otherwise("test"))


def high_value_pipeline(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM) -> Pipeline:
    idx = [f"{c}_idx" for c in HIGH_VALUE_INDEXED]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=HIGH_VALUE_INDEXED, outputCols=idx, handleInvalid="keep",
                          stringOrderType="frequencyDesc"),
            VectorAssembler(inputCols=idx + HIGH_VALUE_NUMERIC, outputCol="raw_features", handleInvalid="skip"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param),
        ]
    )


def high_value_classifier_training(spark: SparkSession, root: str) -> DataFrame:
    """Train and evaluate the high-value classifier; metric rows, model saved, run recorded."""
    out = run_dir(spark, "high-value")
    high_value_rows(spark, root).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    fitted = high_value_pipeline().fit(rows.filter(F.col("split") == "train"))
    model = persist_model(fitted, f"{out}/model")
    test = model.transform(rows.filter(F.col("split") == "test"))
    p1 = vector_to_array(F.col("probability"))[1]
    pred = test.select(F.col("label").cast("int").alias("label"), p1.alias("probability"),
                       F.col("prediction").cast("int").alias("prediction"))
    pred.write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    m = confusion_of(pred).first()
    auc = exact_auc(pred)
    test_rows = m["tp"] + m["fp"] + m["tn"] + m["fn"]
    registry.record_run(
        spark, f"{out}/runs", "high_value_logreg", {"max_iter": MAX_ITER, "reg_param": REG_PARAM, "random_state": SEED},
        {"auc": auc, "precision": m["precision"], "recall": m["recall"], "f1": m["f1"]}, f"{out}/model",
        HIGH_VALUE_INDEXED + HIGH_VALUE_NUMERIC,
    )
    return spark.createDataFrame(
        [("auc", auc), ("precision", m["precision"]), ("recall", m["recall"]), ("f1", m["f1"]),
         ("test_rows", float(test_rows))],
        "metric string, value double",
    )


# --------------------------------------------------------------------------- tuning

def cross_validate(pipeline: Pipeline, lr: LogisticRegression, rows: DataFrame, folds: int = 3,
                   reg_params=(0.01, 0.1), max_iters=(50, 100), seed: int = SEED):
    """k-fold cross-validation over a grid; folds come from a seeded hash of the row."""
    fold = (F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns if c != "fold"]) % folds + folds) % folds
    data = rows.withColumn("fold", fold.cast("int"))
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).addGrid(lr.maxIter, list(max_iters)).build()
    ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=ev, foldCol="fold", parallelism=4)
    model = cv.fit(data)
    chosen = max(range(len(grid)), key=model.avgMetrics.__getitem__)
    results = [
        (pm[lr.regParam], pm[lr.maxIter], float(m), k == chosen) for k, (pm, m) in enumerate(zip(grid, model.avgMetrics))
    ]
    return model, results


def classifier_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated regularisation and iteration choice for both classifiers; best models saved."""
    out = run_dir(spark, "tuning")
    # Candidate models keep their training summaries, which hold their session;
    # fitting them in a session of their own keeps those shippable to tasks.
    ml = spark.newSession()
    rows = []
    risk = key_hash_split(risk_features(spark, root))
    risk.write.mode("overwrite").parquet(f"{out}/risk_rows")
    risk = ml.read.parquet(f"{out}/risk_rows").filter(F.col("split") == "train").withColumn(
        "label", F.col("label").cast("double")
    ).drop("split")
    pipe = risk_pipeline()
    model, results = cross_validate(pipe, pipe.getStages()[-1], risk)
    model.bestModel.write().overwrite().save(f"{out}/risk_best")
    rows += [("risk_logreg", *r) for r in results]

    hv = high_value_rows(spark, root)
    hv.write.mode("overwrite").parquet(f"{out}/hv_rows")
    hv = ml.read.parquet(f"{out}/hv_rows").filter(F.col("split") == "train").drop("split")
    pipe = high_value_pipeline()
    model, results = cross_validate(pipe, pipe.getStages()[-1], hv)
    model.bestModel.write().overwrite().save(f"{out}/high_value_best")
    rows += [("high_value_logreg", *r) for r in results]

    return spark.createDataFrame(rows, "model string, reg_param double, max_iter int, avg_auc double, best boolean")
