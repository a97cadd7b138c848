"""Jobs from provider features to a trained, evaluated and explained model.

The trained model lives in a model store: a folder under the session's
shared folder keyed by the settings and the input files. It holds the
prepared features, the fitted preparation state, the model, the hold-out
predictions and the run table. Jobs that need the model load it when the
store is complete and train it otherwise, so a stopped job resumes and
scoring always applies the state fitted at training time.
"""

from __future__ import annotations

import json
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from claimguard import __version__
from claimguard.operators import features, merging, metrics, preprocessing, sampling, shap, training
from claimguard.operators.explain import top_contributors
from claimguard.operators.ordering import with_running_totals
from claimguard.plans.claims import MERGE_INPUTS, cached_table, feature_claims_table, input_dir, provider_feature_frame
from claimguard.plans.quality import valid_scoring_ids
from claimguard.schemas import CATEGORICAL_FEATURES
from claimguard.sources.csv import csv_inferred_scan, csv_single_file_sink
from claimguard.sources.parquet import is_complete, write_table

log = logging.getLogger(__name__)

KEY, LABEL = "Provider", "PotentialFraud"
SCORING_INPUTS = [*MERGE_INPUTS, "scoring_providers"]
SEED = 42


# ------------------------------------------------------------ labelled rows

def labelled_features(spark: SparkSession, root: str) -> DataFrame:
    """Provider feature rows with a known label."""
    return provider_feature_frame(spark, root).filter(F.col(LABEL).isNotNull())


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """About 80% train and 20% test, by a seeded hash of the provider."""
    return sampling.random_split(labelled_features(spark, root).select(KEY, LABEL), (0.8, 0.2), SEED)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Exact class mix: per class, the first 20% by seeded digest are test."""
    return sampling.stratified_split(labelled_features(spark, root).select(KEY, LABEL), 0.2, SEED)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five folds with equal class mix."""
    return sampling.stratified_folds(labelled_features(spark, root).select(KEY, LABEL), 5, SEED)


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Negatives per positive on the training split."""
    return sampling.class_weights(stratified_split(spark, root).filter(F.col("split") == "train"))


def split_features(spark: SparkSession, root: str) -> DataFrame:
    """Labelled provider features with their stratified ``split``."""
    f = labelled_features(spark, root)
    s = stratified_split(spark, root).select(KEY, "split")
    return f.join(s, KEY)


# ----------------------------------------------------------- preparation

def encode_categoricals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Codes of all ten categorical features, fitted on training providers.

    The fitted vocabularies are saved beside the result.
    """
    f = split_features(spark, root)
    cats = list(preprocessing.CATEGORICAL_FEATURES)
    vocab = preprocessing.fit_vocabularies(f.filter(F.col("split") == "train"), cats, KEY)
    folder = out or input_dir(spark, "vocabularies", root, MERGE_INPUTS)
    vocab = write_table(vocab, f"{folder}/vocab")
    counted = {r.feature: r.n for r in vocab.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = {c: int(counted.get(c, 0)) for c in cats}
    return preprocessing.encode_categoricals(f.select(KEY, *cats), vocab, sizes).select(KEY, *cats)


def clip_outliers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Numeric features of labelled providers, capped at the 1% and 99% quantiles
    of the training providers. The quantile sketches are kept, so later
    providers are capped alike and new training rows can be merged in."""
    f = split_features(spark, root)
    numeric = [c for c in features.FEATURE_ORDER if c not in CATEGORICAL_FEATURES]
    folder = out or input_dir(spark, "value_sketches", root, MERGE_INPUTS)
    if not is_complete(spark, folder):
        preprocessing.value_sketches(f.filter(F.col("split") == "train"), numeric).write.mode("overwrite").parquet(folder)
    return preprocessing.clip_outliers(f, numeric, fitted=spark.read.parquet(folder)).select(KEY, "split", *numeric)


@dataclass
class ModelStore:
    """Paths of one trained model's artefacts."""

    root: str

    @property
    def prepared(self) -> str:
        return f"{self.root}/prepared"

    @property
    def preprocessor(self) -> str:
        return f"{self.root}/preprocessor"

    @property
    def model(self) -> str:
        return f"{self.root}/model"

    @property
    def holdout(self) -> str:
        return f"{self.root}/holdout_predictions"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def done(self) -> str:
        return f"{self.root}/done"


def store_for(spark: SparkSession, root: str, params: training.TreeParams, prune: str = "default",
              name: str = "fraud_model") -> ModelStore:
    tag = json.dumps({"params": params.as_dict(), "prune": prune, "version": __version__}, sort_keys=True)
    return ModelStore(input_dir(spark, name, root, MERGE_INPUTS, tag))


def prepare(spark: SparkSession, root: str, store: ModelStore, prune: str = "default") -> DataFrame:
    """Fits the preparation on training providers, saves it, writes and
    returns the prepared labelled providers (with ``split``)."""
    f = write_table(split_features(spark, root), f"{store.root}/features")
    fitted = preprocessing.fit_preprocessor(f.filter(F.col("split") == "train"), prune=prune)
    fitted.save(spark, store.preprocessor)
    prepared = fitted.transform(f)
    return write_table(prepared, store.prepared)


def preprocess_provider_features(spark: SparkSession, root: str) -> DataFrame:
    """Prepared labelled providers: category codes, scaled numeric features,
    Provider, PotentialFraud and split; fitted on training rows only."""
    store = ensure_model(spark, root, train=False)
    return spark.read.parquet(store.prepared)


def _feature_cols(prepared: DataFrame) -> list[str]:
    return [c for c in prepared.columns if c not in (KEY, LABEL, "split")]


def ensure_model(spark: SparkSession, root: str, params: training.TreeParams = training.FINAL,
                 prune: str = "default", train: bool = True, name: str = "fraud_model") -> ModelStore:
    """Returns a complete model store, preparing and training what is missing.

    Each artefact is written once and reused by later calls (and after a
    restart); ``train=False`` stops after the preparation.
    """
    store = store_for(spark, root, params, prune, name)
    if not is_complete(spark, store.prepared):
        prepare(spark, root, store, prune)
    if not train or is_complete(spark, store.done):
        return store
    prepared = spark.read.parquet(store.prepared)
    cols = _feature_cols(prepared)
    started = time.time()
    model = training.train_classifier(prepared.filter(F.col("split") == "train"), cols, params, LABEL)
    model.write().overwrite().save(store.model)
    model = PipelineModel.load(store.model)
    holdout = training.predict_probability(model, prepared.filter(F.col("split") == "test")).select(
        KEY, LABEL, "split", "Fraud_Probability", "Fraud_Probability_Percent"
    )
    holdout = write_table(holdout, store.holdout)
    record_run(spark, store, params, prepared, holdout, time.time() - started)
    spark.createDataFrame([(time.time(),)], "finished double").write.mode("overwrite").parquet(store.done)
    return store


def evaluate_run(prepared: DataFrame, holdout: DataFrame, threshold: float = 0.05) -> DataFrame:
    """The run row: split sizes, then hold-out metrics at ``probability >= threshold``."""
    scored = holdout.select(F.col(LABEL).alias("label"), F.col("Fraud_Probability").alias("score"))
    m = metrics.binary_metrics(scored, threshold, inclusive=True)
    auc = metrics.roc_auc(scored).select("auc")
    sizes = prepared.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if((F.col("split") == "train") & (F.col(LABEL) == 1)).alias("positives_train"),
    )
    return sizes.select(
        "n_train", "n_test", "positives_train", F.lit(float(threshold)).alias("threshold"),
        auc.scalar().alias("auc"),
        m.select("accuracy").scalar().alias("accuracy"), m.select("precision").scalar().alias("precision"),
        m.select("recall").scalar().alias("recall"), m.select("f1").scalar().alias("f1"),
    )


def record_run(spark: SparkSession, store: ModelStore, params: training.TreeParams, prepared: DataFrame,
               holdout: DataFrame, seconds: float) -> DataFrame:
    """Appends the run's parameters, metrics and model path to the run table."""
    run = evaluate_run(prepared, holdout).withColumns({
        "run_id": F.lit(uuid.uuid4().hex),
        "finished_at": F.current_timestamp(),
        "params": F.lit(json.dumps(params.as_dict(), sort_keys=True)),
        "model_path": F.lit(store.model),
        "train_seconds": F.lit(float(seconds)),
    })
    run.write.mode("append").parquet(store.runs)
    return run


def latest_run(spark: SparkSession, store: ModelStore) -> DataFrame:
    runs = spark.read.parquet(store.runs)
    return runs.orderBy(F.col("finished_at").desc()).limit(1)


RUN_COLUMNS = ["n_train", "n_test", "positives_train", "threshold", "auc", "accuracy", "precision", "recall", "f1"]


def train_fraud_model(spark: SparkSession, root: str) -> DataFrame:
    """Trains (or reuses) the final classifier and returns its run row."""
    store = ensure_model(spark, root)
    return latest_run(spark, store).select(*RUN_COLUMNS)


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out probabilities of the final weighted classifier."""
    store = ensure_model(spark, root)
    return spark.read.parquet(store.holdout).select(KEY, LABEL, F.col("Fraud_Probability").alias("probability"))


def predict_probability(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled provider scored by the saved model."""
    store = ensure_model(spark, root)
    model = PipelineModel.load(store.model)
    prepared = spark.read.parquet(store.prepared)
    return training.predict_probability(model, prepared).select(
        KEY, "split", "Fraud_Probability", "Fraud_Probability_Percent"
    )


def _ensemble(spark: SparkSession, store: ModelStore) -> tuple[shap.Ensemble, list[str]]:
    model = PipelineModel.load(store.model)
    ens = shap.ensemble_from_model(spark, training.gbt_stage(model))
    return ens, model.stages[0].getInputCols()


def tree_shap(spark: SparkSession, root: str) -> DataFrame:
    """Per (provider, model feature): path-dependent SHAP contribution in log-odds."""
    store = ensure_model(spark, root)
    ens, cols = _ensemble(spark, store)
    s = shap.shap_frame(spark.read.parquet(store.prepared), ens, cols, [KEY])
    return shap.explode_contributions(s, KEY, cols)


def training_history(spark: SparkSession, root: str) -> DataFrame:
    """Validation log loss and AUC after every boosting round."""
    store = ensure_model(spark, root)
    ens, cols = _ensemble(spark, store)
    test = spark.read.parquet(store.prepared).filter(F.col("split") == "test")
    staged = shap.staged_margin_column(test, ens, cols, [KEY, LABEL]).checkpoint()
    per_round = staged.select(KEY, F.col(LABEL).alias("label"), F.posexplode("margins").alias("pos", "margin"))
    per_round = per_round.select(
        (F.col("pos") + 1).cast("int").alias("round"), "label",
        (1 / (1 + F.exp(-F.col("margin")))).alias("p"), "margin",
    )
    # log(1 + exp(-|m|)) form keeps the loss finite for large margins.
    y, m = F.col("label").cast("double"), F.col("margin")
    nll = F.greatest(m, F.lit(0.0)) - m * y + F.log1p(F.exp(-F.abs(m)))
    loss = per_round.groupBy("round").agg(F.avg(nll).alias("logloss"))
    auc = grouped_auc(per_round, "round", "label", "p")
    return loss.join(auc, "round").select("round", "logloss", "auc")


def grouped_auc(df: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Exact AUC per group, from running totals over (group, score)."""
    h = df.groupBy(group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    below = F.col("cum_neg") - F.col("neg")  # negatives of lower scores, and of all groups before
    a = with_running_totals(h, [F.col(group), F.col(score)], ["neg"]).groupBy(group).agg(
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("_a"), F.min(below).alias("_before"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return a.select(group, F.try_divide(F.col("_a") - F.col("_before") * F.col("P"), F.col("P").cast("double") * F.col("N")).alias("auc"))


def most_frequent(df: DataFrame, cols: list[str], k: int) -> dict[str, list[int]]:
    """The ``k`` most frequent codes of each column, ties to the smaller code."""
    codes = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("code")) for c in cols])))
    rank = F.row_number().over(Window.partitionBy("feature").orderBy(F.desc("count"), "code"))
    top = codes.groupBy("feature", "code").count().withColumn("rank", rank).filter(F.col("rank") <= k)
    out: dict[str, list[int]] = {c: [] for c in cols}
    for r in top.orderBy("feature", "rank").collect():
        out[r.feature].append(r.code)
    return out


# ------------------------------------------------------ scoring new rows

def scoring_frame(with_patients: DataFrame, ids: DataFrame, mean: Column) -> DataFrame:
    """Provider features of the providers in ``ids`` from claims with patients.

    Patient totals run over all claims of a patient and the cost deviation
    subtracts a given ``mean``, so a provider's row is the same whichever
    others are scored with it."""
    listed = merging.label_claims(with_patients, ids.withColumn(LABEL, F.lit(None).cast("int"))).drop(LABEL)
    return features.provider_features(listed, mean_reimbursement=mean, all_claims=with_patients)


def scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of the listed providers with claims, written once."""
    mean = provider_feature_frame(spark, root).select(F.avg("Provider_Insurance_Claim_Reimbursement_Amt")).scalar()
    return cached_table(spark, "scoring_features", root, SCORING_INPUTS, lambda: scoring_frame(
        feature_claims_table(spark, root, labelled=False), valid_scoring_ids(spark, root), mean))


def score_unlabelled_providers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Probability and class (> 0.05) of every listed provider with claims,
    from the saved preparation and model; writes the predictions."""
    store = ensure_model(spark, root)
    fitted = preprocessing.FittedPreprocessor.load(spark, store.preprocessor)
    model = PipelineModel.load(store.model)
    feats = scoring_features(spark, root)
    scored = training.predict_probability(model, fitted.transform(feats)).select(
        KEY, "Fraud_Probability", "Fraud_Probability_Percent",
        (F.col("Fraud_Probability") > 0.05).cast("int").alias("predicted"),
    )
    folder = out or input_dir(spark, "scored_providers", root, SCORING_INPUTS)
    written = write_table(scored, folder)
    missing = valid_scoring_ids(spark, root).join(written, KEY, "left_anti")
    write_table(missing, f"{folder}_without_claims")
    log.info("scoring: %d listed providers have no merged claims", missing.count())
    return written


def explain_provider_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Scored providers with their three strongest SHAP contributions; writes the predictions table."""
    store = ensure_model(spark, root)
    fitted = preprocessing.FittedPreprocessor.load(spark, store.preprocessor)
    ens, cols = _ensemble(spark, store)
    prepared = fitted.transform(scoring_features(spark, root))
    s = shap.shap_frame(prepared, ens, cols, [KEY])
    s = s.withColumn("Fraud_Probability", 1 / (1 + F.exp(-F.col("log_odds"))))
    top = top_contributors(s, cols, "shap", KEY, k=3, prob="Fraud_Probability")
    folder = out or input_dir(spark, "explained_providers", root, SCORING_INPUTS)
    return write_table(top, folder)


def train_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees on unscaled features with the six kept categorical
    features as unordered categories; hold-out probabilities."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler, VectorIndexer

    params = training.FINAL
    store = ensure_model(spark, root, train=False)
    f = spark.read.parquet(f"{store.root}/features")
    fitted = preprocessing.FittedPreprocessor.load(spark, store.preprocessor)
    prepared = fitted.transform(f, scale=False)
    cats, nums = fitted.categorical, fitted.numeric
    # Rare, missing and unseen values share category 0, so the bins do not grow with the data.
    bins = params.max_bins
    kept = most_frequent(prepared.filter(F.col("split") == "train"), cats, bins - 2)
    prepared = prepared.withColumns({c: F.array_position(F.array(*[F.lit(x) for x in codes]), F.col(c)).cast("int") for c, codes in kept.items()})
    assembler_cat = VectorAssembler(inputCols=cats, outputCol="cat_vec")
    indexer = VectorIndexer(inputCol="cat_vec", outputCol="cat_idx", maxCategories=bins - 1, handleInvalid="keep")
    full = VectorAssembler(inputCols=["cat_idx", *nums], outputCol="features")
    gbt = training.classifier(params)
    data = training.training_frame(training.in_fixed_order(prepared), LABEL, params).cache()
    model = Pipeline(stages=[assembler_cat, indexer, full, gbt]).fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data.filter(F.col("split") == "test"))
    out = scored.select(KEY, LABEL, shap_probability().alias("probability"))
    written = write_table(out, f"{store.root}/categorical_holdout")
    data.unpersist()
    return written


def shap_probability():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability"))[1]


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the scoring feature table against the fitted layout."""
    store = ensure_model(spark, root, train=False)
    fitted = preprocessing.FittedPreprocessor.load(spark, store.preprocessor)
    return preprocessing.align_report(fitted, scoring_features(spark, root).columns, spark)


def sample_providers(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sample of up to 5,000 hold-out providers."""
    prepared = preprocess_provider_features(spark, root).filter(F.col("split") == "test")
    return sampling.sample_rows(prepared.select(KEY, LABEL), 5000, SEED)


def scheduled_training_run(spark: SparkSession, root: str) -> DataFrame:
    """The packaged two-task job: prepare features with the script preset,
    then train unweighted depth-6 trees and log the run. Each task reuses a
    complete output of an earlier attempt."""
    store = ensure_model(spark, root, training.PACKAGED, prune="packaged", name="scheduled_model")
    return latest_run(spark, store).select(*RUN_COLUMNS)



def provider_results_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The served results of the scored providers: probability, the three
    strongest features with their SHAP values, each feature's own (unscaled)
    value and description, and the provider's features; written as Parquet."""
    from claimguard.operators import explain
    from claimguard.sources.tables import read_raw

    pred = explain_provider_scores(spark, root)
    raw = features.ratio_features(scoring_features(spark, root))
    with_values = explain.attach_actual_values(pred, raw)
    described = explain.describe_top_features(with_values, read_raw(spark, root, "feature_glossary"))
    table = described.join(raw, KEY, "left")
    return write_table(table, out or input_dir(spark, "provider_results", root, [*SCORING_INPUTS, "feature_glossary"]))


def feature_drift(trained: DataFrame, scored: DataFrame, columns: list[str]) -> DataFrame:
    """Per feature: values and means on both sides, and the largest gap between
    the shares of values up to any number (values rounded to six decimals)."""
    def long(df: DataFrame, side: int) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
        return df.select(F.lit(side).alias("side"), F.inline(values))

    both = long(trained, 0).unionByName(long(scored, 1))
    here = lambda side: F.count_if((F.col("side") == side) & F.col("value").isNotNull())
    mean = lambda side: F.avg(F.when(F.col("side") == side, F.col("value")))
    totals = both.groupBy("feature").agg(here(0).alias("train_values"), here(1).alias("scored_values"),
                                         mean(0).alias("train_mean"), mean(1).alias("scored_mean"))
    steps = both.filter("value IS NOT NULL").groupBy("feature", F.round("value", 6).alias("value")).agg(here(0).alias("a"), here(1).alias("b"))
    # Running totals go on from feature to feature, so those before a feature are taken off.
    running = with_running_totals(steps, [F.col("feature"), F.col("value")], ["a", "b"])
    before = running.groupBy("feature").agg(*[F.min(F.col(f"cum_{c}") - F.col(c)).alias(f"_{c}") for c in "ab"])
    shares = running.join(before, "feature").join(totals, "feature")
    gap = F.abs(F.try_divide(F.col("cum_a") - F.col("_a"), "train_values") - F.try_divide(F.col("cum_b") - F.col("_b"), "scored_values"))
    return totals.join(shares.groupBy("feature").agg(F.max(gap).alias("distance")), "feature", "left")


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether the providers to score look like those the model learned from."""
    numeric = [c for c in features.FEATURE_ORDER if c not in CATEGORICAL_FEATURES]
    return feature_drift(split_features(spark, root).filter("split = 'train'"), scoring_features(spark, root), numeric)


def publish_predictions_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes the explained predictions as one headed CSV file and reads it
    back with inferred types, as the lookup service does."""
    folder = out or input_dir(spark, "published_predictions", root, SCORING_INPUTS)
    csv_single_file_sink(explain_provider_scores(spark, root), folder)
    return csv_inferred_scan(spark, folder)
