"""Queries for training and evaluating price models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from hearthline import tables
from hearthline.models import studies
from hearthline.models.candidates import CANDIDATES, Candidate, Split
from hearthline.models.encoding import Encoder
from hearthline.operators.features import is_holdout, sample_listings
from hearthline.operators.registry import rank_runs
from hearthline.plans.price_job import GATE, REGISTER, TRAIN, run_price_job
from hearthline.plans.registry import Registry
from hearthline.plans.scoring import score_from_folder
from hearthline.plans.training import train, train_on
from hearthline.queries import inputs
from hearthline.schema import LISTING_KEY, MODEL_INPUTS
from hearthline.sources.namespace import Namespace


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing to the training set or the 20% holdout set shared by all candidates."""
    listings = inputs.build_silver(spark, data_dir, *LISTING_KEY, "house_id")
    return listings.select(*LISTING_KEY, is_holdout().alias("is_test"))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each listing as a numeric feature vector for training."""
    listings, _ = inputs.build_listing_features(spark, data_dir, "title")
    return listings.select(
        *LISTING_KEY, Encoder.fit(listings).features().alias("features")
    )


def gate_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs of 20 sample listings for smoke-testing a challenger."""
    listings, _ = inputs.build_listing_features(spark, data_dir)
    return sample_listings(listings).select(*MODEL_INPUTS)


def linear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear regression model, log the run and score all listings."""
    return _fit_and_predict(spark, data_dir, "linear_regression")


def ridge_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge regression model, log the run and score all listings."""
    return _fit_and_predict(spark, data_dir, "ridge_regression")


def forest_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the random forest, log the run and score all listings."""
    return _fit_and_predict(spark, data_dir, "random_forest")


def boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the gradient-boosted model, log the run and score all listings."""
    return _fit_and_predict(spark, data_dir, "gradient_boosting")


def deep_boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted model with deeper trees and more iterations, log the run and score all listings."""
    return _fit_and_predict(spark, data_dir, "deep_boosting")


def log_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted model on log price, so predictions stay positive and expensive homes don't dominate."""
    log_price_candidate = replace(CANDIDATES["gradient_boosting"], label="log_price")
    return _fit_and_predict(spark, data_dir, "log_boosting", log_price_candidate)


def train_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the five candidates on the same split of the gold table, log each run and rank them by holdout RMSE."""
    runs = train(inputs.namespace_with_gold(spark, data_dir)).runs
    return runs.join(rank_runs(runs).select("run_id", "place"), "run_id").select(
        "model_family",
        "run_id",
        "gold_rows",
        "test_rows",
        "test_rmse",
        "test_mae",
        "test_r2",
        "test_mape",
        "place",
    )


def train_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the boosted model, then score the requests using only its saved artifacts."""
    namespace = Namespace.scratch(spark)
    family = "gradient_boosting"
    job = train_on(
        namespace,
        *inputs.build_listing_features(spark, data_dir),
        {family: CANDIDATES[family]}
    )
    scored_df = score_from_folder(
        inputs.load_requests(spark, data_dir),
        Registry(namespace).model_folder(job.run_ids[family]),
    )
    predictions = scored_df.select(
        "request_id", isnotnull("predicted_price").alias("scored"), "predicted_price"
    )
    return namespace.overwrite(tables.PREDICTIONS, predictions)


def files_to_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job: ingest files, build summaries, train five models, register a challenger and gate promotion."""
    source = inputs.restore_listing_files(spark, data_dir)
    return run_price_job(
        Namespace.scratch(spark), source, raise_on_failure=False
    ).by_family()


def resume_stopped_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job in three attempts, resuming after training and after registration, and return the task history."""
    namespace = Namespace.scratch(spark)
    source = inputs.restore_listing_files(spark, data_dir)
    for task in (TRAIN, REGISTER, GATE):
        result = run_price_job(
            namespace,
            source,
            job_id="in-three-attempts",
            raise_on_failure=False,
            until=task,
        )
    return result.history()


def namespace_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job for staging on a copy of the registry shared with production, and return the updated registry."""
    shared_namespace = inputs.namespace_with_tables(
        spark, data_dir, tables.MODEL_VERSIONS, tables.ALIAS_EVENTS
    )
    source = inputs.restore_listing_files(spark, data_dir)
    return run_price_job(
        replace(shared_namespace, name=inputs.STAGING), source, raise_on_failure=False
    ).registry_by_model()


def retrain_against_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the backlog, then on all listings to evaluate a new challenger against the existing champion."""
    namespace = Namespace.scratch(spark)

    def run_job(job_no: int) -> DataFrame:
        result = run_price_job(namespace, source=None, raise_on_failure=False)
        return result.summary().select(lit(job_no).alias("job_no"), "*")

    namespace.overwrite(
        tables.RAW, inputs.read_listings(spark, data_dir).filter(inputs.is_backlog())
    )
    first_summary = run_job(1)
    namespace.link(tables.RAW, inputs.table_path(data_dir, "listings"))
    return first_summary.unionByName(run_job(2))


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature coefficients of a ridge model fitted on all listings."""
    listings, _ = inputs.build_listing_features(spark, data_dir)
    return studies.ridge_weights(listings)


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy forward selection to find how many features the ridge model needs."""
    listings, _ = inputs.build_listing_features(spark, data_dir)
    return studies.select_features_forward(listings)


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the ridge penalty with five-fold cross-validation instead of a single holdout set."""
    listings, _ = inputs.build_listing_features(spark, data_dir)
    return studies.cross_validate_ridge(listings)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's prediction error for a ridge model fitted on the preceding months."""
    listings, _ = inputs.build_listing_features(spark, data_dir, "_ingested_at")
    return studies.backtest_by_month(listings)


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boosted model's error after each iteration to help choose the number of trees."""
    listings, _ = inputs.build_listing_features(spark, data_dir)
    with Split.of(listings) as split:
        return studies.learning_curve(split, CANDIDATES["gradient_boosting"])


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model inputs by random forest feature importance."""
    listings, _ = inputs.build_listing_features(spark, data_dir)
    with Split.of(listings) as split:
        return studies.rank_importances(spark, CANDIDATES["random_forest"].fit(split))


def _fit_and_predict(
    spark: SparkSession, data_dir: str, family: str, candidate: Candidate | None = None
) -> DataFrame:
    listings, lookup = inputs.build_listing_features(spark, data_dir, "title")
    job = train_on(
        Namespace.scratch(spark),
        listings,
        lookup,
        {family: candidate or CANDIDATES[family]},
    )
    prediction = job.models[family].price().alias("predicted_price")
    return listings.select(*LISTING_KEY, is_holdout().alias("is_test"), prediction)
