"""End-to-end training pipeline: feature enrichment, feature selection, tuning, evaluation and model persistence."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.numeric import round_sum
from salescast.models import regressors
from salescast.models.registry import ModelRegistry
from salescast.models.regressors import LABEL, Forest
from salescast.operators import series
from salescast.operators.evaluation import rank_by_correlation
from salescast.operators.population import with_population
from salescast.operators.series import FEATURES, LAGS
from salescast.operators.splits import (
    TRAIN,
    find_cutoff,
    only,
    with_county_statistics,
    with_split,
)
from salescast.plans.model_selection import RandomSearch, tune
from salescast.plans.training import Task, TrainingSet
from salescast.runtime import create_literal_df, materialize
from salescast.sources.inputs import read_input, read_invoice_lines, read_population
from salescast.sources.store import Table, TableStore

ENRICHED_EXPERIMENT = "county_enriched"
ENRICHED_SEARCH_EXPORT = "enriched_search_results"
FEATURE_CANDIDATES = Table(
    "feature_candidates",
    "feature string, correlation double, importance double, is_selected boolean",
)

COUNTY_STATISTICS = ("county_mean", "county_std")
CANDIDATE_COLUMNS = (
    *FEATURES,
    *("quarter", "is_holiday"),
    *(f"growth_{lag}" for lag in LAGS),
    *COUNTY_STATISTICS,
    *("population", "population_growth"),
)


def build_enriched_training_set(
    sales: DataFrame, population: DataFrame, holidays: DataFrame, task: Task = Task()
) -> tuple[TrainingSet, dict[str, float]]:
    """Return the training set by county FIPS code with all ``CANDIDATE_COLUMNS``, and the imputation values.

    Missing values are imputed with the feature's mean over the training split, or 0 if that mean is null.
    """
    daily = series.aggregate_daily_dollars(sales, task.period, key="county_fips_code")
    daily_with_population = with_population(
        daily.withColumn("county_fips_code", F.col("county")), population
    )
    # Growth rates use sales rounded to cents, while the lags and the label use the unrounded values.
    daily_with_growth = series.with_growth(
        series.with_holidays(daily_with_population, holidays).withColumn(
            "exact_y", F.col("y")
        )
    )
    supervised = series.build_supervised_rows(
        daily_with_growth.withColumn("y", F.col("exact_y")), task.horizon
    )
    daily_features = (
        F.col(name).cast("double")
        for name in CANDIDATE_COLUMNS
        if name not in COUNTY_STATISTICS
    )
    rows = materialize(supervised.select("county", "ds", "y", LABEL, *daily_features))

    cutoff = find_cutoff(rows, train_share=task.train_share)
    rows = materialize(with_county_statistics(with_split(rows, cutoff)))
    mean_exprs = (
        F.coalesce(round_sum(F.avg(name)), F.lit(0.0)).alias(name)
        for name in CANDIDATE_COLUMNS
    )
    imputation_values = only(rows, TRAIN).agg(*mean_exprs).first().asDict()
    return (
        TrainingSet(task, rows.fillna(imputation_values), cutoff, CANDIDATE_COLUMNS),
        imputation_values,
    )


def rank_candidate_features(
    train_df: DataFrame, candidates: Sequence[str], top_k: int
) -> list[tuple]:
    """Return ``FEATURE_CANDIDATES`` rows, selecting the ``top_k`` by the better of correlation and importance rank.

    Both are used because a random forest captures nonlinear effects, such as weekday, but splits importance
    across correlated features.
    """
    importances = regressors.feature_importances(Forest(), train_df, candidates)
    by_importance = sorted(candidates, key=lambda name: (-importances[name], name))
    correlations = rank_by_correlation(train_df, candidates, LABEL).collect()
    ranking = sorted(
        correlations,
        key=lambda row: sorted(
            [row.feature_rank, by_importance.index(row.feature) + 1]
        ),
    )
    return [
        (row.feature, row.correlation, importances[row.feature], rank < top_k)
        for rank, row in enumerate(ranking)
    ]


def train_enriched_forecaster(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    top_k: int = 20,
    search: RandomSearch = RandomSearch(),
) -> DataFrame:
    """Tune gradient-boosted trees on the ``top_k`` of 31 features from the stored tables and return predictions.

    Feature selection and tuning use only the training split. The model is saved with its features, imputation values
    and county statistics. If there are too few training days for the folds, no model is fitted and the result is empty.
    """
    store = TableStore(spark, store_dir)
    training_set, imputation_values = build_enriched_training_set(
        read_invoice_lines(spark, data_dir),
        read_population(spark, data_dir),
        read_input(spark, data_dir, "holiday_calendar"),
    )
    ranked_features = rank_candidate_features(
        training_set.train, training_set.features, top_k
    )
    store.replace(
        FEATURE_CANDIDATES,
        create_literal_df(spark, ranked_features, FEATURE_CANDIDATES.schema),
    )
    selected = sorted(
        feature for feature, *_, is_selected in ranked_features if is_selected
    )

    _, fit = tune(
        store, replace(training_set, features=selected), search, ENRICHED_SEARCH_EXPORT
    )
    if fit:
        run = replace(fit.run, experiment=ENRICHED_EXPERIMENT).with_settings(
            stand_ins=imputation_values
        )
        statistics = training_set.train.select("county", *COUNTY_STATISTICS).distinct()
        ModelRegistry(store).publish(run, fit.model, county_statistics=statistics)
    predictions = (
        fit.predictions if fit else regressors.predict(training_set.rows.limit(0), None)
    )
    return predictions.select(
        F.col("county").alias("county_fips_code"),
        "ds",
        "split",
        LABEL,
        "prediction",
        F.lit(",".join(selected)).alias("selected_features"),
    )
