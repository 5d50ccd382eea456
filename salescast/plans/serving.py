"""Batch inference on scoring payloads and forecast requests using saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.dates import TRAINING_PERIOD, DateRange, calendar_features
from salescast.functions.numeric import finite
from salescast.models import regressors, seasonal
from salescast.models.registry import BEST, LATEST, ModelRegistry, Run, SavedModel
from salescast.models.regressors import Forest
from salescast.models.seasonal import Seasonal
from salescast.operators import intents, replies, series
from salescast.operators.drift import feature_drift
from salescast.operators.payloads import (
    RECORD_NUMBERS,
    month_error,
    parse_payloads,
    require_features,
)
from salescast.operators.series import FEATURES, HISTORY_FEATURES, HORIZON
from salescast.plans.training import FORECAST_EXPERIMENT, TrainingSet, fit_and_evaluate
from salescast.runtime import materialize
from salescast.sources.inputs import read_input, read_warehouse_lines
from salescast.sources.store import Table, TableStore

PAYLOAD_FORECASTS = Table(
    "payload_forecasts",
    "payload_id bigint, record_no int, error_code string, forecast double",
    sorted_by=("payload_id",),
)
OUTLOOKS = Table("outlooks")
REPLIES = Table("replies")
REQUEST_FORECASTS = Table("request_forecasts")

OUTLOOK_EXPERIMENT = "county_outlook"
ASSISTANT_EXPERIMENT = "assistant_outlook"
OUTLOOK_DAYS = 30
# A tight prior keeps yearly seasonality near the scale of the data for short histories and barely affects long ones.
OUTLOOK_MODEL = Seasonal(seasonality_prior=0.05)


def get_or_train_forecaster(
    store: TableStore, daily: DataFrame, alias: str = LATEST
) -> SavedModel | None:
    """Load the ``latest`` or ``best`` forecaster, falling back to ``latest`` if none has been promoted.

    If there is no model to load, first train and publish a random forest, provided ``daily`` has enough data.
    """
    if alias not in (LATEST, BEST):
        raise ValueError(
            f"The model to score with must be {LATEST!r} or {BEST!r}, not {alias!r}"
        )
    registry = ModelRegistry(store)
    if saved_model := (
        alias == BEST and registry.best(FORECAST_EXPERIMENT)
    ) or registry.latest(FORECAST_EXPERIMENT):
        return saved_model
    fit = fit_and_evaluate(TrainingSet.of_series(daily), Forest())
    registry.publish(fit.run, fit.model)
    return registry.latest(FORECAST_EXPERIMENT)


def fit_and_save_county_models(
    store: TableStore, experiment: str, daily: DataFrame
) -> DataFrame:
    """Fit one model per county on all of ``daily``, publish the models and reload them from the registry."""
    registry = ModelRegistry(store)
    registry.publish(
        Run.start(experiment, OUTLOOK_MODEL),
        seasonal.fit_counties(daily, OUTLOOK_MODEL),
    )
    return registry.latest(experiment).model


def score_records(records: DataFrame, saved_model: SavedModel | None) -> DataFrame:
    """Add a ``forecast`` to the feature records with no ``error_code`` and no missing features."""
    # Score invalid records too, with missing features filled with zeros, to avoid computing all records twice.
    scored = regressors.predict(
        require_features(records).fillna(0.0, list(FEATURES)),
        saved_model.model if saved_model else None,
    )
    return scored.withColumn(
        "forecast", F.when(F.isnull("error_code"), finite("prediction"))
    ).drop("prediction")


def parse_and_score_payloads(
    payloads: DataFrame, saved_model: SavedModel | None
) -> DataFrame:
    """Deduplicate and parse the payloads, and return a ``forecast`` or an ``error_code`` for each record."""
    scored = score_records(parse_payloads(_deduplicate_payloads(payloads)), saved_model)
    return scored.select("payload_id", "record_no", "error_code", "forecast")


def with_feature_records(
    requests: DataFrame, history: DataFrame, period: DateRange
) -> DataFrame:
    """As-of join each request to its county's ``history`` on ``start_date`` and add that date's calendar features."""
    joined = series.join_as_of(requests, "start_date", history, period.last_day)
    return joined.withColumns(calendar_features("start_date"))


def with_model_outlook(
    requests: DataFrame,
    daily: DataFrame,
    saved_model: SavedModel | None,
    period: DateRange,
) -> DataFrame:
    """Add an ``outlook`` (the model's forecasts for the next sales days) or an ``error_code`` to each request.

    Each record predicts sales one horizon ahead, so the request's own record yields the last day of the outlook
    and the county's preceding rows yield the earlier days. Each county and start date pair is scored once.
    """
    horizon = saved_model.run.settings["horizon"] if saved_model else HORIZON
    join_keys = ["county", "start_date"]
    no_error = F.lit(None).cast("string")
    history = series.with_history_features(daily)
    scored_history = score_records(
        history.withColumns(calendar_features("ds") | {"error_code": no_error}),
        saved_model,
    )
    trailing_forecasts = F.collect_list("forecast").over(
        series.county_window().rowsBetween(1 - horizon, 0)
    )
    history = history.join(
        scored_history.select("county", "ds", trailing_forecasts.alias("leading_up")),
        ["county", "ds"],
    )

    error_code = F.coalesce(
        F.when(F.isnull("history_ds"), "no_history").when(
            F.size("leading_up") < horizon, "short_history"
        ),
        month_error(F.col("month")),
    )
    records = with_feature_records(
        requests.select(join_keys).dropna().distinct(), history, period
    )
    scored = score_records(records.withColumn("error_code", error_code), saved_model)
    outlook = F.when(
        F.isnull("error_code"),
        F.array_append(F.slice("leading_up", 1, horizon - 1), F.col("forecast")),
    )
    outlooks = materialize(
        scored.select(*join_keys, "history_ds", "error_code", outlook.alias("outlook"))
    )
    incomplete_error = F.when(F.isnull("county") | F.isnull("start_date"), "incomplete")
    return requests.join(outlooks, join_keys, "left").withColumn(
        "error_code", F.coalesce(incomplete_error, "error_code")
    )


def with_outlook(requests: DataFrame, models: DataFrame, days: int) -> DataFrame:
    """Add an ``outlook`` (forecasts for ``days`` days from the start date) or an ``error_code`` to each request.

    Each county and day is scored once, even when outlooks overlap.
    """
    join_keys = ["county", "start_date"]
    dates = F.sequence("start_date", F.date_add("start_date", days - 1))
    requested_days = (
        requests.select(join_keys)
        .dropna()
        .distinct()
        .withColumn("ds", F.explode(dates))
    )
    # max(start_date) equals ds exactly when an outlook starts on that day.
    distinct_days = requested_days.groupBy("county", "ds").agg(
        F.max("start_date").alias("start_date")
    )
    outlook = F.collect_list("yhat").over(
        series.county_window().rowsBetween(0, days - 1)
    )
    rolling_outlooks = seasonal.predict(distinct_days, models).withColumn(
        "outlook", outlook
    )
    outlooks = materialize(
        rolling_outlooks.filter("ds = start_date").select(*join_keys, "outlook")
    )
    error_code = F.when(F.isnull("county") | F.isnull("start_date"), "incomplete").when(
        F.isnull("outlook"), "unknown_county"
    )
    return requests.join(outlooks, join_keys, "left").withColumn(
        "error_code", error_code
    )


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the scoring payloads and return the county, month and error code of each feature record."""
    records = parse_payloads(
        _deduplicate_payloads(read_input(spark, data_dir, "scoring_payloads"))
    )
    return records.select("payload_id", "record_no", "county", "month", "error_code")


def score_payloads(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: str = LATEST,
) -> DataFrame:
    """Score the valid feature records with the ``latest`` or ``best`` model, and store the forecasts and errors."""
    store = TableStore(spark, store_dir)
    saved_model = get_or_train_forecaster(
        store,
        series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir)),
        model,
    )
    return store.replace(
        PAYLOAD_FORECASTS,
        parse_and_score_payloads(
            read_input(spark, data_dir, "scoring_payloads"), saved_model
        ),
    )


def payload_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the sales history features between the training rows and valid payload records.

    Drift means the model needs retraining or a caller computes a feature differently. Calendar features
    are excluded because they naturally shift over time.
    """
    records = parse_payloads(
        _deduplicate_payloads(read_input(spark, data_dir, "scoring_payloads"))
    )
    train_df = TrainingSet.of(read_warehouse_lines(spark, data_dir)).train
    return feature_drift(
        train_df, records.filter(F.isnull("error_code")), HISTORY_FEATURES
    )


def request_intent_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's county and start date, parsing missing fields from its free text."""
    counties = intents.get_distinct_counties(read_warehouse_lines(spark, data_dir))
    return intents.fill_missing_request_fields(
        read_input(spark, data_dir, "forecast_requests"), counties
    )


def request_feature_payloads(
    spark: SparkSession, data_dir: str, period: DateRange = TRAINING_PERIOD
) -> DataFrame:
    """Build the 25-field scoring record for each complete request from its county's sales up to the start date."""
    requests = (
        read_input(spark, data_dir, "forecast_requests")
        .select("request_id", "county", "start_date")
        .dropna()
    )
    history = series.with_history_features(
        series.aggregate_daily_sales(read_warehouse_lines(spark, data_dir), period)
    )
    records = with_feature_records(requests, history, period)
    return records.select(
        "request_id", "start_date", "history_ds", "county", *RECORD_NUMBERS
    )


def request_forecasts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: str = BEST,
    period: DateRange = TRAINING_PERIOD,
) -> DataFrame:
    """Run the full serving pipeline: parse requests, build and validate feature records, score and compose replies.

    ``model`` is ``latest`` or ``best``, and ``run_id`` identifies the model used. Counties are matched
    case-insensitively and resolved to the spelling with the most sales days.
    """
    store = TableStore(spark, store_dir)
    daily = materialize(
        series.aggregate_daily_sales(read_warehouse_lines(spark, data_dir), period)
    )
    saved_model = get_or_train_forecaster(store, daily, model)
    counties = intents.get_distinct_counties(daily, "county")
    parsed_requests = intents.fill_missing_request_fields(
        read_input(spark, data_dir, "forecast_requests"), counties
    )
    requests = materialize(intents.canonicalize_county_names(parsed_requests, daily))
    replies_df = replies.compose_replies_by_sales_day(
        with_model_outlook(requests, daily, saved_model, period)
    )
    run_id = F.lit(saved_model.run.run_id if saved_model else None).cast("string")
    return store.replace(REQUEST_FORECASTS, replies_df.withColumn("run_id", run_id))


def forecast_outlook(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    days: int = OUTLOOK_DAYS,
) -> DataFrame:
    """Forecast ``days`` days from each request's start date, and store one row per day or a single error row."""
    store = TableStore(spark, store_dir)
    models = fit_and_save_county_models(
        store,
        OUTLOOK_EXPERIMENT,
        series.aggregate_daily_dollars(read_warehouse_lines(spark, data_dir)),
    )
    scored_requests = with_outlook(
        read_input(spark, data_dir, "forecast_requests"), models, days
    )
    daily_forecasts = scored_requests.select(
        "*", F.posexplode_outer("outlook").alias("offset", "yhat")
    ).select(
        "request_id",
        F.coalesce(F.col("offset") + 1, F.lit(0)).alias("day_no"),
        "county",
        F.date_add("start_date", "offset").alias("ds"),
        "error_code",
        "yhat",
    )
    return store.replace(OUTLOOKS, daily_forecasts)


def forecast_assistant_replies(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    days: int = OUTLOOK_DAYS,
) -> DataFrame:
    """Reply to each free-text or structured request with a short outlook summary or a note on what is missing.

    Users do not distinguish case variants of a county name, so sales are aggregated case-insensitively. Replies
    sum over calendar days, so the models are also trained on zero-sales days.
    """
    store = TableStore(spark, store_dir)
    sales = read_warehouse_lines(spark, data_dir).withColumn(
        "county_name", intents.normalize_county_name("county_name")
    )
    daily = materialize(series.aggregate_daily_dollars(sales, period=None))
    models = fit_and_save_county_models(
        store,
        ASSISTANT_EXPERIMENT,
        series.fill_gaps(daily.filter(TRAINING_PERIOD.contains("ds"))),
    )
    counties = intents.get_distinct_counties(daily, "county")
    parsed_requests = intents.fill_missing_request_fields(
        read_input(spark, data_dir, "forecast_requests"), counties
    )
    requests = materialize(
        parsed_requests.withColumn("county", intents.normalize_county_name("county"))
    )
    history_stats = models.select("county", "first_ds", "last_ds", "daily_mean")
    scored_requests = with_outlook(requests, models, days).join(
        history_stats, "county", "left"
    )
    return store.replace(REPLIES, replies.compose_replies(scored_requests))


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate redelivered payloads, which have the same ID and body."""
    return payloads.select("payload_id", "body").distinct()
