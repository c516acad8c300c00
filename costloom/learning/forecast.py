"""Forecast each account's daily usage cost.

Daily cost is bursty, and the trailing four-week mean is a strong baseline. The model adds three corrections
to it, for the last week, the last quarter and the day of the week. Their weights are shared by all accounts
and fitted by ridge regression on historical folds with the same forecast horizon.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.files import materialize, materialize_with_metrics
from costloom.functions.cells import sum_or_zero
from costloom.layout import TOTAL_TYPE
from costloom.sources.inputs import Inputs
from costloom.sources.stored import storage_root, store_table

CORRECTION_FEATURES = ("last_week", "last_quarter", "weekday")

_LEVEL_WINDOW_DAYS = 28
_QUARTER_DAYS = 84
_RIDGE_PENALTIES = 2.0 ** np.arange(-3, 5)


def build_forecast_features(
    daily_df: DataFrame, first_test_day: int, horizon: int
) -> DataFrame:
    """Build one row per account, `fold` and forecast day, with `actual_cost`, `level` and the correction features.

    `daily_df` has `linked_account_id`, a `day` number and `cost`. Fold 0 starts on `first_test_day`, and each
    subsequent fold starts one horizon earlier. A fold's level and features use only the days before its origin.
    Folds cover the full billing history; an account is omitted only from folds whose windows have none of its rows.
    """
    day, origin = F.col("day"), F.col("origin")
    # Assign each day to the fold that forecasts it and every fold whose quarter lookback includes it.
    oldest_fold, newest_fold = (
        F.ceil((first_test_day - day - lag) / horizon).cast("int")
        for lag in (0, _QUARTER_DAYS)
    )
    fold_days_df = daily_df.withColumn(
        "fold", F.explode(F.sequence(newest_fold, oldest_fold))
    ).where(F.col("fold") >= 0)
    first_days_df = daily_df.groupBy("linked_account_id").agg(
        F.min(day).alias("first_day")
    )
    test_fold_df = first_days_df.select("linked_account_id", F.lit(0).alias("fold"))
    fold_groups = fold_days_df.unionByName(
        test_fold_df, allowMissingColumns=True
    ).groupBy("linked_account_id", "fold")
    cost_by_day = F.map_from_entries(
        F.collect_list(F.when(day.isNotNull(), F.struct(day, "cost")))
    )
    account_costs_df = fold_groups.agg(cost_by_day.alias("costs")).join(
        first_days_df, "linked_account_id"
    )

    def get_cost(epoch_day: Column) -> Column:
        return F.coalesce(
            F.try_element_at("costs", epoch_day), F.lit(0).cast(TOTAL_TYPE)
        )

    def mean_cost(start_day: Column, step: int = 1) -> Column:
        days = F.sequence(start_day, origin - 1, F.lit(step))
        return F.aggregate(
            days, F.lit(0.0), lambda acc, epoch_day: acc + get_cost(epoch_day)
        ) / F.size(days)

    # For new accounts, shorten the lookback to the account's age, but never below the level window.
    quarter_start = F.least(
        F.greatest(origin - _QUARTER_DAYS, F.col("first_day")),
        origin - _LEVEL_WINDOW_DAYS,
    )
    folds_df = (
        account_costs_df.withColumn("origin", first_test_day - horizon * F.col("fold"))
        .where(F.col("first_day") < origin)
        .withColumn("week", mean_cost(origin - 7))
        .withColumn("level", mean_cost(origin - _LEVEL_WINDOW_DAYS))
        .withColumn("quarter", mean_cost(quarter_start))
    )
    weekday_mean = mean_cost(
        quarter_start + F.pmod(day - quarter_start, F.lit(7)), step=7
    )
    return folds_df.withColumn(
        "day", F.explode(F.sequence(origin, origin + horizon - 1))
    ).select(
        "linked_account_id",
        "fold",
        F.date_from_unix_date(day).alias("usage_day"),
        get_cost(day).alias("actual_cost"),
        "level",
        (F.col("week") - F.col("level")).alias("last_week"),
        (F.col("quarter") - F.col("level")).alias("last_quarter"),
        (weekday_mean - F.col("quarter")).alias("weekday"),
    )


def fit_weights(train_df: DataFrame) -> dict[str, float]:
    """Fit the correction weights. Spark sums the normal equations, so only twelve values per fold are collected.

    The ridge penalty is scaled by each feature's variance and selected by leave-one-fold-out cross-validation.
    A few cost spikes in the largest accounts dominate the errors, so the strongest penalty within one
    standard error of the best is used.
    """
    terms = [*map(F.col, CORRECTION_FEATURES), F.col("actual_cost") - F.col("level")]
    sums_df = train_df.groupBy("fold").agg(
        *[
            sum_or_zero(F.col(name) * term, "double")
            for name in CORRECTION_FEATURES
            for term in terms
        ]
    )
    folds = np.reshape(
        [row[1:] for row in sorted(sums_df.collect())],
        (-1, len(CORRECTION_FEATURES), len(terms)),
    )
    total_equations = folds.sum(axis=0)

    def solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
        gram = equations[:, :-1]
        moments = equations[:, -1]
        return np.linalg.lstsq(gram + penalty * np.diag(np.diag(gram)), moments)[0]

    def compute_excess_error(fold: np.ndarray, penalty: float) -> float:
        weights = solve_ridge(total_equations - fold, penalty)
        return weights @ fold[:, :-1] @ weights - 2 * weights @ fold[:, -1]

    penalty = _RIDGE_PENALTIES[-1]
    if len(folds) > 1:
        errors = np.array(
            [
                [compute_excess_error(fold, candidate) for fold in folds]
                for candidate in _RIDGE_PENALTIES
            ]
        )
        best_errors = errors[errors.mean(axis=1).argmin()]
        penalty = _RIDGE_PENALTIES[
            errors.mean(axis=1)
            <= best_errors.mean() + best_errors.std(ddof=1) / len(folds) ** 0.5
        ].max()
    # Round to four decimals for reproducibility: the last digits of floating-point sums vary between runs.
    return dict(
        zip(
            CORRECTION_FEATURES, solve_ridge(total_equations, penalty).round(4).tolist()
        )
    )


def forecast_daily_cost(
    spark: SparkSession, data_dir: str, root: str | None = None, horizon: int = 14
) -> DataFrame:
    """Forecast each account's usage cost for the last `horizon` complete days, using only earlier data.

    Persists the weights along with the squared errors of the forecast and of the four-week mean baseline.
    """
    daily_df = (
        Inputs(spark, data_dir)
        .raw_bill()
        .where(F.isnotnull("resource_id"))
        .groupBy(
            "linked_account_id",
            F.unix_date(F.col("usage_start").cast("date")).alias("day"),
        )
        .agg(sum_or_zero("unblended_cost").alias("cost"))
    )
    daily_df, incomplete_day = materialize_with_metrics(
        daily_df.dropna(), F.coalesce(F.max("day"), F.lit(0))
    )
    features_df = materialize(
        build_forecast_features(daily_df, incomplete_day - horizon, horizon)
    )
    weights = fit_weights(features_df.where(F.col("fold") > 0))

    prediction = sum(
        (weight * F.col(name) for name, weight in weights.items()), F.col("level")
    )
    forecast_df = features_df.where(F.col("fold") == 0).withColumn(
        "forecast_cost", F.greatest(prediction, F.lit(0.0))
    )
    model_df = forecast_df.agg(
        *[F.lit(weight).alias(f"{name}_weight") for name, weight in weights.items()],
        F.sum((F.col("actual_cost") - F.col("forecast_cost")) ** 2).alias(
            "squared_error"
        ),
        F.sum((F.col("actual_cost") - F.col("level")) ** 2).alias(
            "level_squared_error"
        ),
    )
    store_table(model_df, f"{storage_root(spark, root)}/forecast_model")
    return forecast_df.select(
        "linked_account_id", "usage_day", "actual_cost", "forecast_cost"
    )
