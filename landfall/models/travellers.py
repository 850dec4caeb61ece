"""Per-traveller predictions based on groups of similar travellers.

Both models store predictions for a hierarchy of increasingly specific groups, and back off to the
parent group when a group is unseen or has too few samples. Model size depends on feature
cardinality, not on the number of arrivals.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.dates import arrival_date, is_in_date_range, stay_days
from landfall.operators.frames import count_by
from landfall.operators.lookup import Lookup
from landfall.operators.quantiles import weighted_percentile, with_cumulative_weight
from landfall.reports.inputs import read_filings
from landfall.settings import TRAINING_END

# The most predictive features for each target that are available on arrival, from coarse to fine.
STAY_FEATURES = ("visatype", "i94mode", "i94res")
STATE_FEATURES = ("i94port", "i94res")

MAX_STAY_DAYS = 365


def count_by_depth(
    training_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Count rows as ``n`` per ``target`` value, grouped by the first 0, 1, 2, ... ``features``.

    ``depth`` is the number of features in the grouping set; the remaining features are null.
    """
    leaf_counts = count_by(training_df, *features, target, name="n")
    grouping_sets = [[*features[:depth], target] for depth in range(len(features) + 1)]
    depth = len(features) - F.bit_count(F.grouping_id())
    return leaf_counts.groupingSets(grouping_sets, *features, target).agg(
        depth.alias("depth"), F.sum("n").alias("n")
    )


def predict(
    df: DataFrame,
    model: DataFrame,
    features: Sequence[str],
    refine: Callable[[Column, Column], Column] = lambda _, group: group["prediction"],
) -> DataFrame:
    """Add a ``prediction``, traversing ``model`` from the root to the deepest matching group.

    ``refine`` combines the current prediction with a group's (depth, n, prediction) struct. By
    default, the deeper group's prediction replaces the current one.
    """
    group_stats = F.struct("depth", "n", "prediction").alias("group")
    lookup = Lookup.of(model.select(*features, group_stats))
    root_prediction = (
        lookup.table.where("group.depth = 0").agg(F.min("group.prediction")).scalar()
    )
    scored_df = df.withColumn("prediction", root_prediction)
    for depth in range(1, len(features) + 1):
        key = list(features[:depth])
        level = lookup.where(F.col("group.depth") == depth).select(*key, "group")
        refined = F.coalesce(refine(F.col("prediction"), F.col("group")), "prediction")
        scored_df = (
            level.attach_to(scored_df, key)
            .withColumn("prediction", refined)
            .drop("group")
        )
    return scored_df.select(*df.columns, "prediction")


def fit_medians(
    training_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute the median ``target`` of each group, which minimises the absolute error.

    Assumes that ``target`` has low cardinality.
    """
    keys = ["depth", *features]
    return (
        with_cumulative_weight(
            count_by_depth(training_df, features, target), keys, target, "n"
        )
        .groupBy(*keys)
        .agg(weighted_percentile(target, 50).alias("prediction"), F.sum("n").alias("n"))
    )


def fit_modes(
    training_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute the mode of ``target`` for each group, breaking ties by the smallest value.

    A group with more than one feature is kept only if its mode leads the runner-up by more than two
    standard errors, so noise in a small group doesn't override the parent group.
    """
    rank_window = Window.partitionBy("depth", *features).orderBy(F.desc("n"), target)
    return (
        count_by_depth(training_df, features, target)
        .withColumn("place", F.row_number().over(rank_window))
        .withColumn("next_n", F.lead("n", default=0).over(rank_window))
        .where("place = 1")
        .where("depth <= 1 OR n - next_n > 2 * sqrt(n + next_n)")
        .withColumnRenamed(target, "prediction")
    )


def stay_length_model(
    spark: SparkSession,
    source_dir: str,
    training_end: date = TRAINING_END,
    prior_rows: float = 30,
) -> DataFrame:
    """Predict the length of stay for arrivals on or after ``training_end``, alongside the actuals.

    Only stays of 0 to 365 days are used. Without any training rows the prediction is 0. Each
    group's median is shrunk towards its parent's prediction, with a prior weight of ``prior_rows``
    rows. Visa types differ widely, so the prior weight at that level is one row.
    """

    def shrink(parent: Column, group: Column) -> Column:
        prior = F.when(group["depth"] == 1, 1.0).otherwise(prior_rows)
        return parent + (group["prediction"] - parent) * group["n"] / (
            group["n"] + prior
        )

    stays = (
        read_filings(spark, source_dir)
        .select("cicid", *STAY_FEATURES, arrival_date(), stay_days())
        .where(F.col("stay_days").between(0, MAX_STAY_DAYS))
    )
    is_training = F.col("arrival_date") < training_end
    model = fit_medians(stays.where(is_training), STAY_FEATURES, "stay_days")
    return predict(stays.where(~is_training), model, STAY_FEATURES, shrink).selectExpr(
        "cicid",
        "arrival_date",
        "visatype",
        "stay_days AS actual_days",
        "double(coalesce(prediction, 0)) AS predicted_days",
    )


def missing_state_imputation(
    spark: SparkSession, source_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the state where it is missing, and for all arrivals on or after ``training_end``.

    The later arrivals with a known state serve as a holdout set for measuring accuracy.
    """
    dated_df = read_filings(spark, source_dir).where(is_in_date_range("arrdate"))
    arrivals = dated_df.select("cicid", *STATE_FEATURES, "i94addr", arrival_date())
    is_training = F.col("i94addr").isNotNull() & (F.col("arrival_date") < training_end)
    model = fit_modes(arrivals.where(is_training), STATE_FEATURES, "i94addr")
    return predict(arrivals.where(~is_training), model, STATE_FEATURES).selectExpr(
        "cicid",
        "arrival_date",
        "i94port AS port",
        "i94addr AS actual_state",
        "prediction AS predicted_state",
    )
