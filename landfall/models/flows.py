"""Models of the flows from countries of residence to states."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.missing import nan_to_null
from landfall.functions.numbers import has_variance
from landfall.operators import climate, population
from landfall.operators.frames import count_by
from landfall.sources.catalog import ARRIVALS, COUNTRY_CODES, DEMOGRAPHICS, TEMPERATURES
from landfall.workspace import materialize

# Two predictors are considered collinear if their squared correlation is this close to 1.
_COLLINEARITY_TOLERANCE = 1e-10

_STEPS_PER_CHECKPOINT = 10


def count_flows(raw_df: DataFrame) -> DataFrame:
    """Count rows as ``observed`` per ``country_code`` and ``state_code``; unknown keys are null."""
    country = nan_to_null("i94res").alias("country_code")
    return count_by(
        raw_df, country, F.col("i94addr").alias("state_code"), name="observed"
    )


def impute_flows(flows: DataFrame, steps: int) -> DataFrame:
    """Allocate ``count_flows`` counts with a missing state or country to the complete pairs.

    Uses expectation-maximisation: each iteration distributes a country's arrivals with no state
    across its states, and a state's arrivals with no country across its countries, in proportion
    to the current estimates. Each window partition holds the pairs of one country or one state,
    so its size is bounded by the code lists.
    """
    key_cols = ["country_code", "state_code"]
    is_complete = F.expr("country_code IS NOT NULL AND state_code IS NOT NULL")

    def sum_by_key(value: Column, key_col: str) -> Column:
        return F.sum(value).over(Window.partitionBy(key_col))

    for key_col in key_cols:
        unallocated = sum_by_key(
            F.when(is_complete, 0).otherwise(F.col("observed")), key_col
        )
        flows = flows.withColumn(f"unplaced_{key_col}", unallocated)
    pairs = flows.where(is_complete).withColumn(
        "estimated", F.col("observed").cast("double")
    )

    for step in range(steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            pairs = materialize(pairs)
        # Start with the key that the rows are already partitioned by to avoid a shuffle.
        key_cols.reverse()
        for key_col in key_cols:
            rate = F.col(f"unplaced_{key_col}") / sum_by_key(
                F.col("estimated"), key_col
            )
            pairs = pairs.withColumn(f"rate_{key_col}", rate)
        updated_estimate = F.expr(
            "observed + estimated * (rate_country_code + rate_state_code)"
        )
        pairs = pairs.withColumn("estimated", updated_estimate)
    return pairs.select("country_code", "state_code", "observed", "estimated")


def fit_linear_regression(
    df: DataFrame, target: str, x1_col: str, x2_col: str
) -> DataFrame:
    """Fit ``target`` on two predictors by least squares, using covariances from one aggregation.

    Returns one row per ``term``, with a null ``coefficient`` if there is no unique solution.
    """
    moments = df.agg(
        F.count("*").alias("points"),
        (has_variance(x1_col) & has_variance(x2_col)).alias("both_vary"),
        *[F.avg(name).alias(name) for name in (target, x1_col, x2_col)],
        F.var_pop(x1_col).alias("s11"),
        F.var_pop(x2_col).alias("s22"),
        F.covar_pop(x1_col, x2_col).alias("s12"),
        F.covar_pop(x1_col, target).alias("s1y"),
        F.covar_pop(x2_col, target).alias("s2y"),
    )
    determinant = F.expr("s11 * s22 - s12 * s12")
    is_solvable = F.col("both_vary") & (
        determinant > _COLLINEARITY_TOLERANCE * F.expr("s11 * s22")
    )
    slope_1 = F.when(is_solvable, F.expr("s22 * s1y - s12 * s2y") / determinant)
    slope_2 = F.when(is_solvable, F.expr("s11 * s2y - s12 * s1y") / determinant)
    intercept = F.col(target) - slope_1 * F.col(x1_col) - slope_2 * F.col(x2_col)
    terms = F.map_from_arrays(
        F.lit(["intercept", x1_col, x2_col]), F.array(intercept, slope_1, slope_2)
    )
    return moments.select(F.explode(terms).alias("term", "coefficient"), "points")


def origin_state_flow_completion(
    spark: SparkSession, source_dir: str, steps: int = 10
) -> DataFrame:
    """Estimate total country-to-state flows by imputing missing countries and states.

    Counting only complete records would understate the markets with the most missing values.
    ``estimated`` corrects ``observed`` for that bias over ``steps`` iterations.
    """
    return impute_flows(count_flows(ARRIVALS.read(spark, source_dir)), steps)


def arrival_flow_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress log country-to-state arrivals on origin temperature and log state population.

    Shows whether climate still has an effect after controlling for destination size.
    ``points`` is the number of flows for which both predictors are known.
    """
    origins = climate.mean_temperature_by_country_code(
        COUNTRY_CODES.read(spark, source_dir), TEMPERATURES.read(spark, source_dir)
    )
    states = population.aggregate_by_state(
        population.cities(DEMOGRAPHICS.read(spark, source_dir))
    )
    training_df = (
        count_flows(ARRIVALS.read(spark, source_dir))
        .join(origins.where("average_temperature IS NOT NULL"), "country_code")
        .join(states.where("population > 0"), "state_code")
        .selectExpr(
            "ln(observed) AS log_arrivals",
            "average_temperature AS temperature",
            "ln(population) AS log_population",
        )
    )
    return fit_linear_regression(
        training_df, "log_arrivals", "temperature", "log_population"
    )
