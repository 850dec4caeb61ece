"""Row count reconciliation and checks for primary and foreign keys, which Parquet can't enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.columns import fingerprint
from landfall.functions.dates import is_in_date_range
from landfall.functions.missing import any_missing, nan_to_null
from landfall.operators import cleaning, climate
from landfall.operators.cleaning import CleaningRule, clean_arrivals
from landfall.operators.frames import count_by, with_table_name, union_all
from landfall.sources.catalog import (
    AIRPORTS,
    ARRIVALS,
    COUNTRY_CODES,
    DEMOGRAPHICS,
    SOURCES,
    TEMPERATURES,
)

_CLEANING_RULES = (
    (ARRIVALS, cleaning.ARRIVAL_RULE),
    (TEMPERATURES, cleaning.TEMPERATURE_RULE),
    (DEMOGRAPHICS, cleaning.DEMOGRAPHICS_RULE),
    (AIRPORTS, cleaning.AIRPORT_RULE),
)

# Maps each fact table relationship to its raw foreign key column.
_FOREIGN_KEYS = {
    "calendar": "arrdate",
    "country": "i94res",
    "temperature": "i94res",
    "demographics": "i94addr",
}


def summarize_cleaning(raw: DataFrame, rule: CleaningRule) -> DataFrame:
    """Return a one-row summary of how many rows ``rule`` drops, by reason, and retains."""
    group_counts = count_by(
        raw, rule.is_incomplete(raw).alias("incomplete"), *rule.key, name="n"
    )
    duplicate_count = "n - 1" if rule.key else "0"
    return group_counts.selectExpr(
        "coalesce(sum(n), 0) AS rows_in",
        "coalesce(sum(n) FILTER (WHERE incomplete), 0) AS dropped_missing",
        f"coalesce(sum({duplicate_count}) FILTER (WHERE NOT incomplete), 0) AS dropped_repeats",
    ).withColumn("rows_out", F.expr("rows_in - dropped_missing - dropped_repeats"))


def check_key(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Check that ``key`` is non-null and unique, returning one row with the violation counts.

    Rows sharing a key are compared by a 64-bit hash, so only the key and three aggregates are
    shuffled instead of full rows.
    """
    row_hash = fingerprint(name for name in df.columns if name not in key)
    key_stats = (
        df.select(*key, row_hash.alias("_content"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("n"),
            (F.min("_content") != F.max("_content")).alias("differs"),
        )
        .withColumn("whole", ~any_missing(df, key))
    )
    return key_stats.selectExpr(
        "coalesce(sum(n), 0) AS row_count",
        "coalesce(sum(n) FILTER (WHERE NOT whole), 0) AS null_key_rows",
        "count_if(whole) AS distinct_keys",
        "count_if(whole AND n > 1) AS repeated_keys",
        "count_if(whole AND differs) AS conflicting_keys",
    ).withColumn("passed", F.expr("null_key_rows = 0 AND repeated_keys = 0"))


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile row counts before and after cleaning, using one scan per dataset.

    Rows with missing values are dropped first, then duplicates by key. Nothing is written, so this
    can run before a load.
    """
    return union_all(
        with_table_name(
            summarize_cleaning(source.read(spark, source_dir), rule), source.name
        )
        for source, rule in _CLEANING_RULES
    )


def source_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each source's natural key could serve as a primary key.

    ``repeated_keys`` counts keys with multiple rows. ``conflicting_keys`` counts the subset whose
    rows differ, where deduplication would lose information.
    """
    return union_all(
        with_table_name(
            check_key(source.read(spark, source_dir), source.key), source.name
        )
        for source in SOURCES
    )


def star_foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check referential integrity from arrivals to dates, countries, temperatures and demographics.

    Arrivals are counted by each of the three foreign keys in one scan; only the counts are joined.
    """
    keys = ["arrdate", "i94res", "i94addr"]
    arrivals = clean_arrivals(ARRIVALS.read(spark, source_dir))
    key_counts = (
        arrivals.select(nan_to_null("arrdate"), nan_to_null("i94res"), "i94addr")
        .groupingSets([[key] for key in keys], *keys)
        .agg(
            F.count("*").alias("n"),
            *[(F.grouping(k) == 0).alias(f"by_{k}") for k in keys],
        )
    )

    with_readings = climate.countries_with_readings(
        TEMPERATURES.read(spark, source_dir)
    )
    countries = climate.map_to_country_codes(
        COUNTRY_CODES.read(spark, source_dir),
        with_readings.withColumn("temperature", F.lit(True)),
    ).selectExpr(
        "country_code AS i94res", "country_name IS NOT NULL AS country", "temperature"
    )
    demographics = cleaning.DEMOGRAPHICS_RULE.complete_rows(
        DEMOGRAPHICS.read(spark, source_dir)
    )
    states = demographics.selectExpr("state_code AS i94addr").distinct()
    joined = (
        key_counts.withColumn("calendar", is_in_date_range("arrdate"))
        .join(countries, "i94res", "left")
        .join(states.withColumn("demographics", F.lit(True)), "i94addr", "left")
        .fillna(False, list(_FOREIGN_KEYS))
    )

    def build_stats_expr(link: str, key: str) -> str:
        is_orphan = f"{key} IS NOT NULL AND NOT {link}"
        return f"""struct(
            '{link}' AS link,
            coalesce(sum(n) FILTER (WHERE by_{key} AND {key} IS NULL), 0) AS null_keys,
            coalesce(sum(n) FILTER (WHERE {link}), 0) AS matched,
            coalesce(sum(n) FILTER (WHERE {is_orphan}), 0) AS orphans,
            count_if({is_orphan}) AS orphan_values
        )"""

    stats_structs = ", ".join(
        build_stats_expr(link, key) for link, key in _FOREIGN_KEYS.items()
    )
    return joined.selectExpr(f"array({stats_structs}) AS links").select(
        F.inline("links")
    )
