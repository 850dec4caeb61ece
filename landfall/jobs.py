"""Registry of all jobs, grouped by area."""

from landfall.models import climate_zones, flows, forecast, travellers
from landfall.plans import (
    backfill,
    climate_refresh,
    exports,
    ingest,
    merges,
    monthly,
    publish,
    reconciliation,
    star,
    stored,
)
from landfall.profiling import inference, missing, summaries
from landfall.quality import conflicts, deliveries, dictionary, keys
from landfall.reports import (
    airports,
    dashboard,
    destinations,
    home_climate,
    origins,
    temperatures,
    traffic,
    visitors,
)
from landfall.streaming import tables, totals

JOBS_BY_AREA = {
    "Building the star": (
        star.star_schema_load,
        star.immigration_load,
        star.immigration_fact_load,
        star.calendar_dimension_load,
        star.country_dimension_load,
        star.country_dimension_normalized,
        star.state_dimension_load,
        star.visa_type_dimension_load,
    ),
    "Using the stored star": (
        stored.stored_star_check,
        stored.stored_star_report,
        stored.star_query,
    ),
    "Loading deliveries": (
        reconciliation.star_delivery_reconciliation,
        ingest.sas_file_ingest,
        ingest.arrivals_csv_ingest,
        ingest.temperature_load,
        ingest.demographics_load,
        ingest.air_traffic_load,
    ),
    "Keeping tables current": (
        monthly.star_monthly_update,
        climate_refresh.country_climate_refresh,
        monthly.fact_monthly_load,
        monthly.fact_monthly_reload,
        backfill.delivery_backfill,
        merges.arrival_filings_merge,
        merges.airport_delivery_merge,
        merges.temperature_delivery_merge,
        merges.demographics_delivery_merge,
    ),
    "Handing data on": (
        exports.arrivals_csv_export,
        exports.arrivals_sample,
        exports.arrivals_wide_table,
        exports.airports_dedupe_wide_key,
        publish.warehouse_monthly_publish,
    ),
    "Profiling": (
        missing.missing_value_counts,
        missing.missing_value_heatmap,
        missing.missing_value_patterns,
        missing.sparse_column_drop,
        summaries.numeric_summary,
        summaries.text_summary,
        summaries.source_preview,
        inference.csv_schema_inference,
        inference.integer_column_inference,
    ),
    "Data quality": (
        keys.cleaning_report,
        keys.source_key_check,
        keys.star_foreign_key_check,
        dictionary.arrival_dictionary_check,
        dictionary.declared_length_check,
        deliveries.delivery_file_audit,
        deliveries.filing_delay_report,
        deliveries.monthly_delivery_drift,
        conflicts.country_name_suggestions,
        conflicts.demographics_consistency_check,
        conflicts.temperature_key_conflicts,
        conflicts.airport_duplicate_clusters,
    ),
    "Reports": (
        home_climate.arrivals_by_climate,
        home_climate.climate_arrival_correlation,
        home_climate.state_origin_climate,
        home_climate.home_season_arrivals,
        destinations.arrivals_by_state_demographics,
        destinations.state_arrivals_by_month,
        destinations.state_race_composition,
        destinations.demographic_arrival_correlation,
        origins.top_origins_per_state,
        origins.country_monthly_growth,
        origins.birth_residence_flows,
        traffic.arrivals_by_calendar,
        traffic.port_daily_traffic,
        traffic.airline_port_share,
        traffic.frequent_routes,
        dashboard.tourism_dashboard_cube,
        dashboard.approx_distinct_admissions,
        visitors.arrival_dates_decode,
        visitors.stay_length_by_visa,
        visitors.overstay_rates,
        visitors.visitors_present_daily,
        visitors.visitor_age_gender_profile,
        visitors.repeat_entry_gaps,
        temperatures.country_decade_temperature,
        temperatures.city_warming_trend,
        temperatures.city_temperature_outliers,
        temperatures.temperature_coverage_gaps,
        temperatures.approx_temperature_quartiles,
        airports.port_airport_traffic,
        airports.city_airport_coverage,
        airports.airport_nearest_city,
    ),
    "Models": (
        flows.origin_state_flow_completion,
        flows.arrival_flow_regression,
        climate_zones.city_climate_clusters,
        forecast.daily_arrivals_forecast,
        travellers.stay_length_model,
        travellers.missing_state_imputation,
    ),
    "Streams": (
        tables.stream_fact_ingest,
        tables.stream_calendar_upkeep,
        totals.stream_weekly_port_arrivals,
        totals.stream_climate_arrivals,
        totals.stream_country_temperature,
        totals.stream_open_records,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs}
