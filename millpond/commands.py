"""Registry of commands that can be run by name from the CLI and return a DataFrame.

Each takes a SparkSession and the landing directory. Commands that write data also take ``lake_root``.
"""

from millpond.datasets.built_up_areas import built_up_areas_job, geometry_to_wkt
from millpond.datasets.carbon import carbon_intensity_job
from millpond.datasets.catalogue import catalogue_job
from millpond.datasets.charge_points import (
    city_charge_points_job,
    national_charge_points_job,
)
from millpond.datasets.environment import (
    flood_areas_job,
    flood_forecast_job,
    green_belt_job,
)
from millpond.datasets.faults import live_faults_job
from millpond.datasets.gas import gas_flows_job
from millpond.datasets.gas_responses import gas_response_landing
from millpond.datasets.schemaless import (
    data_roadmap_bronze,
    data_roadmap_typed,
    smart_meters_bronze,
)
from millpond.datasets.sheets import heat_networks_bronze, renewable_planning_bronze
from millpond.datasets.trade import trade_barriers_job
from millpond.models.carbon import carbon_intensity_model
from millpond.models.faults import fault_duration_model
from millpond.plans.archive import (
    batch_concat_ragged,
    fixed_size_batches,
    json_lines_split,
    json_snapshot_latest,
    parquet_snapshot_latest,
)
from millpond.plans.browser import table_browser_report
from millpond.plans.drills import (
    lake_backfill_resume,
    late_arrival_catch_up,
    table_write_modes,
)
from millpond.plans.ingest import meter_extracts_job, registry_driven_ingest
from millpond.plans.jobs import (
    energy_daily_run,
    environment_daily_run,
    infrastructure_weekly_run,
)
from millpond.plans.merges import charge_device_history, gas_upsert
from millpond.plans.partitioning import partitioned_batch_write, single_partition_read
from millpond.plans.publishing import (
    lake_table_listing,
    silver_summary,
    table_file_inventory,
    table_history,
    table_schema_overwrite,
    table_time_travel,
)
from millpond.plans.reshaping import (
    null_column_repair,
    recursive_flatten_long,
    recursive_flatten_wide,
    smart_meters_typed,
)
from millpond.reports.catalogue import (
    catalogue_duplicate_resources,
    catalogue_lineage,
    catalogue_snapshot_diff,
)
from millpond.reports.chargers import (
    charge_connectors,
    charge_opening_hours,
    charger_capacity_by_town,
    charger_outage_exposure,
    charger_register_reconciliation,
    chargers_in_built_up_areas,
    chargers_near_flood_areas,
)
from millpond.reports.faults import (
    fault_clusters,
    fault_customer_minutes,
    fault_postcode_impact,
)
from millpond.reports.files import (
    csv_file_scan,
    fault_sheet_header_check,
    workbook_cells,
)
from millpond.reports.gas import (
    gas_daily_balance,
    gas_missing_days,
    gas_quantiles_approx,
    gas_request_filter,
    gas_value_kinds,
)
from millpond.reports.planning import planning_capacity_by_status
from millpond.reports.profiles import (
    missing_values_profile,
    profile_distinct_approx,
    profile_frequent_values,
    source_freshness,
    table_preview,
)
from millpond.reports.schemas import (
    field_presence_census,
    schema_drift,
    schema_inference_depth,
    table_ddl_mapping,
    unknown_field_report,
)
from millpond.reports.trade import trade_barriers_by_sector
from millpond.reports.violations import (
    built_up_area_rejects,
    carbon_strict_vs_lax,
    catalogue_violations,
    charge_device_rejects,
    charge_registry_violations,
    feed_violation_summary,
    forecast_violations,
    trade_run_gate,
    unreadable_responses,
)
from millpond.streaming.energy import stream_carbon_daily, stream_gas_revisions
from millpond.streaming.faults import stream_batch_sink, stream_fault_state
from millpond.streaming.feeds import (
    stream_landing_snapshots,
    stream_validation_quarantine,
)

COMMANDS = {
    command.__name__: command
    for command in (
        # Single-dataset jobs
        built_up_areas_job,
        geometry_to_wkt,
        carbon_intensity_job,
        catalogue_job,
        city_charge_points_job,
        national_charge_points_job,
        flood_areas_job,
        green_belt_job,
        flood_forecast_job,
        live_faults_job,
        gas_flows_job,
        gas_response_landing,
        smart_meters_bronze,
        data_roadmap_bronze,
        data_roadmap_typed,
        renewable_planning_bronze,
        heat_networks_bronze,
        trade_barriers_job,
        # Multi-dataset jobs, archives and table maintenance
        json_snapshot_latest,
        parquet_snapshot_latest,
        fixed_size_batches,
        batch_concat_ragged,
        json_lines_split,
        table_browser_report,
        table_write_modes,
        lake_backfill_resume,
        late_arrival_catch_up,
        registry_driven_ingest,
        meter_extracts_job,
        environment_daily_run,
        infrastructure_weekly_run,
        energy_daily_run,
        gas_upsert,
        charge_device_history,
        partitioned_batch_write,
        single_partition_read,
        silver_summary,
        table_time_travel,
        table_file_inventory,
        table_history,
        lake_table_listing,
        table_schema_overwrite,
        recursive_flatten_long,
        recursive_flatten_wide,
        smart_meters_typed,
        null_column_repair,
        # Data quality reports and analytics
        catalogue_snapshot_diff,
        catalogue_duplicate_resources,
        catalogue_lineage,
        charge_connectors,
        charge_opening_hours,
        charger_capacity_by_town,
        charger_register_reconciliation,
        chargers_in_built_up_areas,
        chargers_near_flood_areas,
        charger_outage_exposure,
        fault_postcode_impact,
        fault_clusters,
        fault_customer_minutes,
        workbook_cells,
        fault_sheet_header_check,
        csv_file_scan,
        gas_value_kinds,
        gas_request_filter,
        gas_daily_balance,
        gas_missing_days,
        gas_quantiles_approx,
        table_preview,
        missing_values_profile,
        profile_distinct_approx,
        profile_frequent_values,
        source_freshness,
        field_presence_census,
        unknown_field_report,
        schema_inference_depth,
        schema_drift,
        table_ddl_mapping,
        trade_barriers_by_sector,
        planning_capacity_by_status,
        catalogue_violations,
        charge_registry_violations,
        forecast_violations,
        feed_violation_summary,
        carbon_strict_vs_lax,
        trade_run_gate,
        charge_device_rejects,
        built_up_area_rejects,
        unreadable_responses,
        # Incremental jobs
        stream_gas_revisions,
        stream_carbon_daily,
        stream_batch_sink,
        stream_fault_state,
        stream_landing_snapshots,
        stream_validation_quarantine,
        # Models
        carbon_intensity_model,
        fault_duration_model,
    )
}
