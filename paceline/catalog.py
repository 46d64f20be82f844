"""Registry of queries by name. A query takes a session and a directory of input tables, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paceline.plans.fleet import baseline, health, sketches
from paceline.plans.ingest import (
    publish,
    record_table,
    records,
    salvage,
    stream_audit,
    upload_checks,
)
from paceline.plans.models import early_warning, routes, styles, unusual_rides
from paceline.plans.models import power as models_power
from paceline.plans.registry import audit, edits, erasure, load
from paceline.plans.rides import power as rides_power
from paceline.plans.rides import races, smoothing, summaries, thinning
from paceline.plans.zones import as_of, daily, labelling, red_time, repair, tuning
from paceline.streaming import (
    alerts,
    arrivals,
    consumer,
    end_to_end,
    forwarding,
    landing,
    live_thresholds,
    metric_repair,
    resends,
    rider_metrics,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    query.__name__: query
    for query in (
        baseline.clipped_speed_baseline,
        health.sensor_faults,
        health.arrival_disorder,
        sketches.approx_active_devices,
        sketches.approx_measure_percentiles,
        sketches.approx_heavy_senders,
        publish.publish_telemetry,
        publish.publish_landed_files,
        records.decode_readings,
        records.quarantine_bad_records,
        salvage.salvage_rejected_records,
        stream_audit.infer_payload_schema,
        record_table.infer_record_table,
        stream_audit.ingest_funnel,
        stream_audit.raw_value_quality,
        stream_audit.shard_backlog,
        upload_checks.validate_telemetry_uploads,
        upload_checks.repeated_uploads,
        early_warning.predict_red_zone,
        models_power.fit_power_models,
        models_power.impute_missing_power,
        routes.match_rides_by_route,
        styles.cluster_riding_styles,
        unusual_rides.detect_unusual_rides,
        audit.registry_conflicts,
        audit.device_coverage,
        audit.linked_device_groups,
        edits.merge_threshold_changes,
        edits.threshold_history,
        load.load_registry,
        load.load_registry_status,
        load.load_registry_into_database,
        erasure.erase_removed_devices,
        load.registry_rejected_cells,
        load.threshold_table_round_trip,
        rides_power.best_power_efforts,
        rides_power.ride_intensity,
        rides_power.training_load,
        smoothing.rolling_averages,
        smoothing.resample_readings,
        summaries.rider_reading_changes,
        summaries.ride_summaries,
        summaries.detect_climbs,
        summaries.sudden_slowdowns,
        races.kilometre_splits,
        races.race_standings,
        thinning.thin_elevation_profiles,
        daily.incremental_daily_summary,
        labelling.classify_archived_readings,
        as_of.classify_by_threshold_history,
        labelling.encode_store_items,
        labelling.backfill_zone_history,
        labelling.preview_latest_classified,
        labelling.load_milestones,
        red_time.time_in_red_zone,
        red_time.red_zone_episodes,
        red_time.riders_in_red_at_once,
        red_time.zone_rollup,
        red_time.zones_by_gradient,
        repair.reclassify_store_items,
        repair.reconcile_store_with_stream,
        repair.replay_after_registration,
        tuning.threshold_what_if,
        tuning.suggest_thresholds,
        alerts.stream_red_zone_alerts,
        alerts.stream_silent_devices,
        arrivals.stream_publish_on_arrival,
        arrivals.stream_registry_on_arrival,
        landing.ingest_landing_folder,
        consumer.stream_zones_to_store,
        consumer.stream_zones_from_database,
        forwarding.forward_store_changes,
        consumer.stream_latest_per_device,
        consumer.stream_running_count,
        consumer.stream_milestones,
        consumer.resume_from_shard_offsets,
        end_to_end.csv_to_zone_store,
        live_thresholds.stream_zones_with_threshold_changes,
        resends.stream_drop_resent_records,
        rider_metrics.stream_rider_metrics,
        metric_repair.repair_rider_metrics,
        rider_metrics.stream_red_zone_leaderboard,
        windows.stream_zone_windows,
        windows.stream_sliding_power,
        windows.stream_ride_sessions,
    )
}
