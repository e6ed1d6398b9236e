"""Every job and step that the command line offers, by its function's name.

A job takes a session and the folder of the input tables, and returns a DataFrame. One that stores
something also takes ``out_dir``. A step takes paths instead of the input tables.
"""

from crashlake.analytics import aircraft, airlines, narratives, routes, tolls, trends
from crashlake.estimates import (
    audit,
    forecast,
    head_counts,
    outcomes,
    segments,
    sketches,
    themes,
)
from crashlake.lake import (
    archive_audits,
    compaction,
    file_schemas,
    layouts,
    orphans,
    partitions,
)
from crashlake.matching import countries, crash_links, operator_names
from crashlake.plans import refresh, steps
from crashlake.quality import (
    date_recovery,
    duplicates,
    key_checks,
    outliers,
    profiling,
    quarantine,
    severity_audit,
)
from crashlake.revisions import (
    feed,
    history,
    merge,
    operator_dimension,
    restatements,
    star_refresh,
)
from crashlake.streaming import discovery, feed_monitors, landings, live_totals, reports
from crashlake.warehouse import (
    catalog_table,
    consolidation,
    curation,
    deliveries,
    documentation,
    keyed_star,
    landing,
    models,
    survival,
)

JOBS = {
    job.__name__: job
    for job in (
        refresh.full_refresh,
        refresh.resumable_refresh,
        catalog_table.build_models_from_catalog,
        catalog_table.drop_table_partitions,
        catalog_table.rebuild_catalog_table,
        consolidation.consolidate_crash_sources,
        curation.curate_reports,
        curation.read_year_partition,
        deliveries.curate_landed_files,
        deliveries.validate_landed_files,
        documentation.describe_models,
        keyed_star.keyed_fact,
        landing.land_raw_csv,
        models.build_models_since_year,
        models.dim_aircraft,
        models.dim_date,
        models.dim_operator,
        models.fact_crashes,
        models.stage_crashes,
        survival.survival_rate,
        archive_audits.archive_only_crashes,
        archive_audits.misplaced_archive_rows,
        archive_audits.preview_stored_files,
        archive_audits.rerun_duplicate_files,
        compaction.plan_file_compaction,
        file_schemas.column_contract_diff,
        file_schemas.first_file_schema,
        layouts.backfill_archive_columns,
        layouts.coarsen_month_layout,
        layouts.relayout_by_year,
        partitions.partition_inventory,
        partitions.plan_partition_drops,
        partitions.reconcile_partitions,
        partitions.register_partitions,
        orphans.find_orphan_objects,
        date_recovery.recover_report_dates,
        duplicates.duplicate_reports,
        key_checks.dimension_key_checks,
        outliers.aboard_outliers,
        profiling.profile_raw_columns,
        profiling.unreadable_value_patterns,
        quarantine.quarantine_bad_reports,
        severity_audit.default_severity_audit,
        feed.revision_lateness,
        history.report_history,
        history.revision_field_changes,
        merge.merge_revisions,
        merge.refresh_changed_years,
        operator_dimension.merge_dim_operator,
        restatements.restated_yearly_totals,
        restatements.severity_migrations,
        star_refresh.incremental_star_refresh,
        aircraft.star_maker_summary,
        aircraft.top_types_per_decade,
        aircraft.type_crash_spells,
        airlines.operator_crash_gaps,
        airlines.operator_excess_fatalities,
        airlines.operator_safety_record,
        airlines.operator_toll_concentration,
        airlines.operator_trailing_toll,
        narratives.cause_words_by_decade,
        routes.route_leg_tolls,
        tolls.deadliest_crashes_per_country,
        tolls.record_tolls,
        trends.crashes_by_month_and_hour,
        trends.severity_cube,
        trends.yearly_crash_trend,
        countries.present_country_totals,
        countries.resolve_countries,
        crash_links.airframe_histories,
        crash_links.distinct_accident_totals,
        crash_links.same_crash_clusters,
        operator_names.operator_name_groups,
        audit.audit_sample,
        forecast.country_crash_forecast,
        head_counts.estimate_missing_aboard,
        outcomes.estimate_unknown_severity,
        outcomes.survivor_model,
        segments.operator_segments,
        sketches.approx_distinct_members,
        sketches.approx_toll_quantiles,
        sketches.frequent_crash_locations,
        themes.crash_cause_themes,
        landings.stream_landed_files,
        discovery.stream_partition_discovery,
        feed_monitors.stream_daily_revisions,
        feed_monitors.stream_toll_alerts,
        live_totals.stream_revised_totals,
        reports.stream_aircraft_dimension,
        reports.stream_curate_reports,
    )
}

STEPS = {
    step.__name__: step
    for step in (
        steps.land_dataset,
        steps.curate_csv,
        steps.declare_table,
        steps.register_years,
        steps.unregister_years,
        steps.check_table,
        steps.compact_curated,
        steps.refresh_models,
        steps.publish_release,
        steps.roll_back_release,
        steps.apply_revisions,
        steps.flatten_files,
        steps.coarsen_files,
        steps.migrate_files,
        steps.upgrade_files,
        steps.describe_files,
        steps.inspect_files,
        steps.preview_files,
    )
}

COMMANDS = STEPS | JOBS
