"""Read-only reports over a folder of tables (see ``blockscope.sources.tables``).

Each function takes a SparkSession and the folder and returns a DataFrame;
nothing is collected. The lake-side reports read the whole measurement
table; the raw-side reports read every archive line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockscope.operators import (
    catalog,
    causes,
    clusters,
    conformed,
    coverage,
    endpoints,
    failures,
    index,
    methods,
    rawquality,
    search,
    sketches,
    summary,
    timeline,
    websites,
)
from blockscope.sources import tables
from blockscope.sources.archive import lake_rows, normalize_lines

Spark = SparkSession


# Raw archive -----------------------------------------------------------------


def normalize_archive(spark: Spark, folder: str) -> DataFrame:
    """Every raw line of the four apps as flat measurement rows."""
    return lake_rows(normalize_lines(tables.lines(spark, folder)))


def conformed_measurements(spark: Spark, folder: str) -> DataFrame:
    """Measurements of the four apps with one spelling per value, each measurement once."""
    return conformed.conformed_measurements(tables.lines(spark, folder))


def blocked_websites_by_country(spark: Spark, folder: str) -> DataFrame:
    """Per country and website that looked blocked at least once: measurements, blocked ones, rate and blocking methods."""
    return websites.blocked_websites_by_country(tables.lines(spark, folder))


def blocked_endpoints_by_country(spark: Spark, folder: str) -> DataFrame:
    """Per country and whatsapp server address that failed at least once: attempts, failures, the rate elsewhere and the commonest failure."""
    return endpoints.blocked_endpoints_by_country(tables.lines(spark, folder))


def raw_quality_report(spark: Spark, folder: str) -> DataFrame:
    """Per archive day and test directory (all five): lines, empty lines, lines that are not a JSON object or array of objects, objects without an exact valid time, and objects dated before their archive day."""
    return rawquality.raw_quality_report(tables.lines(spark, folder))


def quarantine_bad_lines(spark: Spark, folder: str) -> DataFrame:
    """(path, line_no, reason) of each app line that cannot give a trustworthy measurement: empty, invalid_json, not_object, bad_time or no_test_name, the first that applies."""
    return rawquality.quarantine_bad_lines(tables.lines(spark, folder))


def duplicate_lines_report(spark: Spark, folder: str) -> DataFrame:
    """Non-empty raw line texts that occur more than once: their SHA-256, number of copies and number of objects holding them."""
    return rawquality.duplicate_lines_report(tables.lines(spark, folder))


def late_rows_report(spark: Spark, folder: str) -> DataFrame:
    """Rows per (test directory, archive day minus measurement day), for dated rows whose lag is not 0."""
    return rawquality.late_rows_report(tables.lines(spark, folder))


def schema_drift_report(spark: Spark, folder: str) -> DataFrame:
    """Top-level keys per test directory, how many object lines carry each, and whether the fixed schema reads it."""
    return rawquality.schema_drift_report(tables.lines(spark, folder))


def invalid_country_codes(spark: Spark, folder: str) -> DataFrame:
    """Country values of normalized records that are NULL, not two upper-case ASCII letters, or 'ZZ', with row counts."""
    return rawquality.invalid_country_codes(normalize_archive(spark, folder))


def conflicting_verdicts(spark: Spark, folder: str) -> DataFrame:
    """Per app: rows whose status contradicts the failure or flags, and statuses or flags with unexpected spellings."""
    return rawquality.conflicting_verdicts(normalize_archive(spark, folder))


# Catalogue ---------------------------------------------------------------------


def archive_volume_by_day(spark: Spark, folder: str) -> DataFrame:
    """Objects, empty objects and bytes in the listing per archive day and test directory (``.jsonl.gz`` objects only)."""
    return catalog.archive_volume_by_day(tables.listing(spark, folder))


def unloaded_files(spark: Spark, folder: str) -> DataFrame:
    """Listed app objects that no load has taken yet (absent from the file log)."""
    return catalog.unloaded_files(tables.listing(spark, folder), tables.loaded(spark, folder))


def orphan_lake_files(spark: Spark, folder: str) -> DataFrame:
    """Lake source objects no longer in the listing, with their lake row counts."""
    return catalog.orphan_lake_files(tables.lake(spark, folder), tables.listing(spark, folder))


def file_load_audit(spark: Spark, folder: str) -> DataFrame:
    """Per raw app object: records it normalizes to, rows the lake holds for it, and 'not_loaded', 'match' or 'differs'."""
    return catalog.file_load_audit(tables.lines(spark, folder), tables.lake(spark, folder))


def object_drift_report(spark: Spark, folder: str) -> DataFrame:
    """Per object both loaded and still in the archive: stale lake rows."""
    return catalog.object_drift_report(tables.lines(spark, folder), tables.lake(spark, folder))


def listing_gaps(spark: Spark, folder: str) -> DataFrame:
    """Objects with lines but no listing entry ('unlisted') and listed objects without lines ('no_content')."""
    return catalog.listing_gaps(tables.lines(spark, folder), tables.listing(spark, folder))


# Lake analytics ------------------------------------------------------------------


def classify_failures(spark: Spark, folder: str) -> DataFrame:
    """Every lake row with the censorship indicator its failure text suggests."""
    return failures.classify_failures(tables.lake(spark, folder))


def failure_breakdown(spark: Spark, folder: str) -> DataFrame:
    """Count and share of each indicator among failed rows per country and app."""
    return failures.failure_breakdown(tables.lake(spark, folder), ["country", "application"])


def failure_breakdown_yearly(spark: Spark, folder: str) -> DataFrame:
    """Count and share of each indicator among dated failed rows per year and app."""
    return failures.failure_breakdown_yearly(tables.lake(spark, folder))


def failure_mix_shift(spark: Spark, folder: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Share of each indicator per app before and after ``cutoff``, and the change."""
    return failures.failure_mix_shift(tables.lake(spark, folder), cutoff)


def blocking_summary_country_app(spark: Spark, folder: str) -> DataFrame:
    """Share of measurements that look blocked or accessible per country and app."""
    return summary.blocking_summary(tables.lake(spark, folder), ["country", "application"])


def blocking_summary_by_network(spark: Spark, folder: str) -> DataFrame:
    """Verdict counts and rates per country, network (number and operator name) and app."""
    return summary.blocking_summary(
        tables.lake(spark, folder),
        ["country", "autonomous_system_number", "telecommunication_company", "application"],
    )


def blocking_summary_by_resolver(spark: Spark, folder: str) -> DataFrame:
    """Verdict counts and rates per DNS resolver network and app."""
    return summary.blocking_summary(tables.lake(spark, folder), ["resolver_network", "application"])


def blocking_summary_by_platform(spark: Spark, folder: str) -> DataFrame:
    """Verdict counts and rates per probe platform and app."""
    return summary.blocking_summary(tables.lake(spark, folder), ["platform", "application"])


def blocking_cube(spark: Spark, folder: str) -> DataFrame:
    """Verdict counts and rates for every combination of year, country, app, network and platform."""
    return summary.blocking_cube(tables.lake(spark, folder))


def blocking_summary_by_app(spark: Spark, folder: str) -> DataFrame:
    """Worldwide verdict counts and rates per app."""
    return summary.blocking_summary(tables.lake(spark, folder), ["application"])


def accessibility_trend_daily(spark: Spark, folder: str) -> DataFrame:
    """Verdict counts and rates per day and app over dated rows."""
    return summary.accessibility_trend(tables.lake(spark, folder), "day")


def accessibility_trend_monthly(spark: Spark, folder: str) -> DataFrame:
    """Verdict counts and rates per month (first day) and app over dated rows."""
    return summary.accessibility_trend(tables.lake(spark, folder), "month")


def accessibility_trend_yearly(spark: Spark, folder: str) -> DataFrame:
    """Verdict counts and rates per year (January 1) and app over dated rows."""
    return summary.accessibility_trend(tables.lake(spark, folder), "year")


def accessibility_shift(spark: Spark, folder: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Per app: accessibility before and after ``cutoff`` and the change, to see which apps lost reachability."""
    return summary.accessibility_shift(tables.lake(spark, folder), cutoff)


def blocking_heatmap_country_app(spark: Spark, folder: str) -> DataFrame:
    """Country x app matrix of blocking rates, for the global heatmap."""
    return summary.blocking_heatmap_by_app(tables.lake(spark, folder))


def blocking_heatmap_country_year(spark: Spark, folder: str) -> DataFrame:
    """Country x year (2019-2025) matrix of blocking rates, all apps pooled."""
    return summary.blocking_heatmap_by_year(tables.lake(spark, folder))


def blocking_method_trend(spark: Spark, folder: str) -> DataFrame:
    """DNS and TCP flag counts and blocking rates per year and app."""
    return methods.blocking_method_trend(tables.lake(spark, folder), "year")


def blocking_method_peak(spark: Spark, folder: str) -> DataFrame:
    """Per app and method: the year with most blocked rows (earliest on ties), and how many years were active."""
    return methods.blocking_method_peak(blocking_method_trend(spark, folder))


def dns_vs_tcp_by_country(spark: Spark, folder: str) -> DataFrame:
    """DNS and TCP flag counts and blocking rates per country and app over the whole period."""
    return methods.method_rates(tables.lake(spark, folder), ["country", "application"]).select(
        "country", "application", "method", "n_tested", "n_blocked", "rate"
    )


def search_measurements(
    spark: Spark,
    folder: str,
    country: str = "IR",
    application: str = "signal",
    date_from: str = "2022-01-01",
    date_to: str = "2025-12-31",
    limit: int = 100,
) -> DataFrame:
    """The newest ``limit`` rows of one country and app within a date range."""
    return search.search_measurements(
        tables.lake(spark, folder), date_from, date_to, limit, country=country, application=application
    )


def rolling_blocking_rate_7d(spark: Spark, folder: str) -> DataFrame:
    """Seven-calendar-day blocking rate per country, app and measured day."""
    return timeline.rolling_blocking_rate(tables.lake(spark, folder), 7)


def accessibility_drop_alerts(spark: Spark, folder: str) -> DataFrame:
    """Days whose accessibility falls 0.3 or more below the previous 28 days' rate (with enough verdicts on both)."""
    return timeline.accessibility_drop_alerts(tables.lake(spark, folder))


def accessibility_drop_causes(spark: Spark, folder: str) -> DataFrame:
    """Each alerted drop in accessibility split by network, resolver and platform."""
    return causes.accessibility_drop_causes(tables.lake(spark, folder))


def accessibility_shift_explained(spark: Spark, folder: str, cutoff: str = "2024-01-01") -> DataFrame:
    """How much of each app's change in accessibility each country's rate and share of measurements explain."""
    return causes.accessibility_shift_explained(tables.lake(spark, folder), cutoff)


def first_blocking_onset(spark: Spark, folder: str) -> DataFrame:
    """First day per country and app with at least 10 verdicts and a blocking rate of at least 0.5."""
    return timeline.first_blocking_onset(tables.lake(spark, folder))


def blocking_episodes(spark: Spark, folder: str) -> DataFrame:
    """Runs of consecutive days on which an app looked mostly blocked in a country."""
    return timeline.blocking_episodes(tables.lake(spark, folder))


def coverage_gaps(spark: Spark, folder: str) -> DataFrame:
    """Runs of unmeasured days between a country and app's first and last measured day."""
    return timeline.coverage_gaps(tables.lake(spark, folder))


def blocking_changepoints(spark: Spark, folder: str) -> DataFrame:
    """Days where a country's blocking rate for an app moves to a new level."""
    return timeline.blocking_changepoints(tables.lake(spark, folder))


def current_status_by_country_app(spark: Spark, folder: str) -> DataFrame:
    """Per country and app: the latest measured day and the blocking rate on it
    and over the 7 and 30 calendar days ending on it."""
    return timeline.current_status(tables.lake(spark, folder))


def network_blocking_reach(spark: Spark, folder: str) -> DataFrame:
    """Per year, country and app: measured networks, those that mostly block, and their share, to tell nationwide blocking from that of single operators."""
    return coverage.network_blocking_reach(tables.lake(spark, folder))


def top_blocking_networks(spark: Spark, folder: str) -> DataFrame:
    """The ten networks per country with the highest blocking rate (at least 30 verdicts), all apps pooled."""
    return coverage.top_blocking_networks(tables.lake(spark, folder))


def measurement_volume_daily(spark: Spark, folder: str) -> DataFrame:
    """Rows, reporting countries and reporting networks per day and app."""
    return coverage.measurement_volume_daily(tables.lake(spark, folder))


def network_coverage_monthly(spark: Spark, folder: str) -> DataFrame:
    """Distinct networks and operators reporting per month and country."""
    return coverage.network_coverage_monthly(tables.lake(spark, folder))


def platform_mix_by_country(spark: Spark, folder: str) -> DataFrame:
    """Share of rows from each probe platform per country."""
    return coverage.platform_mix_by_country(tables.lake(spark, folder))


def network_name_variants(spark: Spark, folder: str) -> DataFrame:
    """Autonomous systems reported under two or more operator names, with the names."""
    return coverage.network_name_variants(tables.lake(spark, folder))


def lake_partition_inventory(spark: Spark, folder: str) -> DataFrame:
    """Rows and distinct source objects per lake partition, to plan compaction and spot skew."""
    return coverage.lake_partition_inventory(tables.lake(spark, folder))


def country_blocking_clusters(spark: Spark, folder: str) -> DataFrame:
    """Countries clustered by their per-app, per-year blocking profile."""
    return clusters.country_blocking_clusters(tables.lake(spark, folder))


def stratified_sample_measurements(spark: Spark, folder: str, fraction: str = "0.01", seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly ceil(fraction x n) rows from each (country, app) stratum."""
    return sketches.stratified_sample(tables.lake(spark, folder), fraction=fraction, seed=seed)


def approx_distinct_networks(spark: Spark, folder: str) -> DataFrame:
    """Row count and HyperLogLog estimate of distinct networks per country and app."""
    return sketches.approx_distinct_networks(tables.lake(spark, folder))


def approx_top_failures(spark: Spark, folder: str) -> DataFrame:
    """Up to ten most frequent failure texts per app with their counts."""
    return sketches.approx_top_failures(tables.lake(spark, folder))


# Search index ----------------------------------------------------------------------


def export_search_documents(spark: Spark, folder: str) -> DataFrame:
    """One search document per lake row, routed to its year's index, with a stable distinct id."""
    return index.export_documents(tables.lake(spark, folder))


def index_stats(spark: Spark, folder: str) -> DataFrame:
    """Documents and JSON bytes per search index."""
    return index.index_stats(tables.index_docs(spark, folder))


def lake_index_reconcile(spark: Spark, folder: str) -> DataFrame:
    """Per index: documents the lake implies, documents held, and how many are missing or extra."""
    return index.lake_index_reconcile(tables.lake(spark, folder), tables.index_docs(spark, folder))


def index_duplicate_docs(spark: Spark, folder: str) -> DataFrame:
    """Per index: groups of identical documents appended without an id, and their surplus copies."""
    return index.index_duplicate_docs(tables.index_docs(spark, folder))


def misrouted_index_docs(spark: Spark, folder: str) -> DataFrame:
    """Documents held in an index other than the one of their own date's year."""
    return index.misrouted_index_docs(tables.index_docs(spark, folder))
