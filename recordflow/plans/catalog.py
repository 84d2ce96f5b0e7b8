"""All named jobs, and the DuckDB SQL that states the result of many of them."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from recordflow.plans import api, layers, load, people, release, staging, stream, topic, warehouse

_SQL_DIR = Path(__file__).resolve().parent / "sql"

_NAMES = {
    api: ["fetch_profile_bodies", "unwrap_envelopes", "complete_records", "flatten_profiles",
          "publish_profiles", "api_daily_quality", "poll_run_stats", "poll_api_runs",
          "landing_tolerant_insert", "ingest_outcome_counts", "ingest_profiles",
          "publication_delay"],
    topic: ["parse_messages", "message_rejects", "parse_profile_timestamps", "coerce_landing_types",
            "null_rates_per_field", "latest_profile_per_key", "busiest_profiles",
            "duplicate_delivery_report", "late_message_report", "batch_preview",
            "first_wins_unique_keys", "first_wins_unique_keys_ci", "assign_surrogate_ids",
            "linked_profile_groups", "profile_change_history", "approx_distinct_emails_daily",
            "approx_top_domains", "approx_value_size_quantiles", "profile_freshness"],
    stream: ["read_topic_earliest", "archive_messages", "stream_restart_recovery", "stream_profiles",
             "stream_outcome_counts", "upsert_keyed_users", "current_profile_stream", "ingest_rate_windows",
             "keyed_store_compaction", "stream_rejects_daily", "external_store_delivery"],
    staging: ["scan_staging_parallel", "split_identity_columns", "split_attribute_columns",
              "keyed_text_timestamps", "column_rule_violations", "email_case_conflicts",
              "keyed_key_variants", "profiles_per_country", "email_domain_counts", "invalid_email_report",
              "reconcile_staging_identity", "insert_absent_any_key", "insert_absent_details",
              "orphan_details", "primary_key_violations"],
    load: ["split_load", "load_counts", "atomic_split_commit"],
    layers: ["bronze_snapshot", "bronze_details_snapshot", "silver_profiles", "gold_profile_summary",
             "approx_age_quantiles", "serving_profiles", "speed_batch_differences"],
    warehouse: ["api_to_warehouse"],
    people: ["person_data_inventory"],
    release: ["warehouse_star_schema", "deidentified_profiles"],
}

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name) for module, names in _NAMES.items() for name in names
}


def reference_sql(name: str) -> str | None:
    """DuckDB SQL over the input tables (as views of their names) for job ``name``, if any."""
    path = _SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
