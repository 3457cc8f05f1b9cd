"""Registry of the batch jobs by name: name -> function(spark, root) -> DataFrame."""

from __future__ import annotations

from batchgate.plans import completion, published, quality, reports, service

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (completion, ["completion_reports", "load_feed_records", "decode_results", "decode_status",
                      "validate_records", "latest_status", "result_counts", "latest_result_per_source",
                      "batch_accumulator", "accumulator_changelog", "join_snapshot", "join_changelog",
                      "complete_now", "batch_progress", "lenient_completion_reports", "lot_state_export"]),
        (reports, ["latest_reports", "report_audit", "report_revisions", "reported_then_diverged",
                   "stuck_batches", "pending_batch_aging", "expected_zero_lots", "reused_batch_ids",
                   "completion_latency", "completion_latency_quantiles", "completion_rate_daily",
                   "check_turnaround", "unreported_lots", "retry_effect_on_reports"]),
        (service, ["legacy_cache_reports", "service_missed_reports"]),
        (published, ["publish_reports", "replay_reports", "published_latest_reports", "published_report_audit",
                     "reconcile_reports", "merged_latest_reports", "report_delivery_gaps"]),
        (quality, ["quarantine_summary", "sink_copies", "producer_retries", "late_messages",
                   "feed_throughput_hourly", "unknown_source_records", "feed_source_mismatch",
                   "near_duplicate_keys", "latest_result_tally", "daily_lots_approx", "status_count_changes",
                   "blocking_status_records", "check_result_flips"]),
    ]
    for name in names
}
