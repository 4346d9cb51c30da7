"""Data quality checks for files, fields, references, schema drift, timeliness and outliers."""

from milewright.plans.quality.drift import (
    extras_key_profile,
    json_schema_drift,
    landed_value_drift,
)
from milewright.plans.quality.fields import (
    extraction_rule_audit,
    field_completeness,
    parse_review_sample,
    unknown_log_labels,
)
from milewright.plans.quality.files import (
    duplicate_files,
    file_ingest_manifest,
    quarantine_bad_records,
    unreadable_json_files,
)
from milewright.plans.quality.outliers import points_outliers
from milewright.plans.quality.references import (
    conflicting_references,
    correction_change_log,
    cross_feed_reconciliation,
)
from milewright.plans.quality.repairs import (
    misread_text_values,
    repair_quarantined_rows,
)
from milewright.plans.quality.timeliness import (
    load_lag_profile,
    sender_volume_anomalies,
)

__all__ = [
    "conflicting_references",
    "correction_change_log",
    "cross_feed_reconciliation",
    "duplicate_files",
    "extraction_rule_audit",
    "extras_key_profile",
    "field_completeness",
    "file_ingest_manifest",
    "json_schema_drift",
    "landed_value_drift",
    "load_lag_profile",
    "misread_text_values",
    "parse_review_sample",
    "points_outliers",
    "quarantine_bad_records",
    "repair_quarantined_rows",
    "sender_volume_anomalies",
    "unknown_log_labels",
    "unreadable_json_files",
]
