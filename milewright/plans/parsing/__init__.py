"""Parse raw logs, JSON files and messages into canonical rows."""

from milewright.plans.parsing.feeds import unified_backfill, union_uneven_feeds
from milewright.plans.parsing.json_documents import (
    flatten_nested_records,
    read_json_documents,
    salvage_json_files,
)
from milewright.plans.parsing.messages import (
    conform_flat_messages,
    json_path_lookup,
    normalize_json_messages,
)
from milewright.plans.parsing.text_logs import (
    extract_attributes,
    extract_date_and_points,
    extract_string_fields,
    log_records_array,
    parse_text_records,
    record_as_json,
    recover_merged_records,
    reparse_with_extra_rules,
    split_log_records,
)

__all__ = [
    "conform_flat_messages",
    "extract_attributes",
    "extract_date_and_points",
    "extract_string_fields",
    "flatten_nested_records",
    "json_path_lookup",
    "log_records_array",
    "normalize_json_messages",
    "parse_text_records",
    "read_json_documents",
    "record_as_json",
    "recover_merged_records",
    "reparse_with_extra_rules",
    "salvage_json_files",
    "split_log_records",
    "unified_backfill",
    "union_uneven_feeds",
]
