"""Each job against its reference SQL (DuckDB) over the small stored tables
and the copy with odd rows (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest

from comparisons import assert_same_rows, data_root
from stagecraft.jobs import access, catalog, runs, staged_values

PAIRS = [
    (staged_values.cast_boolean, staged_values.CAST_BOOLEAN_SQL),
    (staged_values.cast_numeric, staged_values.CAST_NUMERIC_SQL),
    (staged_values.cast_text, staged_values.CAST_TEXT_SQL),
    (staged_values.cast_date, staged_values.CAST_DATE_SQL),
    (staged_values.cast_bad_value_report, staged_values.CAST_BAD_VALUE_REPORT_SQL),
    (staged_values.points_from_xy, staged_values.POINTS_FROM_XY_SQL),
    (staged_values.coordinate_quality_gate, staged_values.COORDINATE_QUALITY_GATE_SQL),
    (staged_values.parse_extent_box, staged_values.PARSE_EXTENT_BOX_SQL),
    (staged_values.filter_exactly, staged_values.FILTER_EXACTLY_SQL),
    (staged_values.filter_contains, staged_values.FILTER_CONTAINS_SQL),
    (staged_values.filter_starts_with, staged_values.FILTER_STARTS_WITH_SQL),
    (staged_values.rename_columns, staged_values.RENAME_COLUMNS_SQL),
    (staged_values.read_staging_page, staged_values.READ_STAGING_PAGE_SQL),
    (staged_values.preview_raw, staged_values.PREVIEW_RAW_SQL),
    (catalog.normalize_titles, catalog.NORMALIZE_TITLES_SQL),
    (catalog.dataset_title_fallback, catalog.DATASET_TITLE_FALLBACK_SQL),
    (catalog.strip_file_extension, catalog.STRIP_FILE_EXTENSION_SQL),
    (catalog.file_type_from_extension, catalog.FILE_TYPE_FROM_EXTENSION_SQL),
    (catalog.split_workspace_layer, catalog.SPLIT_WORKSPACE_LAYER_SQL),
    (catalog.parse_db_source_uri, catalog.PARSE_DB_SOURCE_URI_SQL),
    (catalog.oapif_root_url, catalog.OAPIF_ROOT_URL_SQL),
    (catalog.recurrence_cron_map, catalog.RECURRENCE_CRON_MAP_SQL),
    (catalog.scheduled_datasets, catalog.SCHEDULED_DATASETS_SQL),
    (catalog.validate_identifiers, catalog.VALIDATE_IDENTIFIERS_SQL),
    (catalog.last_dataset_of_org, catalog.LAST_DATASET_OF_ORG_SQL),
    (catalog.staging_source_route, catalog.STAGING_SOURCE_ROUTE_SQL),
]
PAIRS += [
    (access.effective_access, access.EFFECTIVE_ACCESS_SQL),
    (access.visible_datasets, access.VISIBLE_DATASETS_SQL),
    (access.access_audit, access.ACCESS_AUDIT_SQL),
    (access.title_search, access.TITLE_SEARCH_SQL),
    (access.existing_datasets_filter, access.EXISTING_DATASETS_FILTER_SQL),
    (access.catalog_page, access.CATALOG_PAGE_SQL),
    (access.has_rules_flag, access.HAS_RULES_FLAG_SQL),
    (access.owner_display_names, access.OWNER_DISPLAY_NAMES_SQL),
    (access.catalog_listing_for_user, access.CATALOG_LISTING_FOR_USER_SQL),
    (access.user_group_ids, access.USER_GROUP_IDS_SQL),
    (access.group_relabel, access.GROUP_RELABEL_SQL),
    (access.metadata_privileges, access.METADATA_PRIVILEGES_SQL),
    (access.normalize_role_names, access.NORMALIZE_ROLE_NAMES_SQL),
    (access.delete_access_rules, access.DELETE_ACCESS_RULES_SQL),
    (access.publish_unpublish, access.PUBLISH_UNPUBLISH_SQL),
    (access.default_metadata_group, access.DEFAULT_METADATA_GROUP_SQL),
]
PAIRS += [
    (runs.parse_run_ids, runs.PARSE_RUN_IDS_SQL),
    (runs.run_event_feed, runs.RUN_EVENT_FEED_SQL),
    (runs.unify_run_states, runs.UNIFY_RUN_STATES_SQL),
    (runs.open_runs, runs.OPEN_RUNS_SQL),
    (runs.retention_runs, runs.RETENTION_RUNS_SQL),
    (runs.dataset_runs, runs.DATASET_RUNS_SQL),
    (runs.stringify_temporals, runs.STRINGIFY_TEMPORALS_SQL),
    (runs.fill_null_defaults, runs.FILL_NULL_DEFAULTS_SQL),
    (runs.retrieval_time, runs.RETRIEVAL_TIME_SQL),
    (runs.failed_run_log_digest, runs.FAILED_RUN_LOG_DIGEST_SQL),
    (runs.dataset_health_report, runs.DATASET_HEALTH_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, base), base, sql)
