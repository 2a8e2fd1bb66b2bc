"""Plan shape: every query stays on built-in expressions, and none pairs rows unboundedly."""

import pytest

from boardwalk import queries as Q

# Queries that only read: their plans can be inspected without running a job.
READ_ONLY = [
    "scan_board_payloads", "payload_fetch_health", "filter_titles", "filter_employment_exact",
    "filter_employment_commitment", "filter_employment_title", "classify_location", "filter_location_ashby",
    "filter_location_greenhouse", "filter_location_lever", "filter_location_workable", "filter_location_rippling",
    "filter_postings", "us_engineering_postings_per_company", "select_companies", "select_unscored",
    "normalize_ashby", "normalize_greenhouse", "normalize_lever", "normalize_workable", "normalize_rippling",
    "attach_page_text", "validate_postings", "normalize_postings", "to_job_rows", "stamp_search_criteria",
    "get_or_create_companies", "touch_companies", "insert_new_jobs", "attach_descriptions", "clean_html",
    "split_sentences", "tokenize", "yake_term_scores", "yake_candidates", "yake_top_keywords", "extract_keywords",
    "keyword_score", "resume_match", "resume_top_matches", "scan_search_results", "extract_company_slug",
    "search_budget", "discovery_counts", "discovery_report", "discovery_digest", "board_requests",
    "company_jobs", "application_jobs", "lookup_by_ids", "lookup_by_filter", "constraint_violations",
    "unresolved_locations", "company_posting_stats", "scoring_backlog", "posting_sightings",
    "approx_distinct_postings", "approx_description_length_quantiles", "application_status_counts",
    "stale_job_titles", "run_counts", "apply_scores",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, data_dir, name):
    df = getattr(Q, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
