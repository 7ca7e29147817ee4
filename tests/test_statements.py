"""Every job that can be expressed in SQL returns the same result as its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_matches_sql
from trovemart.plans import (
    documents,
    documents_sql,
    geography,
    geography_sql,
    graph,
    graph_sql,
    increments,
    increments_sql,
    published,
    published_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)

STATEMENTS = {
    warehouse.warehouse_build: warehouse_sql.WAREHOUSE_ROW_COUNTS,
    warehouse.warehouse_refresh: warehouse_sql.REFRESHED_VERSIONS,
    warehouse.date_dim_load: warehouse_sql.DATE_DIM,
    warehouse.type_dim_load: warehouse_sql.TREASURES_PER_TYPE,
    warehouse.treasure_dim_load: warehouse_sql.TREASURE_DIM,
    warehouse.top_city_rain_requests: warehouse_sql.TOP_CITY_REQUESTS,
    warehouse.weather_history_load: warehouse_sql.WEATHER_HISTORY,
    warehouse.weather_backfill_requests: warehouse_sql.BACKFILL_REQUESTS,
    warehouse.weather_backfill_load: warehouse_sql.BACKFILLED_WEATHER,
    warehouse.user_dim_load: warehouse_sql.USER_VERSIONS,
    warehouse.user_dim_named_users: warehouse_sql.NAMED_USER_VERSIONS,
    warehouse.user_dim_reload: warehouse_sql.REPLAYED_USER_VERSIONS,
    warehouse.user_dim_named_rerun: warehouse_sql.REPLAYED_NAMED_VERSIONS,
    warehouse.user_dim_audit: warehouse_sql.VERSION_AUDIT,
    warehouse.user_dim_merge: warehouse_sql.MERGED_USER_VERSIONS,
    warehouse.user_dim_overwrite_address: warehouse_sql.OVERWRITTEN_USER_VERSIONS,
    warehouse.user_dim_full_history: warehouse_sql.USER_HISTORY,
    warehouse.user_table_apply_moves: warehouse_sql.USERS_AFTER_MOVES,
    warehouse.user_table_move_named: warehouse_sql.USERS_AFTER_NAMED_MOVE,
    warehouse.running_find_count: warehouse_sql.RUNNING_FIND_COUNT,
    warehouse.found_fact_load: warehouse_sql.FOUND_FACTS,
    warehouse.found_fact_rejects: warehouse_sql.REJECTED_FINDS,
    warehouse.found_fact_increment: warehouse_sql.FACT_CHANGES,
    warehouse.found_fact_all_finds: warehouse_sql.ALL_FINDS_FACTS,
    warehouse.source_constraint_report: warehouse_sql.SOURCE_VIOLATIONS,
    warehouse.double_logged_visits: warehouse_sql.DUPLICATE_LOGS,
    published.warehouse_sql_questions: published_sql.ALL_ANSWERS,
    published.finds_by_home: published_sql.FINDS_BY_HOME,
    published.finds_by_home_refresh: published_sql.FINDS_BY_HOME,
    published.find_rate_by_experience: published_sql.FIND_RATE_BY_EXPERIENCE,
    increments.log_archive_load: increments_sql.ARCHIVED_DAYS,
    increments.archived_fact_increment: warehouse_sql.FACT_CHANGES,
    increments.double_log_withdrawal: increments_sql.FACT_CHANGES_AFTER_DEDUP,
    increments.weather_history_increment: increments_sql.REQUESTED_SPANS,
    increments.question_answers_refresh: increments_sql.ANSWERS_PER_LOAD,
    reports.finds_by_weekday: reports_sql.FINDS_BY_WEEKDAY,
    reports.finds_by_week: reports_sql.FINDS_BY_WEEK,
    reports.finds_by_month: reports_sql.FINDS_BY_MONTH,
    reports.finds_by_season: reports_sql.FINDS_BY_SEASON,
    reports.finds_by_weather: reports_sql.FINDS_BY_WEATHER,
    reports.search_time_by_experience: reports_sql.SEARCH_TIME_BY_EXPERIENCE,
    reports.search_time_by_weather: reports_sql.SEARCH_TIME_BY_WEATHER,
    reports.search_time_by_description: reports_sql.SEARCH_TIME_BY_DESCRIPTION,
    reports.stages_by_experience: reports_sql.STAGES_BY_EXPERIENCE,
    reports.stages_by_difficulty: reports_sql.STAGES_BY_DIFFICULTY,
    reports.rain_share_by_terrain: reports_sql.RAIN_SHARE_BY_TERRAIN,
    reports.difficulty_by_weekday: reports_sql.DIFFICULTY_BY_WEEKDAY,
    reports.difficulty_by_container: reports_sql.DIFFICULTY_BY_CONTAINER,
    reports.finds_calendar_rollup: reports_sql.CALENDAR_ROLLUP,
    reports.question_margins: reports_sql.MEANS_WITH_MARGINS,
    reports.find_rate_home_vs_away: reports_sql.HOME_AND_AWAY_RATES,
    reports.travel_distance_by_experience: reports_sql.TRAVEL_DISTANCES,
    reports.country_leaderboard: reports_sql.COUNTRY_LEADERBOARD,
    reports.hunter_cohort_retention: reports_sql.COHORT_RETENTION,
    reports.level_population_by_month: reports_sql.LEVEL_POPULATION,
    reports.dedicator_summary: reports_sql.OWNER_SUMMARY,
    reports.possibly_missing_treasures: reports_sql.POSSIBLY_MISSING_TREASURES,
    reports.find_rate_by_rainfall: reports_sql.FIND_RATE_BY_RAINFALL,
    reports.finds_per_rain_hour: reports_sql.FINDS_PER_RAIN_HOUR,
    reports.city_daily_rain: reports_sql.CITY_DAILY_RAIN,
    reports.approx_busiest_cities: reports_sql.HEAVY_CITIES,
    graph.graph_load: graph_sql.GRAPH_ELEMENTS,
    graph.graph_merge: graph_sql.MERGED_GRAPH_ELEMENTS,
    graph.graph_source_reconcile: graph_sql.LINE_STATUS_COUNTS,
    graph.graph_csv_export: graph_sql.EXPORT_MANIFEST,
    graph.linked_city: graph_sql.LINKED_CITY,
    graph.linked_city_for_all: graph_sql.BEST_LINK_OF_EVERY_CITY,
    graph.fellow_hunters: graph_sql.FELLOW_HUNTERS,
    graph.fellow_hunter_pairs: graph_sql.HUNTER_PAIRS,
    graph.approx_similar_hunters: graph_sql.SIMILAR_HUNTERS,
    graph.treasure_suggestions: graph_sql.TREASURE_SUGGESTIONS,
    graph.graph_components: graph_sql.HUNTER_COMPONENTS,
    documents.stage_documents_import: documents_sql.STAGE_DOCUMENTS,
    documents.stage_documents_lookup: documents_sql.DOCUMENTS_OF_CITY,
    documents.stage_documents_in_box: documents_sql.DOCUMENTS_IN_BOX,
    documents.stage_documents_near: documents_sql.DOCUMENTS_NEARBY,
    documents.stage_documents_of_top_treasures: documents_sql.DOCUMENTS_OF_TOP_TREASURES,
    documents.stage_documents_reconcile: documents_sql.CONFLICTING_DOCUMENTS,
    documents.stage_nearest_city: documents_sql.NEAREST_CITIES,
    documents.stage_hotspots: documents_sql.HOTSPOTS,
    documents.treasure_documents_export: documents_sql.TREASURE_DOCUMENT_SUMMARIES,
    geography.duplicate_city_groups: geography_sql.DUPLICATE_CITY_GROUPS,
    streams.stream_log_ingest: streams_sql.INGEST_SUMMARY,
    streams.stream_daily_city_finds: streams_sql.DAILY_CITY_FINDS,
    streams.stream_hunter_levels: streams_sql.HUNTER_LEVELS,
    streams.stream_found_facts: warehouse_sql.FOUND_FACTS,
    streams.stream_hunting_trips: streams_sql.HUNTING_TRIPS,
    streams.stream_log_rain_match: streams_sql.RAIN_MATCHES,
    streams.stream_address_history: streams_sql.ADDRESS_HISTORY,
    streams.stream_graph_upsert: streams_sql.CITY_REACH,
}
# The values of these generated keys are arbitrary. Other tests check that they are unique and contiguous.
GENERATED_KEYS = ("user_key", "fact_key", "doc_id")

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Each scenario maps to the name of its source data fixture and its Spark session config.
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "empty": ("empty_dir", {}),
    "awkward": (
        "awkward_dir",
        {**NO_BROADCASTS, "spark.sql.session.timeZone": "America/New_York"},
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run all selected comparisons concurrently, since one small job leaves most cores idle."""

    def compare(job, source_dir, spark_conf):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        assert_matches_sql(
            job(session, source_dir).drop(*GENERATED_KEYS), source_dir, STATEMENTS[job]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in selected_cases:
        fixture_name, spark_conf = SCENARIOS[case["situation"]]
        source_dir = request.getfixturevalue(fixture_name)
        futures[case["job"], case["situation"]] = pool.submit(
            compare, case["job"], source_dir, spark_conf
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("situation", SCENARIOS)
@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, situation):
    comparisons[job, situation].result()
