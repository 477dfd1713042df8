"""Every query with an expected-result SQL statement returns the same bag of rows as DuckDB on sf0.01."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_bag, rows_of, sql_rows
from venuemart.queries import business as b
from venuemart.queries import insights as i
from venuemart.queries import jobs as j
from venuemart.queries import reports as r
from venuemart.queries import star as s
from venuemart.queries import streams as st
from venuemart.queries import users as u

CASES = {
    "filter_restaurants": (b.filter_restaurants, b.FILTER_RESTAURANTS_SQL),
    "attribute_flags": (b.attribute_flags, b.ATTRIBUTE_FLAGS_SQL),
    "attribute_flags_by_value": (b.attribute_flags_by_value, b.ATTRIBUTE_FLAGS_BY_VALUE_SQL),
    "ambience_flags": (b.ambience_flags, b.AMBIENCE_FLAGS_SQL),
    "ambience_flags_none_as_null": (b.ambience_flags_none_as_null, b.AMBIENCE_FLAGS_NONE_AS_NULL_SQL),
    "final_restaurants": (b.final_restaurants, b.FINAL_RESTAURANTS_SQL),
    "derive_columns": (b.derive_columns, b.DERIVE_COLUMNS_SQL),
    "drop_columns": (b.drop_columns, b.DROP_COLUMNS_SQL),
    "rename_columns": (b.rename_columns, b.RENAME_COLUMNS_SQL),
    "nested_field": (b.nested_field, b.NESTED_FIELD_SQL),
    "filter_contains": (b.filter_contains, b.FILTER_CONTAINS_SQL),
    "fill_null_flags": (b.fill_null_flags, b.FILL_NULL_FLAGS_SQL),
    "str_lower": (b.str_lower, b.STR_LOWER_SQL),
    "str_regexp_replace": (b.str_regexp_replace, b.STR_REGEXP_REPLACE_SQL),
    "json_to_struct": (b.json_to_struct, b.JSON_TO_STRUCT_SQL),
    "map_lookup": (b.map_lookup, b.MAP_LOOKUP_SQL),
    "case_when": (b.case_when, b.CASE_WHEN_SQL),
    "token_to_bool": (b.token_to_bool_query, b.TOKEN_TO_BOOL_SQL),
    "join_inner": (s.join_inner, s.JOIN_INNER_SQL),
    "join_left": (s.join_left, s.JOIN_LEFT_SQL),
    "checkin_counts": (s.checkin_counts, s.CHECKIN_COUNTS_SQL),
    "tip_counts": (s.tip_counts, s.TIP_COUNTS_SQL),
    "update_by_key": (s.update_by_key, s.UPDATE_BY_KEY_SQL),
    "count_non_null": (s.count_non_null, s.COUNT_NON_NULL_SQL),
    "count_rows": (s.count_rows, s.COUNT_ROWS_SQL),
    "explode_list_regex": (s.explode_list_regex, s.EXPLODE_LIST_REGEX_SQL),
    "null_default": (s.null_default, s.NULL_DEFAULT_SQL),
    "str_substring": (s.str_substring, s.STR_SUBSTRING_SQL),
    "str_length": (s.str_length, s.STR_LENGTH_SQL),
    "filter_id_length": (s.filter_id_length, s.FILTER_ID_LENGTH_SQL),
    "drop_null_rows": (s.drop_null_rows, s.DROP_NULL_ROWS_SQL),
    "project_columns": (u.project_columns, u.PROJECT_COLUMNS_SQL),
    "filter_sentinel": (u.filter_sentinel, u.FILTER_SENTINEL_SQL),
    "explode_list": (u.explode_list, u.EXPLODE_LIST_SQL),
    "cast_int": (u.cast_int, u.CAST_INT_SQL),
    "normalize_users": (u.normalize_users, u.NORMALIZE_USERS_SQL),
    "friend_edges": (u.friend_edges, u.FRIEND_EDGES_SQL),
    "friend_edges_trimmed": (u.friend_edges_trimmed, u.FRIEND_EDGES_TRIMMED_SQL),
    "elite_years": (u.elite_years, u.ELITE_YEARS_SQL),
    "normalize_reviews": (u.normalize_reviews, u.NORMALIZE_REVIEWS_SQL),
    "cast_date": (u.cast_date, u.CAST_DATE_SQL),
    "distinct_rows": (u.distinct_rows, u.DISTINCT_ROWS_SQL),
    "restaurant_filter_entry": (j.restaurant_filter_entry, j.RESTAURANT_FILTER_ENTRY_SQL),
    "restaurant_table_job": (j.restaurant_table_job, j.RESTAURANT_TABLE_JOB_SQL),
    "dim_geography_load": (j.dim_geography_load, j.DIM_GEOGRAPHY_LOAD_SQL),
    "dim_ambience_load": (j.dim_ambience_load, j.DIM_AMBIENCE_LOAD_SQL),
    "dim_attributes_load": (j.dim_attributes_load, j.DIM_ATTRIBUTES_LOAD_SQL),
    "dimension_reload_skip_existing": (j.dimension_reload_skip_existing, j.DIMENSION_RELOAD_SKIP_EXISTING_SQL),
    "user_tables_publish": (j.user_tables_publish, j.USER_TABLES_PUBLISH_SQL),
    "warehouse_audit": (r.warehouse_audit, r.WAREHOUSE_AUDIT_SQL),
    "restaurant_activity_report": (r.restaurant_activity_report, r.RESTAURANT_ACTIVITY_REPORT_SQL),
    "rating_history": (r.rating_history, r.RATING_HISTORY_SQL),
    "checkin_busy_hours": (r.checkin_busy_hours, r.CHECKIN_BUSY_HOURS_SQL),
    "nearest_restaurants": (i.nearest_restaurants, i.NEAREST_RESTAURANTS_SQL),
    "opening_hours_check": (i.opening_hours_check, i.OPENING_HOURS_CHECK_SQL),
    "shared_reviewers": (i.shared_reviewers, i.SHARED_REVIEWERS_SQL),
    "restaurant_keywords": (i.restaurant_keywords, i.RESTAURANT_KEYWORDS_SQL),
    "member_sessions_stream": (i.member_sessions_stream, i.MEMBER_SESSIONS_STREAM_SQL),
    "tip_counts_stream": (st.tip_counts_stream, st.TIP_COUNTS_STREAM_SQL),
    "checkin_counts_stream": (st.checkin_counts_stream, st.CHECKIN_COUNTS_STREAM_SQL),
    "live_ratings_stream": (st.live_ratings_stream, st.LIVE_RATINGS_STREAM_SQL),
    "review_normalize_stream": (st.review_normalize_stream, st.REVIEW_NORMALIZE_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(name, spark, sf_small, duck):
    query, sql = CASES[name]
    df = query(spark, sf_small)
    columns = df.columns
    assert_same_bag(rows_of(df, columns), sql_rows(duck, sql, columns))


def test_new_warehouse_has_one_key_per_place_and_flags(spark, sf_small, duck):
    built = r.warehouse_build(spark, sf_small)
    columns = [c for c in built.columns if c not in ("geography_id", "ambience_id", "attributes_id")]
    assert_same_bag(rows_of(built, columns), sql_rows(duck, r.WAREHOUSE_ROWS_SQL, columns))
    for key, *values in r.DIMENSIONS.values():
        pairs = {(row[0], tuple(row[1:])) for row in built.select(key, *values).collect()}
        assert len(pairs) == len({k for k, _ in pairs}) == len({v for _, v in pairs})


def test_preview_rows_is_first_twenty_in_order(spark, sf_small, duck):
    df = s.preview_rows(spark, sf_small)
    got = [tuple(r) for r in df.collect()]
    want = [tuple(r) for r in duck.sql(s.PREVIEW_ROWS_SQL).fetchall()]
    assert got == want
    assert len(got) == 20


@pytest.fixture(scope="module")
def odd_duck():
    import duckdb

    from tests.conftest import TABLE_NAMES, data_dir

    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('odd')}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(name, spark, odd_duck):
    """The copy of the tables with extra NULLs, repeated rows and repeated keys."""
    from tests.conftest import data_dir

    query, sql = CASES[name]
    df = query(spark, data_dir("odd"))
    assert_same_bag(rows_of(df, df.columns), sql_rows(odd_duck, sql, df.columns))
