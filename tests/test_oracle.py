"""Every job with a SQL statement of its result is compared with DuckDB over
the same tables: the smallest scale and the copy with nulls and repeats."""

import os

import pytest

from clickscope.plans import (
    access, ads, behavior, customers, daily_load, exports, flow, products, sessions, users, visits, words,
)
from clickscope.streaming import ad_streams, topics
from tests.oracle import compare, duck

CASES = {
    "word_count": (words.word_count, words.WORD_COUNT_SQL),
    "top_words": (words.top_words, words.TOP_WORDS_SQL),
    "file_contents": (words.file_contents, words.FILE_CONTENTS_SQL),
    "export_word_counts_text": (words.export_word_counts_text, words.EXPORT_WORD_COUNTS_TEXT_SQL),
    "word_counts_sequence_file": (words.word_counts_sequence_file, words.WORD_COUNT_SQL),
    "hot_categories": (behavior.hot_categories, behavior.HOT_CATEGORIES_SQL),
    "hot_category_top_users": (behavior.hot_category_top_users, behavior.HOT_CATEGORY_TOP_USERS_SQL),
    "behavior_parse_metrics": (behavior.behavior_parse_metrics, behavior.BEHAVIOR_PARSE_METRICS_SQL),
    "parse_behavior_log": (behavior.parse_behavior_log, behavior.PARSE_BEHAVIOR_LOG_SQL),
    "parse_access_log": (access.parse_access_log, access.PARSE_ACCESS_LOG_SQL),
    "access_log_paths": (access.access_log_paths, access.ACCESS_LOG_PATHS_SQL),
    "access_log_head": (access.access_log_head, access.ACCESS_LOG_HEAD_SQL),
    "hourly_access_counts": (access.hourly_access_counts, access.HOURLY_ACCESS_COUNTS_SQL),
    "top_client_ips": (access.top_client_ips, access.TOP_CLIENT_IPS_SQL),
    "path_method_counts": (access.path_method_counts, access.PATH_METHOD_COUNTS_SQL),
    "parse_ad_clicks": (ads.parse_ad_clicks, ads.PARSE_AD_CLICKS_SQL),
    "top_ads_per_area": (ads.top_ads_per_area, ads.TOP_ADS_PER_AREA_SQL),
    "unblocked_clicks": (ads.unblocked_clicks, ads.UNBLOCKED_CLICKS_SQL),
    "ad_counts_merge": (ads.ad_counts_merge, ads.AD_COUNTS_MERGE_SQL),
    "publish_ad_clicks": (ad_streams.publish_ad_clicks, ads.PUBLISH_AD_CLICKS_SQL),
    "ad_click_blacklist": (ad_streams.ad_click_blacklist, ads.AD_CLICK_BLACKLIST_SQL),
    "ad_click_daily_counts": (ad_streams.ad_click_daily_counts, ads.AD_CLICK_DAILY_COUNTS_SQL),
    "stream_batch_ad_counts": (ad_streams.stream_batch_ad_counts, ad_streams.STREAM_BATCH_AD_COUNTS_SQL),
    "stream_running_ad_counts": (ad_streams.stream_running_ad_counts, ad_streams.STREAM_RUNNING_AD_COUNTS_SQL),
    "ad_clicks_tumbling_window": (ad_streams.ad_clicks_tumbling_window, ad_streams.TUMBLING_WINDOW_SQL),
    "ad_clicks_sliding_window": (ad_streams.ad_clicks_sliding_window, ad_streams.SLIDING_WINDOW_SQL),
    "repeat_click_pairs": (ad_streams.repeat_click_pairs, ad_streams.REPEAT_CLICK_PAIRS_SQL),
    "ad_clicks_event_time_minutes": (ad_streams.ad_clicks_event_time_minutes,
                                     ad_streams.EVENT_TIME_MINUTES_SQL),
    "page_conversion": (flow.page_conversion, flow.PAGE_CONVERSION_SQL),
    "product_session_components": (flow.product_session_components, flow.PRODUCT_SESSION_COMPONENTS_SQL),
    "area_top_products": (products.area_top_products, products.AREA_TOP_PRODUCTS_SQL),
    "area_top_products_remark": (products.area_top_products_remark, products.AREA_TOP_PRODUCTS_REMARK_SQL),
    "clicks_with_product": (products.clicks_with_product, products.CLICKS_WITH_PRODUCT_SQL),
    "city_click_coverage": (products.city_click_coverage, products.CITY_CLICK_COVERAGE_SQL),
    "city_click_share": (products.city_click_share, products.CITY_CLICK_SHARE_SQL),
    "top_products_per_category": (products.top_products_per_category, products.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "repeated_visit_rows": (visits.repeated_visit_rows, visits.REPEATED_VISIT_ROWS_SQL),
    "visit_log_totals": (visits.visit_log_totals, visits.VISIT_LOG_TOTALS_SQL),
    "category_click_order_pay": (visits.category_click_order_pay, visits.CATEGORY_CLICK_ORDER_PAY_SQL),
    "least_clicked_products": (visits.least_clicked_products, visits.LEAST_CLICKED_PRODUCTS_SQL),
    "daily_area_visits": (visits.daily_area_visits, visits.DAILY_AREA_VISITS_SQL),
    "session_page_paths": (visits.session_page_paths, visits.SESSION_PAGE_PATHS_SQL),
    "search_keyword_contains": (visits.search_keyword_contains, visits.SEARCH_KEYWORD_CONTAINS_SQL),
    "category_daily_peak_sum": (visits.category_daily_peak_sum, visits.CATEGORY_DAILY_PEAK_SUM_SQL),
    "category_seeded_click_sum": (visits.category_seeded_click_sum, visits.CATEGORY_SEEDED_CLICK_SUM_SQL),
    "seeded_global_total": (visits.seeded_global_total, visits.SEEDED_GLOBAL_TOTAL_SQL),
    "city_mean_session_actions": (visits.city_mean_session_actions, visits.CITY_MEAN_SESSION_ACTIONS_SQL),
    "daily_max_session_actions": (visits.daily_max_session_actions, visits.DAILY_MAX_SESSION_ACTIONS_SQL),
    "daily_area_funnel": (visits.daily_area_funnel, visits.DAILY_AREA_FUNNEL_SQL),
    "top_keywords_per_area": (visits.top_keywords_per_area, visits.TOP_KEYWORDS_PER_AREA_SQL),
    "user_daily_activity": (visits.user_daily_activity, visits.USER_DAILY_ACTIVITY_SQL),
    "user_order_pay_lists": (visits.user_order_pay_lists, visits.USER_ORDER_PAY_LISTS_SQL),
    "area_routed_export": (exports.area_routed_export, exports.AREA_ROUTED_EXPORT_SQL),
    "visit_parquet_roundtrip": (exports.visit_parquet_roundtrip, exports.VISIT_PARQUET_ROUNDTRIP_SQL),
    "visit_dedup": (exports.visit_dedup, exports.VISIT_DEDUP_SQL),
    "late_visit_rows": (exports.late_visit_rows, exports.LATE_VISIT_ROWS_SQL),
    "load_visit_catalog": (exports.load_visit_catalog, exports.VISIT_PARQUET_ROUNDTRIP_SQL),
    "parse_user_json": (users.parse_user_json, users.PARSE_USER_JSON_SQL),
    "user_age_average": (users.user_age_average, users.USER_AGE_AVERAGE_SQL),
    "user_name_prefix": (users.user_name_prefix, users.USER_NAME_PREFIX_SQL),
    "ad_clicks_from_topic": (topics.ad_clicks_from_topic, topics.AD_CLICKS_FROM_TOPIC_SQL),
    "page_dwell_time": (sessions.page_dwell_time, sessions.PAGE_DWELL_TIME_SQL),
    "search_keyword_results": (sessions.search_keyword_results, sessions.SEARCH_KEYWORD_RESULTS_SQL),
    "session_conversion_funnel": (sessions.session_conversion_funnel, sessions.SESSION_CONVERSION_FUNNEL_SQL),
    "web_sessions": (sessions.web_sessions, sessions.WEB_SESSIONS_SQL),
    "daily_visit_load": (daily_load.daily_visit_load, daily_load.DAILY_VISIT_LOAD_SQL),
    "products_paid_together": (customers.products_paid_together, customers.PRODUCTS_PAID_TOGETHER_SQL),
    "user_retention": (customers.user_retention, customers.USER_RETENTION_SQL),
    "rolling_active_users": (customers.rolling_active_users, customers.ROLLING_ACTIVE_USERS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, scale, name):
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    problem = compare(job(spark, base), duck(base), sql)
    assert problem is None, problem
