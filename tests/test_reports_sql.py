"""Reports checked row for row against expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tidewater.plans import topic_reports as t
from tidewater.plans import zone_reports as z

CASES = [
    (t.topic_partition_stats, t.TOPIC_PARTITION_STATS_SQL),
    (t.drop_late_messages, t.DROP_LATE_MESSAGES_SQL),
    (t.offset_gap_report, t.OFFSET_GAP_REPORT_SQL),
    (t.key_partition_spread, t.KEY_PARTITION_SPREAD_SQL),
    (t.top_message_keys, t.TOP_MESSAGE_KEYS_SQL),
    (t.key_share_by_hour, t.KEY_SHARE_BY_HOUR_SQL),
    (t.messages_per_key_daily, t.MESSAGES_PER_KEY_DAILY_SQL),
    (t.redelivered_messages, t.REDELIVERED_MESSAGES_SQL),
    (t.resume_ingest_from_commits, t.RESUME_INGEST_FROM_COMMITS_SQL),
    (t.consumer_lag, t.CONSUMER_LAG_SQL),
    (t.commit_resets, t.COMMIT_RESETS_SQL),
    (t.replay_from_time, t.REPLAY_FROM_TIME_SQL),
    (t.approx_heavy_keys, t.APPROX_HEAVY_KEYS_SQL),
    (z.raw_zone_partition_stats, z.RAW_ZONE_PARTITION_STATS_SQL),
    (z.first_seen_people, z.FIRST_SEEN_PEOPLE_SQL),
    (z.top_people_by_records, z.TOP_PEOPLE_BY_RECORDS_SQL),
    (z.daily_arrivals_by_state, z.DAILY_ARRIVALS_BY_STATE_SQL),
    (z.top_cities_per_state, z.TOP_CITIES_PER_STATE_SQL),
    (z.latest_person_state, z.LATEST_PERSON_STATE_SQL),
    (z.person_state_as_of, z.PERSON_STATE_AS_OF_SQL),
    (z.person_address_changes, z.PERSON_ADDRESS_CHANGES_SQL),
    (z.person_history, z.PERSON_HISTORY_SQL),
    (z.promotion_latency_report, z.PROMOTION_LATENCY_REPORT_SQL),
    (z.processed_duplicate_report, z.PROCESSED_DUPLICATE_REPORT_SQL),
    (z.reconcile_raw_processed, z.RECONCILE_RAW_PROCESSED_SQL),
    (z.null_field_profile, z.NULL_FIELD_PROFILE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same(fn(spark, odd_dir), sql, odd_dir)


def test_late_records_split_past_versions(spark, odd_dir):
    processed = spark.read.parquet(f"{odd_dir}/processed_records.parquet")
    late = processed.where("crc32(cast(offset AS string)) % 3 = 0")
    earlier = processed.exceptAll(late)
    extended = z.extend_history(z.person_versions(earlier), processed, late)
    whole = z.person_versions(processed)
    assert whole.count() > 0 and extended.exceptAll(whole).count() == 0 and whole.exceptAll(extended).count() == 0
