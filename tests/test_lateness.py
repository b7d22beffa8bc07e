"""Lateness summaries against reference SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_as_sql, spark_rows

from fareflow.operators import lateness as L
from fareflow.operators import lateness_sql as LS
from fareflow.sources.tables import read_trip_files, read_trip_lines, read_trip_records


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_lateness_matches_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_as_sql(L.watermark_delay_profile(read_trip_records(spark, root)), LS.WATERMARK_DELAY_PROFILE_SQL, root)
    by_batch = L.late_rows_by_batch(read_trip_lines(spark, root), read_trip_files(spark, root))
    assert_same_as_sql(by_batch, LS.LATE_ROWS_BY_BATCH_SQL, root)


def test_session_time_zone_does_not_matter(spark, sf_tiny):
    records = read_trip_records(spark, sf_tiny)
    expected = spark_rows(L.watermark_delay_profile(records))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert spark_rows(L.watermark_delay_profile(records)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
