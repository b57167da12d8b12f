"""Each report and view equals its reference SQL run by DuckDB on the same tables."""

from functools import partial

import pytest

from nimbus.operators import cities, history, landing, nearest, places, quality, reports
from nimbus.plans import cities as city_jobs
from nimbus.plans import landing as landing_jobs
from nimbus.plans import reports as report_jobs
from nimbus.plans import writes as write_jobs
from tests.conftest import duck
from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark

AS_OF = "2026-09-20 00:00:00"  # the time that the reference SQL of the charts names
CASES = [
    (report_jobs.daily_volume, reports.DAILY_VOLUME_SQL),
    (report_jobs.hourly_trend, reports.HOURLY_TREND_SQL),
    (partial(report_jobs.recent_temperature, as_of=AS_OF), reports.RECENT_TEMPERATURE_SQL),
    (partial(report_jobs.condition_mix, as_of=AS_OF), reports.CONDITION_MIX_SQL),
    (report_jobs.condition_labels, reports.CONDITION_LABELS_SQL),
    (report_jobs.temperature_bands, reports.TEMPERATURE_BANDS_SQL),
    (report_jobs.readings_utc, reports.READINGS_UTC_SQL),
    (report_jobs.unit_mismatch, reports.UNIT_MISMATCH_SQL),
    (report_jobs.column_null_counts, reports.COLUMN_NULL_COUNTS_SQL),
    (report_jobs.condition_mix_by_city, reports.CONDITION_MIX_BY_CITY_SQL),
    (report_jobs.condition_mix_daily, reports.CONDITION_MIX_DAILY_SQL),
    (report_jobs.city_daily_summary, reports.CITY_DAILY_SUMMARY_SQL),
    (report_jobs.hourly_trend_by_city, reports.HOURLY_TREND_BY_CITY_SQL),
    (report_jobs.daily_extremes, reports.DAILY_EXTREMES_SQL),
    (report_jobs.windiest_cities, reports.WINDIEST_CITIES_SQL),
    (report_jobs.reading_duplicates, quality.READING_DUPLICATES_SQL),
    (report_jobs.dedup_readings, quality.DEDUP_READINGS_SQL),
    (report_jobs.temperature_anomalies, quality.TEMPERATURE_ANOMALIES_SQL),
    (report_jobs.coverage_gaps, places.COVERAGE_GAPS_SQL),
    (report_jobs.rain_episodes, places.RAIN_EPISODES_SQL),
    (report_jobs.condition_transitions, places.CONDITION_TRANSITIONS_SQL),
    (report_jobs.trailing_day_temperature, places.TRAILING_DAY_TEMPERATURE_SQL),
    (partial(report_jobs.stale_places, as_of=AS_OF), places.STALE_PLACES_SQL),
    (report_jobs.filled_temperature_series, places.FILLED_TEMPERATURE_SERIES_SQL),
    (city_jobs.weather_requests, cities.WEATHER_REQUESTS_SQL),
    (city_jobs.ambiguous_city_names, cities.AMBIGUOUS_CITY_NAMES_SQL),
    (city_jobs.unknown_cities, cities.UNKNOWN_CITIES_SQL),
    (city_jobs.coordinate_drift, cities.COORDINATE_DRIFT_SQL),
    (city_jobs.regional_hourly_temperature, cities.REGIONAL_HOURLY_TEMPERATURE_SQL),
    (landing_jobs.landing_latest, landing.LANDING_LATEST_SQL),
    (landing_jobs.landing_key_collisions, landing.LANDING_KEY_COLLISIONS_SQL),
    (landing_jobs.run_health, landing.RUN_HEALTH_SQL),
    (write_jobs.current_conditions_history, history.CONDITION_HISTORY_SQL),
    (report_jobs.nearest_conditions, nearest.NEAREST_CONDITIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[getattr(c[0], "func", c[0]).__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql):
    root = f"{data_dir}/{scale}"
    got = rows_of_spark(job(spark, root))
    want = rows_of_duck(duck(root), sql)
    assert_same_rows(got, want)
