"""DuckDB statements of what each streaming job holds once the stream is drained."""

from __future__ import annotations

from ratelake.plans import answers, sql

STREAM_BRONZE_APPEND_SQL = "SELECT * FROM rate_observations"

STREAM_FETCH_VOLUME_SQL = """SELECT series_code, timezone('UTC', fetched_at)::DATE AS fetch_day, count(*) AS rows,
  count(DISTINCT request_id) AS requests
FROM rate_observations GROUP BY 1, 2"""

STREAM_GOLD_UPSERT_SQL = sql.LAYERS + "SELECT * FROM gold"

STREAM_RESPONSE_PARSE_SQL = answers.RESPONSE_EXTRACT_SQL

STREAM_LATE_ALERTS_SQL = f"""WITH f AS (
  SELECT series_code, obs_date, min(fetched_at) AS first_fetched FROM (
    SELECT *, {sql.parse_date('Tarih')} AS obs_date FROM rate_observations WHERE value IS NOT NULL)
  WHERE obs_date IS NOT NULL GROUP BY 1, 2
)
SELECT series_code, obs_date, first_fetched, (timezone('UTC', first_fetched)::DATE - obs_date)::INTEGER AS delay_days
FROM f WHERE timezone('UTC', first_fetched)::DATE - obs_date > 7"""
