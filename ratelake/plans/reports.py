"""Reports and checks over the raw tables, silver and gold.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame;
the statements beside them say in DuckDB what each returns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelake.operators import checks, history, series
from ratelake.operators.bronze import as_known_at, bronze_state
from ratelake.operators.cleaning import valid_observations
from ratelake.plans import sql
from ratelake.plans.layers import gold, silver
from ratelake.plans.medallion import gold_rows, silver_rows, stored_layers, stored_rows
from ratelake.sources.tables import RATE_OBSERVATIONS, read_table, table_path

UTC = dt.timezone.utc
AS_OF = dt.date(2025, 6, 30)
KNOWN_AT = dt.datetime(2024, 1, 1, tzinfo=UTC)
DIFF_T1 = dt.datetime(2024, 1, 1, tzinfo=UTC)
DIFF_T2 = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_observations")


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_observations(silver_rows(spark, tables_dir))


def latest_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rate board: each series' most recent observation."""
    return series.latest_rates(_observations(spark, tables_dir))


def rate_as_of(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each series' last observation on or before ``as_of``."""
    return series.rate_as_of(_observations(spark, tables_dir), F.lit(as_of))


def rate_as_known(spark: SparkSession, tables_dir: str, known_at: dt.datetime = KNOWN_AT) -> DataFrame:
    """Silver exactly as it stood at ``known_at``: later answers have no effect."""
    return silver(bronze_state(as_known_at(_raw(spark, tables_dir), known_at)))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches without observations longer than a weekend."""
    return series.gap_report(_observations(spark, tables_dir))


def stale_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of five or more unchanged non-zero values: a stuck feed."""
    return series.stale_runs(gold_rows(spark, tables_dir))


def monthly_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end rate per series and its change from the previous month-end."""
    return series.monthly_change(_observations(spark, tables_dir))


def change_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest daily rise and fall per series and the days they happened."""
    return series.change_extremes(gold_rows(spark, tables_dir))


def catalog_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed series against its observations and listed life."""
    return series.catalog_coverage(read_table(spark, tables_dir, "series_catalog"), _observations(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late observations first arrive, per series."""
    return history.late_arrivals(_raw(spark, tables_dir))


def revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations revised between fetches, with the size of the revision."""
    return history.revision_report(_raw(spark, tables_dir))


def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version history of every observation across fetches."""
    return history.rate_history(_raw(spark, tables_dir))


def refresh_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: days inserted, revised or left unchanged."""
    return history.refresh_change_log(_raw(spark, tables_dir))


def daily_board_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetch day's board: every series' latest observation known that evening."""
    return history.daily_board_history(_raw(spark, tables_dir))


def row_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that arrived per request and series."""
    return checks.row_volume(_raw(spark, tables_dir))


def empty_batch_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each row-format request's answer may overwrite bronze."""
    return checks.empty_batch_gate(read_table(spark, tables_dir, "fetch_requests"), _raw(spark, tables_dir))


def replay_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated raw rows per request and series."""
    return checks.replay_duplicates(_raw(spark, tables_dir))


def unknown_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered series codes the catalog does not list."""
    return checks.unknown_series(_raw(spark, tables_dir), read_table(spark, tables_dir, "series_catalog"))


def input_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the raw table before silver runs: schema, presence, per-series profile."""
    result = checks.check_input(spark, table_path(tables_dir, "rate_observations"), RATE_OBSERVATIONS)
    if result.profile is None:
        return checks.input_profile(spark.createDataFrame([], RATE_OBSERVATIONS))
    return result.profile


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows silver turns into NULL dates or values, as stored beside silver with a reason."""
    schema = T.StructType([*RATE_OBSERVATIONS.fields, T.StructField("reason", T.StringType())])
    return stored_rows(spark, stored_layers(spark, tables_dir, "silver"), "quarantine/silver", schema)


def gold_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows with the request and fetch time of the raw row behind each."""
    lineage = ["request_id", "fetched_at"]
    return gold(silver(bronze_state(_raw(spark, tables_dir)), extra=lineage), extra=lineage, tiebreak=["fetched_at", "request_id"])


def gold_as_known(raw: DataFrame, known_at) -> DataFrame:
    return gold(silver(bronze_state(as_known_at(raw, known_at))))


def gold_diff_between(g1: DataFrame, g2: DataFrame) -> DataFrame:
    """Per series: dates added, removed and changed between two golds.

    A date's content is its multiset of (value, prev_value, change_pct)
    rows; the comparison is a full outer join of per-row counts, so no
    date's rows are gathered into lists.
    """
    cols = ["series_code", "obs_date", "value", "prev_value", "change_pct"]

    def counted(g, tag):
        c = g.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        return c.select(*[F.col(x).alias(f"{x}_{tag}") for x in cols], F.col("n").alias(f"n_{tag}"))

    a, b = counted(g1, "a"), counted(g2, "b")
    j = a.join(b, on=[F.col(f"{x}_a").eqNullSafe(F.col(f"{x}_b")) for x in cols], how="full")
    per_date = j.groupBy(
        F.coalesce("series_code_a", "series_code_b").alias("series_code"),
        F.coalesce("obs_date_a", "obs_date_b").alias("obs_date"),
    ).agg(
        F.max(F.col("n_a").isNotNull()).alias("in_a"),
        F.max(F.col("n_b").isNotNull()).alias("in_b"),
        F.max(~F.coalesce(F.col("n_a") == F.col("n_b"), F.lit(False))).alias("differs"),
    )
    # Rows without a date count for no date, but their series is still listed.
    dated = F.col("obs_date").isNotNull()
    return per_date.groupBy("series_code").agg(
        F.count_if(dated & F.col("in_b") & ~F.col("in_a")).alias("added"),
        F.count_if(dated & F.col("in_a") & ~F.col("in_b")).alias("removed"),
        F.count_if(dated & F.col("in_a") & F.col("in_b") & F.col("differs")).alias("changed"),
    )


def gold_diff(spark: SparkSession, tables_dir: str, t1: dt.datetime = DIFF_T1, t2: dt.datetime = DIFF_T2) -> DataFrame:
    """Why a republished report moved: gold at ``t1`` against gold at ``t2``."""
    raw = _raw(spark, tables_dir)
    return gold_diff_between(gold_as_known(raw, t1), gold_as_known(raw, t2))


# Statements ------------------------------------------------------------------

_OBS = sql.with_ctes(sql.bronze_cte(), sql.silver_cte(), sql.valid_cte())
_GOLD = sql.LAYERS

LATEST_RATES_SQL = _OBS + """SELECT series_code, obs_date, max(value) AS value FROM (
  SELECT *, max(obs_date) OVER (PARTITION BY series_code) AS _m FROM obs) WHERE obs_date = _m
GROUP BY series_code, obs_date"""

RATE_AS_OF_SQL = _OBS + """SELECT series_code, DATE '2025-06-30' AS as_of, obs_date, max(value) AS value FROM (
  SELECT *, max(obs_date) OVER (PARTITION BY series_code) AS _m FROM obs WHERE obs_date <= DATE '2025-06-30')
WHERE obs_date = _m GROUP BY series_code, obs_date"""

RATE_AS_KNOWN_SQL = sql.with_ctes(
    "known AS (SELECT * FROM rate_observations WHERE fetched_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00')",
    sql.bronze_cte("known"),
    sql.silver_cte(),
) + "SELECT * FROM silver"

GAP_REPORT_SQL = _OBS + """SELECT series_code, gap_start, gap_end, (gap_end - gap_start)::INTEGER AS gap_days FROM (
  SELECT series_code, lag(obs_date) OVER (PARTITION BY series_code ORDER BY obs_date) AS gap_start, obs_date AS gap_end
  FROM (SELECT DISTINCT series_code, obs_date FROM obs))
WHERE gap_start IS NOT NULL AND gap_end - gap_start > 4"""

STALE_RUNS_SQL = _GOLD + """, d AS (
  SELECT series_code, obs_date, value, count(*) AS n FROM gold WHERE obs_date IS NOT NULL GROUP BY ALL
), s AS (
  SELECT *, CASE WHEN lag(value) OVER w IS NOT DISTINCT FROM value AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS _new
  FROM d WINDOW w AS (PARTITION BY series_code ORDER BY obs_date, value)
), r AS (
  SELECT *, sum(_new) OVER (PARTITION BY series_code ORDER BY obs_date, value ROWS UNBOUNDED PRECEDING) AS _run FROM s
)
SELECT series_code, min(obs_date) AS run_start, max(obs_date) AS run_end, any_value(value) AS value, sum(n)::BIGINT AS rows
FROM r WHERE value <> 0 GROUP BY series_code, _run HAVING sum(n) >= 5"""

MONTHLY_CHANGE_SQL = _OBS + f""", m AS (
  SELECT series_code, date_trunc('month', obs_date)::DATE AS month, max(obs_date) AS last_obs_date FROM obs GROUP BY 1, 2
), mv AS (
  SELECT m.series_code, m.month, m.last_obs_date, max(o.value) AS value
  FROM m JOIN obs o ON o.series_code = m.series_code AND o.obs_date = m.last_obs_date GROUP BY 1, 2, 3
), l AS (
  SELECT *, lag(value) OVER (PARTITION BY series_code ORDER BY month) AS prev_value FROM mv
)
SELECT series_code, month, last_obs_date, value, prev_value,
       {sql.round_half_up(sql.pct_change('value', 'prev_value'), 2)} AS change_pct FROM l"""

CHANGE_EXTREMES_SQL = _GOLD + """, r AS (
  SELECT *, max(change_pct) OVER (PARTITION BY series_code) AS _mx, min(change_pct) OVER (PARTITION BY series_code) AS _mn
  FROM gold WHERE obs_date IS NOT NULL AND prev_value <> 0
)
SELECT series_code, count(*) AS rows, max(change_pct) AS max_change, min(CASE WHEN change_pct = _mx THEN obs_date END) AS max_date,
       min(change_pct) AS min_change, min(CASE WHEN change_pct = _mn THEN obs_date END) AS min_date
FROM r GROUP BY series_code"""

CATALOG_COVERAGE_SQL = _OBS + """SELECT c.series_id, c.series_code, count(o.obs_date)::BIGINT AS obs,
  min(o.obs_date) AS first_obs, max(o.obs_date) AS last_obs,
  count(*) FILTER (WHERE o.obs_date < c.first_date)::BIGINT AS before_first,
  count(*) FILTER (WHERE c.last_date IS NOT NULL AND o.obs_date > c.last_date)::BIGINT AS after_last
FROM series_catalog c LEFT JOIN obs o ON o.series_code = c.series_code GROUP BY c.series_id, c.series_code"""

LATE_ARRIVALS_SQL = f"""WITH f AS (
  SELECT series_code, obs_date, min(fetched_at) AS ff FROM (
    SELECT *, {sql.parse_date('Tarih')} AS obs_date FROM rate_observations WHERE value IS NOT NULL)
  WHERE obs_date IS NOT NULL GROUP BY 1, 2
), d AS (SELECT *, (timezone('UTC', ff)::DATE - obs_date) AS delay FROM f)
SELECT series_code, count(*) AS pairs, count(*) FILTER (WHERE delay > 7) AS late_pairs, max(delay)::INTEGER AS max_delay_days
FROM d GROUP BY series_code"""

_DATED = f"""dated AS (
  SELECT * FROM (SELECT *, {sql.parse_date('Tarih')} AS obs_date, {sql.read_double('value')} AS num FROM rate_observations)
  WHERE obs_date IS NOT NULL
)"""

REVISION_REPORT_SQL = sql.with_ctes(_DATED) + """, r AS (
  SELECT series_code, obs_date,
         min_by(num, struct_pack(f := fetched_at, r := request_id, n := num)) AS first_value,
         max_by(num, struct_pack(f := fetched_at, r := request_id, n := num)) AS last_value,
         count(DISTINCT num) AS values, count(DISTINCT request_id) AS deliveries
  FROM dated WHERE num IS NOT NULL AND NOT isnan(num) GROUP BY 1, 2
)
SELECT series_code, obs_date, first_value, last_value, values, deliveries,
       (last_value - first_value) / nullif(first_value, 0) * 100 AS revision_pct
FROM r WHERE values >= 2"""

RATE_HISTORY_SQL = sql.with_ctes(_DATED) + """, d AS (
  SELECT series_code, obs_date, request_id, fetched_at, max(num) AS value FROM dated GROUP BY ALL
), s AS (
  SELECT *, lag(fetched_at) OVER w AS _pf, lag(value) OVER w AS _pv
  FROM d WINDOW w AS (PARTITION BY series_code, obs_date ORDER BY fetched_at, request_id)
), v AS (SELECT * FROM s WHERE _pf IS NULL OR _pv IS DISTINCT FROM value)
SELECT series_code, obs_date, (row_number() OVER w)::INTEGER AS version, value,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY series_code, obs_date ORDER BY fetched_at, request_id)"""

REFRESH_CHANGE_LOG_SQL = """WITH p AS (
  SELECT series_code, Tarih, request_id, fetched_at,
         list_sort(list(DISTINCT value) FILTER (WHERE value IS NOT NULL)) AS texts, bool_or(value IS NULL) AS has_null
  FROM rate_observations GROUP BY ALL
), c AS (
  SELECT *, row_number() OVER w AS rn, lag(texts) OVER w AS pt, lag(has_null) OVER w AS ph
  FROM p WINDOW w AS (PARTITION BY series_code, Tarih ORDER BY fetched_at, request_id)
), k AS (
  SELECT *, CASE WHEN rn = 1 THEN 'inserted'
                 WHEN pt IS NOT DISTINCT FROM texts AND ph = has_null THEN 'unchanged' ELSE 'revised' END AS kind FROM c
)
SELECT request_id, series_code, max(fetched_at) AS fetched_at,
       count(*) FILTER (WHERE kind = 'inserted') AS inserted,
       count(*) FILTER (WHERE kind = 'revised') AS revised,
       count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM k GROUP BY request_id, series_code"""

DAILY_BOARD_HISTORY_SQL = f"""WITH r AS (
  SELECT *, timezone('UTC', fetched_at)::DATE AS fetch_day FROM rate_observations
), last_of_day AS (
  SELECT * FROM (SELECT *, rank() OVER (PARTITION BY series_code, Tarih, fetch_day ORDER BY fetched_at DESC, request_id DESC) AS _rk FROM r)
  WHERE _rk = 1
), states AS (
  SELECT series_code, Tarih, fetch_day, any_value({sql.parse_date('Tarih')}) AS obs_date,
         max(CASE WHEN value IS NOT NULL THEN {sql.read_double('value')} END)
           FILTER (WHERE {sql.parse_date('Tarih')} IS NOT NULL AND value IS NOT NULL
                   AND {sql.read_double('value')} IS NOT NULL AND NOT isnan({sql.read_double('value')})) AS value
  FROM last_of_day GROUP BY 1, 2, 3
), spans AS (
  SELECT *, lead(fetch_day) OVER (PARTITION BY series_code, Tarih ORDER BY fetch_day) AS _to FROM states
), days AS (SELECT DISTINCT fetch_day FROM r)
SELECT fetch_day, series_code, max_by(obs_date, struct_pack(d := obs_date, v := value)) AS obs_date,
       max_by(value, struct_pack(d := obs_date, v := value)) AS value
FROM days JOIN spans s ON s.value IS NOT NULL AND days.fetch_day >= s.fetch_day AND (s._to IS NULL OR days.fetch_day < s._to)
GROUP BY days.fetch_day, series_code"""
DAILY_BOARD_HISTORY_SQL = DAILY_BOARD_HISTORY_SQL.replace(
    "SELECT fetch_day, series_code, max_by", "SELECT days.fetch_day, series_code, max_by", 1
)

ROW_VOLUME_SQL = """SELECT request_id, series_code, max(fetched_at) AS fetched_at, count(*) AS rows
FROM rate_observations GROUP BY request_id, series_code"""

EMPTY_BATCH_GATE_SQL = """SELECT r.request_id, coalesce(c.n, 0)::BIGINT AS rows,
  CASE WHEN coalesce(c.n, 0) > 0 THEN 'written' ELSE 'skipped_empty' END AS status
FROM fetch_requests r LEFT JOIN (SELECT request_id, count(*) AS n FROM rate_observations GROUP BY 1) c USING (request_id)
WHERE r.format = 'rows'"""

REPLAY_DUPLICATES_SQL = """SELECT request_id, series_code, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
  (sum(n) - count(*))::BIGINT AS repeats
FROM (SELECT request_id, series_code, Tarih, value, fetched_at, count(*) AS n FROM rate_observations GROUP BY ALL)
GROUP BY request_id, series_code HAVING sum(n) > count(*)"""

UNKNOWN_SERIES_SQL = """SELECT series_code, count(*) AS rows, count(DISTINCT request_id) AS requests FROM rate_observations
WHERE series_code NOT IN (SELECT series_code FROM series_catalog WHERE series_code IS NOT NULL) GROUP BY series_code"""

INPUT_CONTRACT_SQL = f"""WITH g AS (
  SELECT request_id, series_code, Tarih, value, fetched_at, count(*) AS n FROM rate_observations GROUP BY ALL
)
SELECT series_code, sum(n)::BIGINT AS rows,
  coalesce(sum(n) FILTER (WHERE value IS NULL), 0)::BIGINT AS null_value,
  coalesce(sum(n) FILTER (WHERE {sql.is_nan_text('value')}), 0)::BIGINT AS nan_value,
  coalesce(sum(n) FILTER (WHERE value IS NOT NULL AND {sql.read_double('value')} IS NULL), 0)::BIGINT AS bad_value,
  coalesce(sum(n) FILTER (WHERE Tarih IS NULL), 0)::BIGINT AS null_date,
  coalesce(sum(n) FILTER (WHERE Tarih IS NOT NULL AND {sql.parse_date('Tarih')} IS NULL), 0)::BIGINT AS bad_date,
  (sum(n) - count(*))::BIGINT AS repeats
FROM g GROUP BY series_code"""

QUARANTINE_BAD_ROWS_SQL = sql.with_ctes(sql.bronze_cte()) + f"""SELECT request_id, series_code, Tarih, value, fetched_at, 'bad_date' AS reason
FROM bronze WHERE value IS NOT NULL AND {sql.parse_date('Tarih')} IS NULL
UNION ALL
SELECT request_id, series_code, Tarih, value, fetched_at, 'bad_value' AS reason
FROM bronze WHERE value IS NOT NULL AND {sql.read_double('value')} IS NULL"""

GOLD_LINEAGE_SQL = sql.with_ctes(
    sql.bronze_cte(),
    f"""silver AS (
  SELECT series_code, {sql.parse_date('Tarih')} AS obs_date, {sql.read_double('value')} AS value, request_id, fetched_at
  FROM bronze WHERE value IS NOT NULL
), lagged AS (
  SELECT *, lag(value) OVER (PARTITION BY series_code
                             ORDER BY obs_date NULLS FIRST, value NULLS FIRST, fetched_at, request_id) AS _p
  FROM silver WHERE NOT coalesce(isnan(value), false)
)""",
) + f"""SELECT series_code, obs_date, coalesce(value, 0) AS value, coalesce(_p, 0) AS prev_value,
  coalesce({sql.round_half_up(sql.pct_change('value', '_p'), 2)}, 0) AS change_pct, request_id, fetched_at
FROM lagged"""

GOLD_DIFF_SQL = sql.with_ctes(
    "raw1 AS (SELECT * FROM rate_observations WHERE fetched_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00')",
    "raw2 AS (SELECT * FROM rate_observations WHERE fetched_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00')",
    sql.bronze_cte("raw1", "b1"),
    sql.silver_cte("b1", "s1"),
    sql.gold_cte("s1", "g1"),
    sql.bronze_cte("raw2", "b2"),
    sql.silver_cte("b2", "s2"),
    sql.gold_cte("s2", "g2"),
    """k1 AS (SELECT series_code, obs_date, value, prev_value, change_pct, count(*) AS n FROM g1 WHERE obs_date IS NOT NULL GROUP BY ALL),
k2 AS (SELECT series_code, obs_date, value, prev_value, change_pct, count(*) AS n FROM g2 WHERE obs_date IS NOT NULL GROUP BY ALL),
j AS (
  SELECT coalesce(k1.series_code, k2.series_code) AS s, coalesce(k1.obs_date, k2.obs_date) AS d, k1.n AS n1, k2.n AS n2
  FROM k1 FULL JOIN k2 ON k1.series_code = k2.series_code AND k1.obs_date = k2.obs_date AND k1.value = k2.value
    AND k1.prev_value = k2.prev_value AND k1.change_pct = k2.change_pct
),
dates AS (SELECT s, d, bool_or(n1 IS NOT NULL) AS in1, bool_or(n2 IS NOT NULL) AS in2,
                 bool_or(n1 IS DISTINCT FROM n2) AS diff FROM j GROUP BY s, d),
per AS (SELECT s, count(*) FILTER (WHERE in2 AND NOT in1) AS added, count(*) FILTER (WHERE in1 AND NOT in2) AS removed,
               count(*) FILTER (WHERE in1 AND in2 AND diff) AS changed FROM dates GROUP BY s),
present AS (SELECT series_code FROM g1 UNION SELECT series_code FROM g2)""",
) + """SELECT present.series_code, coalesce(added, 0)::BIGINT AS added, coalesce(removed, 0)::BIGINT AS removed,
  coalesce(changed, 0)::BIGINT AS changed
FROM present LEFT JOIN per ON per.s = present.series_code"""
