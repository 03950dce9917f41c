"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each constant is a self-contained query over the raw tables registered as
views under their own names (``session_sources``, ``conversions``,
``session_costs``, ``attribution_customer_journey``, ``scorer_responses``).
The tests run them with DuckDB and compare with the Spark jobs; they are
written independently of the DataFrame code, in plain relational form.
"""

# Current records, strict instants and journey rows shared by the queries below.
_CURRENT = r"""
cur_sessions AS (
  SELECT * EXCLUDE (rn),
    CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(event_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
         THEN try_strptime(event_date || ' ' || left(event_time, 8), '%Y-%m-%d %H:%M:%S') END AS event_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) AS rn
        FROM session_sources) WHERE rn = 1),
cur_conversions AS (
  SELECT * EXCLUDE (rn),
    CASE WHEN regexp_full_match(conv_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(conv_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
         THEN try_strptime(conv_date || ' ' || left(conv_time, 8), '%Y-%m-%d %H:%M:%S') END AS conv_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY loaded_at DESC) AS rn
        FROM conversions) WHERE rn = 1),
cur_costs AS (
  SELECT session_id, cost, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY loaded_at DESC) AS rn
        FROM session_costs) WHERE rn = 1)"""

_PAIRS = r"""
pairs AS (
  SELECT c.conv_id, c.user_id, c.conv_ts, c.conv_date, c.revenue,
         s.session_id, s.event_date, s.event_time, s.event_ts, s.channel_name,
         s.holder_engagement, s.closer_engagement, s.impression_interaction
  FROM cur_conversions c JOIN cur_sessions s
    ON s.user_id = c.user_id AND s.event_ts < c.conv_ts
  WHERE c.conv_ts IS NOT NULL),
journeys AS (
  SELECT *, count(*) OVER (PARTITION BY conv_id) AS n,
         row_number() OVER (PARTITION BY conv_id ORDER BY event_ts DESC, session_id) AS recency
  FROM pairs)"""

_REPORT = r"""
credit_rows AS (
  SELECT a.session_id, a.ihc, a.ihc * c.revenue AS ihc_revenue
  FROM attribution_customer_journey a JOIN cur_conversions c USING (conv_id)),
report AS (
  SELECT s.channel_name, s.event_date AS date,
         sum(coalesce(k.cost, 0.0)) AS cost,
         coalesce(sum(cr.ihc), 0.0) AS ihc,
         coalesce(sum(cr.ihc_revenue), 0.0) AS ihc_revenue
  FROM cur_sessions s
  LEFT JOIN cur_costs k USING (session_id)
  LEFT JOIN (SELECT session_id, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
             FROM credit_rows GROUP BY session_id) cr USING (session_id)
  GROUP BY s.channel_name, s.event_date)"""

_RATIOS = """CASE WHEN ihc <> 0 THEN cost / ihc END AS "CPO",
       CASE WHEN cost <> 0 THEN ihc_revenue / cost END AS "ROAS\""""

LOAD_SESSION_SOURCES_SQL = f"""WITH {_CURRENT}
SELECT session_id, user_id, event_date, event_time, event_ts, channel_name,
       holder_engagement, closer_engagement, impression_interaction, loaded_at
FROM cur_sessions"""

LOAD_CONVERSIONS_SQL = f"""WITH {_CURRENT}
SELECT conv_id, user_id, conv_date, conv_time, conv_ts, revenue, loaded_at FROM cur_conversions"""

LOAD_SESSION_COSTS_SQL = f"""WITH {_CURRENT}
SELECT session_id, cost, loaded_at FROM cur_costs"""

BUILD_CUSTOMER_JOURNEYS_SQL = f"""WITH {_CURRENT}, {_PAIRS}
SELECT conv_id AS conversion_id, session_id, event_date || ' ' || event_time AS timestamp,
       channel_name AS channel_label, holder_engagement, closer_engagement,
       CASE WHEN recency = 1 THEN 1 ELSE 0 END::BIGINT AS conversion, impression_interaction
FROM journeys"""

COMPUTE_EQUAL_ATTRIBUTION_SQL = f"""WITH {_CURRENT}, {_PAIRS}
SELECT conv_id AS conversion_id, session_id, 1.0::DOUBLE / n AS ihc FROM journeys"""

WRITE_ATTRIBUTION_RESULTS_SQL = f"""WITH {_CURRENT}, {_PAIRS},
new_rows AS (SELECT conv_id, session_id, 1.0::DOUBLE / n AS ihc FROM journeys)
SELECT conv_id, session_id, ihc FROM attribution_customer_journey
WHERE conv_id NOT IN (SELECT conv_id FROM new_rows)
UNION ALL SELECT * FROM new_rows"""

REFRESH_CHANNEL_REPORTING_SQL = f"""WITH {_CURRENT}, {_REPORT}
SELECT channel_name, date, cost, ihc, ihc_revenue FROM report"""

EXPORT_CHANNEL_REPORTING_SQL = f"""WITH {_CURRENT}, {_REPORT}
SELECT channel_name, date, cost, ihc, ihc_revenue, {_RATIOS}
FROM report ORDER BY date, channel_name"""

VALIDATE_ATTRIBUTION_SQL = """
SELECT conv_id, round(sum(ihc), 8) AS ihc_sum, count(*) AS sessions
FROM attribution_customer_journey GROUP BY conv_id HAVING abs(sum(ihc) - 1) > 1e-6"""

# A whole equal-split run: new credit replaces stored rows per order, then the report.
_RUN = r"""
new_rows AS (SELECT conv_id, session_id, 1.0::DOUBLE / n AS ihc FROM journeys),
merged AS (
  SELECT conv_id, session_id, ihc FROM attribution_customer_journey
  WHERE conv_id NOT IN (SELECT conv_id FROM new_rows)
  UNION ALL SELECT * FROM new_rows),
run_credit AS (
  SELECT m.session_id, m.ihc, m.ihc * c.revenue AS ihc_revenue
  FROM merged m JOIN cur_conversions c USING (conv_id)),
run_report AS (
  SELECT s.channel_name, s.event_date AS date,
         sum(coalesce(k.cost, 0.0)) AS cost,
         coalesce(sum(cr.ihc), 0.0) AS ihc,
         coalesce(sum(cr.ihc_revenue), 0.0) AS ihc_revenue
  FROM cur_sessions s
  LEFT JOIN cur_costs k USING (session_id)
  LEFT JOIN (SELECT session_id, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
             FROM run_credit GROUP BY session_id) cr USING (session_id)
  GROUP BY s.channel_name, s.event_date)"""

ATTRIBUTION_RUN_SQL = f"""WITH {_CURRENT}, {_PAIRS}, {_RUN}
SELECT channel_name, date, cost, ihc, ihc_revenue, {_RATIOS} FROM run_report"""

RUN_STATISTICS_SQL = f"""WITH {_CURRENT}, {_PAIRS}, {_RUN}
SELECT (SELECT count(*) FROM new_rows) AS sessions_sent,
       (SELECT count(DISTINCT conv_id) FROM new_rows) AS journeys_sent,
       (SELECT count(*) FROM new_rows) AS attribution_rows,
       (SELECT count(*) FROM run_report) AS report_rows"""

STORED_CREDIT_AFTER_RUN_SQL = f"""WITH {_CURRENT}, {_PAIRS}, {_RUN}
SELECT conv_id, session_id, ihc FROM merged"""

LAST_TOUCH_REPORT_SQL = f"""WITH {_CURRENT}, {_PAIRS}
SELECT channel_name, event_date AS date, count(*) AS conversions, coalesce(sum(revenue), 0.0) AS revenue
FROM journeys WHERE recency = 1 GROUP BY channel_name, event_date"""

SESSION_EQUAL_CREDIT_SQL = f"""WITH {_CURRENT}, {_PAIRS}
SELECT session_id, count(*) AS journeys, sum(1.0::DOUBLE / n) AS ihc,
       coalesce(sum(revenue / n), 0.0) AS ihc_revenue
FROM journeys GROUP BY session_id"""

CHANNEL_TOTALS_SQL = f"""WITH {_CURRENT}, {_REPORT},
t AS (SELECT channel_name, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
      FROM report GROUP BY channel_name)
SELECT channel_name, cost, ihc, ihc_revenue, {_RATIOS} FROM t"""

DAILY_TOTALS_SQL = f"""WITH {_CURRENT}, {_REPORT},
t AS (SELECT date, sum(cost) AS cost, sum(ihc) AS ihc, sum(ihc_revenue) AS ihc_revenue
      FROM report GROUP BY date)
SELECT date, cost, ihc, ihc_revenue, {_RATIOS} FROM t"""

TOP_CHANNEL_DAYS_BY_ROAS_SQL = f"""WITH {_CURRENT}, {_REPORT},
r AS (SELECT channel_name, date, cost, ihc_revenue, {_RATIOS} FROM report)
SELECT row_number() OVER (ORDER BY "ROAS" DESC, date, channel_name NULLS FIRST) AS rank,
       channel_name, date, cost, ihc_revenue, "ROAS"
FROM r WHERE "ROAS" IS NOT NULL
ORDER BY "ROAS" DESC, date, channel_name NULLS FIRST LIMIT 20"""

_UNATTRIBUTED = r"""
unattributed AS (
  SELECT c.conv_id, c.user_id, c.revenue, c.conv_date,
    CASE WHEN c.user_id IS NULL THEN 'no_user'
         WHEN c.conv_ts IS NULL THEN 'no_instant'
         WHEN NOT EXISTS (SELECT 1 FROM cur_sessions s WHERE s.user_id = c.user_id) THEN 'no_sessions'
         ELSE 'no_earlier_session' END AS reason
  FROM cur_conversions c
  WHERE c.conv_id NOT IN (SELECT conv_id FROM pairs))"""

UNATTRIBUTED_CONVERSIONS_SQL = f"""WITH {_CURRENT}, {_PAIRS}, {_UNATTRIBUTED}
SELECT conv_id, user_id, revenue, reason FROM unattributed"""

UNATTRIBUTED_REVENUE_BY_DAY_SQL = f"""WITH {_CURRENT}, {_PAIRS}, {_UNATTRIBUTED}
SELECT conv_date, count(*) AS conversions, coalesce(sum(revenue), 0.0) AS revenue
FROM unattributed GROUP BY conv_date"""

UNCREDITED_SPEND_SQL = f"""WITH {_CURRENT}, {_PAIRS}
SELECT s.channel_name, s.event_date AS date, count(*) AS sessions, sum(coalesce(k.cost, 0.0)) AS cost
FROM cur_sessions s LEFT JOIN cur_costs k USING (session_id)
WHERE s.session_id NOT IN (SELECT session_id FROM pairs)
GROUP BY s.channel_name, s.event_date"""

JOURNEY_LENGTH_DISTRIBUTION_SQL = f"""WITH {_CURRENT}, {_PAIRS}
SELECT n AS sessions, count(*) AS journeys
FROM (SELECT conv_id, count(*) AS n FROM pairs GROUP BY conv_id) GROUP BY n"""

CHANNEL_PATH_FREQUENCIES_SQL = f"""WITH {_CURRENT}, {_PAIRS},
paths AS (SELECT conv_id, any_value(revenue) AS revenue,
                 list(channel_name ORDER BY event_ts, session_id) AS path
          FROM pairs GROUP BY conv_id)
SELECT path, count(*) AS journeys, coalesce(sum(revenue), 0.0) AS revenue FROM paths GROUP BY path"""

TIME_TO_CONVERSION_SQL = f"""WITH {_CURRENT}, {_PAIRS}
SELECT conv_id AS conversion_id, count(*) AS sessions,
       epoch(any_value(conv_ts))::BIGINT - epoch(min(event_ts))::BIGINT AS seconds_from_first,
       epoch(any_value(conv_ts))::BIGINT - epoch(max(event_ts))::BIGINT AS seconds_from_last
FROM pairs GROUP BY conv_id"""

SHARED_SESSIONS_SQL = f"""WITH {_CURRENT}, {_PAIRS}
SELECT session_id, any_value(user_id) AS user_id, count(*) AS journeys
FROM pairs GROUP BY session_id HAVING count(*) >= 2"""

LAST_TOUCH_TIES_SQL = f"""WITH {_CURRENT}, {_PAIRS},
latest AS (SELECT conv_id, max(event_ts) AS last_ts FROM pairs GROUP BY conv_id)
SELECT p.conv_id AS conversion_id, count(*) AS tied, min(p.session_id) AS flagged_session_id
FROM pairs p JOIN latest l ON p.conv_id = l.conv_id AND p.event_ts = l.last_ts
GROUP BY p.conv_id HAVING count(*) >= 2"""

ATTRIBUTION_DIFF_SQL = f"""WITH {_CURRENT}, {_PAIRS},
new_rows AS (SELECT conv_id, session_id, 1.0::DOUBLE / n AS ihc FROM journeys),
n AS (SELECT conv_id, count(*) AS new_sessions, sum(ihc) AS new_sum FROM new_rows GROUP BY conv_id),
o AS (SELECT conv_id, count(*) AS old_sessions, sum(ihc) AS old_sum
      FROM attribution_customer_journey WHERE conv_id IN (SELECT conv_id FROM n) GROUP BY conv_id),
m AS (SELECT nr.conv_id, count(*) AS matched FROM new_rows nr JOIN attribution_customer_journey a
        ON a.conv_id = nr.conv_id AND a.session_id = nr.session_id AND abs(a.ihc - nr.ihc) <= 1e-12
      GROUP BY nr.conv_id)
SELECT n.conv_id, coalesce(o.old_sessions, 0) AS old_sessions, o.old_sum, n.new_sessions, n.new_sum,
       CASE WHEN coalesce(o.old_sessions, 0) = 0 THEN 'added'
            WHEN o.old_sessions = n.new_sessions AND coalesce(m.matched, 0) = n.new_sessions THEN 'same'
            ELSE 'changed' END AS change
FROM n LEFT JOIN o USING (conv_id) LEFT JOIN m USING (conv_id)"""

LATE_COST_RESTATEMENTS_SQL = """
WITH r AS (SELECT DISTINCT session_id, cost, loaded_at FROM session_costs)
SELECT session_id, first(cost ORDER BY loaded_at) AS first_cost, last(cost ORDER BY loaded_at) AS current_cost,
       count(*) AS deliveries
FROM r GROUP BY session_id
HAVING count(*) >= 2 AND count(DISTINCT cost) + max(CASE WHEN cost IS NULL THEN 1 ELSE 0 END) >= 2"""

LATE_ARRIVING_SESSIONS_SQL = f"""WITH {_CURRENT},
first_load AS (SELECT session_id, min(loaded_at) AS first_loaded FROM session_sources GROUP BY session_id)
SELECT s.channel_name, s.event_date AS date, count(*) AS late_sessions,
       sum(coalesce(k.cost, 0.0)) AS late_cost
FROM cur_sessions s JOIN first_load f USING (session_id) LEFT JOIN cur_costs k USING (session_id)
WHERE s.event_ts IS NOT NULL
  AND f.first_loaded > (s.event_ts + INTERVAL 24 HOUR) AT TIME ZONE 'UTC'
GROUP BY s.channel_name, s.event_date"""

TOP_USERS_BY_SESSIONS_SQL = f"""WITH {_CURRENT},
u AS (SELECT user_id, count(*) AS sessions FROM cur_sessions WHERE user_id IS NOT NULL GROUP BY user_id),
top AS (SELECT * FROM u ORDER BY sessions DESC, user_id LIMIT 100)
SELECT row_number() OVER (ORDER BY t.sessions DESC, t.user_id) AS rank, t.user_id, t.sessions,
       (SELECT count(*) FROM cur_conversions c WHERE c.user_id = t.user_id) AS conversions
FROM top t"""

QUARANTINE_BAD_ROWS_SQL = f"""WITH {_CURRENT}
SELECT 'session_sources' AS source, session_id AS record_id, 'null_user_id' AS reason, loaded_at
  FROM cur_sessions WHERE user_id IS NULL
UNION ALL SELECT 'session_sources', session_id, 'bad_timestamp', loaded_at FROM cur_sessions WHERE event_ts IS NULL
UNION ALL SELECT 'session_sources', session_id, 'null_channel_name', loaded_at FROM cur_sessions WHERE channel_name IS NULL
UNION ALL SELECT 'session_sources', session_id, 'bad_flag', loaded_at FROM cur_sessions
  WHERE holder_engagement NOT IN (0, 1) OR closer_engagement NOT IN (0, 1) OR impression_interaction NOT IN (0, 1)
UNION ALL SELECT 'conversions', conv_id, 'null_user_id', loaded_at FROM cur_conversions WHERE user_id IS NULL
UNION ALL SELECT 'conversions', conv_id, 'bad_timestamp', loaded_at FROM cur_conversions WHERE conv_ts IS NULL
UNION ALL SELECT 'conversions', conv_id, 'null_revenue', loaded_at FROM cur_conversions WHERE revenue IS NULL"""


def _not_null(table: str, columns: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, count(*) AS violations "
        f"FROM {table} WHERE {c} IS NULL" for c in columns)


CONSTRAINT_VIOLATIONS_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join([
    "SELECT 'session_sources' AS table_name, 'primary_key' AS rule, count(*) AS violations FROM "
    "(SELECT session_id FROM session_sources GROUP BY session_id HAVING count(*) > 1)",
    "SELECT 'conversions', 'primary_key', count(*) FROM "
    "(SELECT conv_id FROM conversions GROUP BY conv_id HAVING count(*) > 1)",
    "SELECT 'session_costs', 'primary_key', count(*) FROM "
    "(SELECT session_id FROM session_costs GROUP BY session_id HAVING count(*) > 1)",
    "SELECT 'attribution_customer_journey', 'primary_key', count(*) FROM "
    "(SELECT conv_id, session_id FROM attribution_customer_journey GROUP BY ALL HAVING count(*) > 1)",
    _not_null("session_sources", ["session_id", "user_id", "event_date", "event_time", "channel_name",
                                  "holder_engagement", "closer_engagement", "impression_interaction"]),
    _not_null("conversions", ["conv_id", "user_id", "conv_date", "conv_time", "revenue"]),
    _not_null("session_costs", ["session_id"]),
    _not_null("attribution_customer_journey", ["conv_id", "session_id", "ihc"]),
]) + "\n) WHERE violations > 0"

ORPHAN_COST_ROWS_SQL = f"""WITH {_CURRENT}
SELECT session_id, cost, loaded_at FROM cur_costs
WHERE session_id NOT IN (SELECT session_id FROM cur_sessions)"""

ORPHAN_CREDIT_ROWS_SQL = f"""WITH {_CURRENT},
f AS (SELECT a.*, a.session_id IN (SELECT session_id FROM cur_sessions) AS has_s,
             a.conv_id IN (SELECT conv_id FROM cur_conversions) AS has_c
      FROM attribution_customer_journey a)
SELECT conv_id, session_id, ihc,
       CASE WHEN NOT has_s AND NOT has_c THEN 'both' WHEN NOT has_s THEN 'session' ELSE 'conversion' END AS missing
FROM f WHERE NOT has_s OR NOT has_c"""

OVERSIZE_JOURNEYS_SQL = f"""WITH {_CURRENT}, {_PAIRS}
SELECT conv_id AS conversion_id, count(*) AS sessions FROM pairs GROUP BY conv_id HAVING count(*) > 200"""

def report_as_of_sql(as_of: str) -> str:
    """The report from raw records loaded by ``as_of`` (``YYYY-MM-DD HH:MM:SS``, UTC)."""
    cut = f"WHERE loaded_at <= TIMESTAMPTZ '{as_of}+00')"
    return (REFRESH_CHANNEL_REPORTING_SQL
            .replace("FROM session_sources)", f"FROM session_sources {cut}")
            .replace("FROM conversions)", f"FROM conversions {cut}")
            .replace("FROM session_costs)", f"FROM session_costs {cut}"))


# Without a cut-off every loaded record counts: the current report.
REPORT_AS_OF_LOAD_TIME_SQL = REFRESH_CHANNEL_REPORTING_SQL

# Recorded scorer responses: the final attempt of each batch and its verdict.
_OUTCOMES = r"""
final AS (
  SELECT batch_id, attempts, last.run_id AS run_id, last.http_status AS final_status, last.body AS body
  FROM (SELECT batch_id, count(*) AS attempts,
               arg_max(struct_pack(run_id := run_id, http_status := http_status, body := body), attempt) AS last
        FROM scorer_responses GROUP BY batch_id)),
judged AS (
  SELECT *,
    CASE WHEN final_status >= 400 THEN 'http_error'
         WHEN body IS NULL OR NOT coalesce(json_valid(body), false) THEN 'bad_json'
         WHEN try_cast(json_extract(body, '$.statusCode') AS BIGINT) IS NULL
           OR try_cast(json_extract(body, '$.statusCode') AS BIGINT) NOT IN (200, 206) THEN 'bad_status'
         WHEN coalesce(json_array_length(json_extract(body, '$.partialFailureErrors')), 0) > 0 THEN 'partial_failure'
         ELSE 'ok' END AS outcome
  FROM final),
runs AS (
  SELECT r.run_id, count(DISTINCT j.batch_id) AS batches,
         count(DISTINCT j.batch_id) FILTER (WHERE j.outcome <> 'ok') AS failed_batches,
         min(r.started_at) AS started_at, max(r.ended_at) AS ended_at
  FROM (SELECT run_id, min(requested_at) AS started_at, max(requested_at) AS ended_at
        FROM scorer_responses GROUP BY run_id) r JOIN judged j USING (run_id)
  GROUP BY r.run_id),
entries AS (
  SELECT j.run_id, j.batch_id, e.value ->> 'conversion_id' AS conversion_id,
         e.value ->> 'session_id' AS session_id, (e.value ->> 'ihc')::DOUBLE AS ihc
  FROM judged j, json_each(json_extract(j.body, '$.value')) e
  WHERE j.outcome = 'ok')"""

BATCH_OUTCOMES_SQL = f"""WITH {_OUTCOMES}
SELECT run_id, batch_id, attempts, final_status, outcome,
       CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(json_extract(body, '$.value')), 0) ELSE 0 END
         AS credit_rows
FROM judged"""

SCORING_RUN_OUTCOMES_SQL = f"""WITH {_OUTCOMES}
SELECT run_id, batches, failed_batches, failed_batches = 0 AS succeeded, started_at, ended_at FROM runs"""

RETRY_STATISTICS_SQL = """
SELECT attempt, http_status, count(*) AS responses,
       count(DISTINCT batch_id) FILTER (WHERE attempt = 3 AND http_status IN (429, 500, 502, 503, 504))
         AS batches_exhausted
FROM scorer_responses GROUP BY attempt, http_status"""

PARSE_SCORER_RESPONSES_SQL = f"""WITH {_OUTCOMES}
SELECT run_id, batch_id, conversion_id, session_id, ihc FROM entries"""

_LATEST_SCORED = r"""
ranked AS (
  SELECT e.*, r.started_at,
         max(struct_pack(s := r.started_at, r := r.run_id)) OVER (PARTITION BY e.conversion_id) AS latest
  FROM entries e JOIN runs r USING (run_id) WHERE r.failed_batches = 0),
scored AS (
  SELECT run_id, conversion_id AS conv_id, session_id, ihc FROM ranked
  WHERE latest = struct_pack(s := started_at, r := run_id))"""

REPLAY_SCORING_RUNS_SQL = f"""WITH {_OUTCOMES}, {_LATEST_SCORED}
SELECT conv_id, session_id, ihc FROM attribution_customer_journey
WHERE conv_id NOT IN (SELECT conv_id FROM scored)
UNION ALL SELECT conv_id, session_id, ihc FROM scored"""

SCORED_ATTRIBUTION_RUN_SQL = f"""WITH {_OUTCOMES},
chosen AS (SELECT run_id FROM runs WHERE failed_batches = 0 ORDER BY started_at DESC, run_id DESC LIMIT 1),
new_rows AS (SELECT conversion_id AS conv_id, session_id, ihc FROM entries WHERE run_id IN (SELECT run_id FROM chosen))
SELECT conv_id, session_id, ihc FROM attribution_customer_journey
WHERE conv_id NOT IN (SELECT conv_id FROM new_rows)
UNION ALL SELECT * FROM new_rows"""

SCORED_VS_EQUAL_BY_CHANNEL_SQL = f"""WITH {_CURRENT}, {_OUTCOMES}, {_LATEST_SCORED},
sized AS (SELECT *, count(*) OVER (PARTITION BY conv_id) AS m FROM scored)
SELECT s.channel_name, count(*) AS rows, sum(z.ihc) AS scored_ihc, sum(1.0::DOUBLE / z.m) AS equal_ihc
FROM sized z JOIN cur_sessions s USING (session_id) GROUP BY s.channel_name"""

# Every exact job with a statement of its result.
_EQUAL = "equal AS (SELECT conv_id, session_id, 1.0::DOUBLE / n AS ihc FROM journeys)"

# Journey rows in the payloads that can be read.
_SENT = r"""
readable AS (SELECT batch_id, run_id, sent_at, payload FROM scorer_requests WHERE json_valid(payload)),
sent AS (
  SELECT q.batch_id, q.run_id, q.sent_at, e.value AS element,
         e.value ->> 'conversion_id' AS conversion_id, e.value ->> 'session_id' AS session_id
  FROM readable q, json_each(json_extract(q.payload, '$.customer_journeys')) e)"""

RESEND_UNSCORED_REQUESTS_SQL = f"""WITH {_OUTCOMES}, {_SENT},
due AS (
  SELECT *, max(struct_pack(s := sent_at, b := batch_id)) OVER (PARTITION BY conversion_id) AS newest FROM sent
  WHERE conversion_id NOT IN (SELECT e.conversion_id FROM entries e JOIN runs r USING (run_id)
                              WHERE r.failed_batches = 0 AND e.conversion_id IS NOT NULL))
SELECT batch_id, conversion_id, session_id, element ->> 'timestamp' AS timestamp, element ->> 'channel_label' AS channel_label,
       (element ->> 'holder_engagement')::BIGINT AS holder_engagement, (element ->> 'closer_engagement')::BIGINT AS closer_engagement,
       (element ->> 'conversion')::BIGINT AS conversion, (element ->> 'impression_interaction')::BIGINT AS impression_interaction
FROM due WHERE newest.b = batch_id"""

SENT_VS_SCORED_JOURNEYS_SQL = f"""WITH {_OUTCOMES}, {_SENT},
sides AS (
  SELECT DISTINCT batch_id, conversion_id, session_id, 1 AS sent, 0 AS scored FROM sent
  WHERE batch_id IN (SELECT batch_id FROM judged WHERE outcome = 'ok')
  UNION ALL
  SELECT DISTINCT batch_id, conversion_id, session_id, 0, 1 FROM entries WHERE batch_id IN (SELECT batch_id FROM readable)),
sessions AS (
  SELECT batch_id, conversion_id, session_id, sum(sent) AS sent, sum(scored) AS scored FROM sides
  WHERE conversion_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL)
SELECT s.batch_id, s.conversion_id, any_value(r.run_id) AS run_id, sum(s.sent)::BIGINT AS sent, sum(s.scored)::BIGINT AS scored,
       count(*) FILTER (WHERE s.scored = 0) AS missing, count(*) FILTER (WHERE s.sent = 0) AS unsent
FROM sessions s JOIN readable r USING (batch_id) GROUP BY s.batch_id, s.conversion_id HAVING missing + unsent > 0"""

SCORED_CREDIT_DRIFT_SQL = f"""WITH {_OUTCOMES},
times AS (
  SELECT run_id, min(moment) AS moment FROM (SELECT run_id, requested_at AS moment FROM scorer_responses
                                     UNION ALL SELECT run_id, scored_at FROM scorer_rechecks) GROUP BY run_id),
shares AS (
  SELECT conversion_id, run_id, session_id, sum(coalesce(ihc, 0)) AS share
  FROM (SELECT run_id, conversion_id, session_id, ihc FROM entries
        UNION ALL SELECT run_id, conversion_id, session_id, ihc FROM scorer_rechecks)
  WHERE conversion_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL),
own_runs AS (
  SELECT conversion_id, run_id, row_number() OVER (PARTITION BY conversion_id ORDER BY moment, run_id) AS step,
         count(*) OVER (PARTITION BY conversion_id) AS runs
  FROM (SELECT DISTINCT conversion_id, run_id FROM shares) JOIN times USING (run_id)),
grid AS (
  SELECT r.conversion_id, r.runs, r.step, k.session_id, coalesce(s.share, 0) AS share, s.share IS NOT NULL AS present
  FROM own_runs r JOIN (SELECT DISTINCT conversion_id, session_id FROM shares) k USING (conversion_id)
  LEFT JOIN shares s ON s.conversion_id = r.conversion_id AND s.run_id = r.run_id AND s.session_id = k.session_id),
moves AS (
  SELECT b.conversion_id, b.runs, b.step AS later, a.step AS earlier, sum(abs(b.share - a.share)) / 2 AS move
  FROM grid a JOIN grid b ON a.conversion_id = b.conversion_id AND a.session_id = b.session_id AND a.step < b.step GROUP BY ALL)
SELECT m.conversion_id, m.runs, max(move) FILTER (WHERE later = earlier + 1) AS max_move,
       max(move) FILTER (WHERE earlier = 1 AND later = m.runs) AS net_move, any_value(g.same) AS same_sessions
FROM moves m JOIN (SELECT conversion_id, bool_and(present) AS same FROM grid GROUP BY conversion_id) g USING (conversion_id)
GROUP BY m.conversion_id, m.runs"""

SCORING_BACKLOG_SQL = f"""WITH RECURSIVE {_CURRENT}, {_PAIRS},
own AS (SELECT conv_id, count(*) AS sessions, list(session_id ORDER BY session_id) AS ids FROM journeys GROUP BY conv_id),
stored AS (SELECT conv_id, sum(ihc) AS total, list(session_id ORDER BY session_id) AS ids FROM attribution_customer_journey GROUP BY conv_id),
due AS (
  SELECT o.conv_id AS conversion_id, o.sessions,
         CASE WHEN s.conv_id IS NULL THEN 'new' WHEN s.ids <> o.ids THEN 'changed' WHEN abs(s.total - 1) > 1e-6 THEN 'invalid' END AS reason
  FROM own o LEFT JOIN stored s USING (conv_id)),
line AS (SELECT *, row_number() OVER (ORDER BY conversion_id) AS place FROM due WHERE reason IS NOT NULL AND sessions <= 200),
packed AS (
  SELECT place, conversion_id, 0 AS batch_no, 1 AS journeys, sessions AS filled FROM line WHERE place = 1
  UNION ALL
  SELECT n.place, n.conversion_id, p.batch_no + CASE WHEN fits THEN 0 ELSE 1 END,
         CASE WHEN fits THEN p.journeys + 1 ELSE 1 END, CASE WHEN fits THEN p.filled + n.sessions ELSE n.sessions END
  FROM (SELECT p.*, l.sessions AS following, p.journeys < 100 AND p.filled + l.sessions <= 200 AS fits
        FROM packed p JOIN line l ON l.place = p.place + 1) p JOIN line n ON n.place = p.place + 1)
SELECT conversion_id, reason, sessions, p.batch_no::BIGINT AS batch_no
FROM due LEFT JOIN packed p USING (conversion_id) WHERE reason IS NOT NULL"""

SCORED_REPORT_ON_KEPT_STORE_SQL = f"""WITH {_CURRENT}, {_PAIRS}, {_EQUAL}, {_OUTCOMES}, {_LATEST_SCORED},
replayed AS (
  SELECT * FROM equal WHERE conv_id NOT IN (SELECT conv_id FROM scored)
  UNION ALL SELECT conv_id, session_id, ihc FROM scored),
wrong AS (SELECT conv_id FROM replayed GROUP BY conv_id HAVING abs(sum(ihc) - 1) > 1e-6),
store AS (
  SELECT * FROM replayed WHERE NOT EXISTS (FROM wrong)
  UNION ALL SELECT * FROM equal WHERE EXISTS (FROM wrong)), {_REPORT.replace("attribution_customer_journey", "store")}
SELECT channel_name, date, cost, ihc, ihc_revenue, {_RATIOS} FROM report"""


def _equal_report(loaded: str) -> str:
    """The report after an equal split of the records that meet the condition ``loaded``."""
    sql = f"WITH {_CURRENT}, {_PAIRS}, {_EQUAL}, {_REPORT.replace('attribution_customer_journey', 'equal')} SELECT * FROM report"
    for table in ("session_sources", "conversions", "session_costs"):
        sql = sql.replace(f"FROM {table})", f"FROM {table} WHERE {loaded})")
    return sql


_APART = " OR ".join(f"abs(n.{m} - o.{m}) > 1e-9 * greatest(abs(n.{m}), abs(o.{m}))" for m in ("cost", "ihc", "ihc_revenue"))

INCREMENTAL_REPORT_REFRESH_SQL = f"""WITH
old AS ({_equal_report("loaded_at <= TIMESTAMPTZ '2026-05-25 00:00:00+00'")}),
new AS ({_equal_report("true")})
SELECT * FROM (
  SELECT CASE WHEN n.date IS NULL THEN o.channel_name ELSE n.channel_name END AS channel_name, coalesce(n.date, o.date) AS date,
         CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed' WHEN {_APART} THEN 'changed' END AS change,
         o.cost AS old_cost, n.cost AS new_cost, o.ihc AS old_ihc, n.ihc AS new_ihc,
         o.ihc_revenue AS old_ihc_revenue, n.ihc_revenue AS new_ihc_revenue
  FROM old o FULL JOIN new n ON o.channel_name IS NOT DISTINCT FROM n.channel_name AND o.date = n.date)
WHERE change IS NOT NULL"""

ACQUISITION_COHORTS_SQL = f"""WITH {_CURRENT},
won AS (
  SELECT user_id, channel_name, event_ts FROM cur_sessions WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts, session_id) = 1)
SELECT channel_name, strftime(event_ts, '%Y-%m') AS month, count(*) AS visitors,
       count(*) FILTER (WHERE b.orders > 0) AS buyers, coalesce(sum(b.orders), 0)::BIGINT AS orders,
       coalesce(sum(b.revenue), 0.0) AS revenue, coalesce(sum(k.cost), 0.0) AS cost
FROM won
LEFT JOIN (SELECT c.user_id, count(*) AS orders, sum(c.revenue) AS revenue FROM cur_conversions c JOIN won w
           ON w.user_id = c.user_id AND c.conv_ts > w.event_ts GROUP BY c.user_id) b USING (user_id)
LEFT JOIN (SELECT user_id, sum(cost) AS cost FROM cur_sessions JOIN cur_costs USING (session_id) GROUP BY user_id) k USING (user_id)
GROUP BY ALL"""

REVENUE_RECONCILIATION_SQL = f"""WITH {_CURRENT}, {_PAIRS},
orders AS (
  SELECT c.conv_date, coalesce(c.revenue, 0.0) AS revenue,
         (SELECT count(*) FROM attribution_customer_journey a WHERE a.conv_id = c.conv_id) AS stored,
         coalesce((SELECT sum(ihc) FROM attribution_customer_journey a JOIN cur_sessions s USING (session_id) WHERE a.conv_id = c.conv_id), 0.0) AS share,
         c.conv_id IN (SELECT conv_id FROM journeys) AS journey,
         c.conv_id IN (SELECT conv_id FROM attribution_customer_journey a ANTI JOIN cur_sessions s USING (session_id)) AS lost
  FROM cur_conversions c)
SELECT conv_date, CASE WHEN abs(share - 1) <= 1e-6 THEN 'credited' WHEN stored = 0 AND NOT journey THEN 'no_journey'
                       WHEN stored = 0 THEN 'not_scored' WHEN lost THEN 'lost_session' ELSE 'wrong_sum' END AS status,
       count(*) AS orders, sum(revenue) AS revenue, sum(share * revenue) AS credited_revenue
FROM orders GROUP BY ALL"""

DUPLICATE_SESSIONS_SQL = f"""WITH {_CURRENT},
copies AS (
  SELECT a.session_id, min(b.session_id) AS kept_session_id, count(*) AS copies
  FROM cur_sessions a JOIN cur_sessions b
    ON a.user_id = b.user_id AND a.event_ts = b.event_ts AND a.channel_name IS NOT DISTINCT FROM b.channel_name
  GROUP BY a.session_id HAVING count(*) > 1)
SELECT c.*, coalesce(k.cost, 0.0) AS cost FROM copies c LEFT JOIN cur_costs k USING (session_id)"""

BY_JOB = {
    "last_touch_report": LAST_TOUCH_REPORT_SQL,
    "session_equal_credit": SESSION_EQUAL_CREDIT_SQL,
    "channel_totals": CHANNEL_TOTALS_SQL,
    "daily_totals": DAILY_TOTALS_SQL,
    "top_channel_days_by_roas": TOP_CHANNEL_DAYS_BY_ROAS_SQL,
    "unattributed_conversions": UNATTRIBUTED_CONVERSIONS_SQL,
    "unattributed_revenue_by_day": UNATTRIBUTED_REVENUE_BY_DAY_SQL,
    "uncredited_spend": UNCREDITED_SPEND_SQL,
    "journey_length_distribution": JOURNEY_LENGTH_DISTRIBUTION_SQL,
    "channel_path_frequencies": CHANNEL_PATH_FREQUENCIES_SQL,
    "time_to_conversion": TIME_TO_CONVERSION_SQL,
    "shared_sessions": SHARED_SESSIONS_SQL,
    "last_touch_ties": LAST_TOUCH_TIES_SQL,
    "attribution_diff": ATTRIBUTION_DIFF_SQL,
    "late_cost_restatements": LATE_COST_RESTATEMENTS_SQL,
    "late_arriving_sessions": LATE_ARRIVING_SESSIONS_SQL,
    "report_as_of_load_time": REPORT_AS_OF_LOAD_TIME_SQL,
    "top_users_by_sessions": TOP_USERS_BY_SESSIONS_SQL,
    "quarantine_bad_rows": QUARANTINE_BAD_ROWS_SQL,
    "constraint_violations": CONSTRAINT_VIOLATIONS_SQL,
    "orphan_cost_rows": ORPHAN_COST_ROWS_SQL,
    "orphan_credit_rows": ORPHAN_CREDIT_ROWS_SQL,
    "scored_report_on_kept_store": SCORED_REPORT_ON_KEPT_STORE_SQL,
    "incremental_report_refresh": INCREMENTAL_REPORT_REFRESH_SQL,
    "acquisition_cohorts": ACQUISITION_COHORTS_SQL,
    "revenue_reconciliation": REVENUE_RECONCILIATION_SQL,
    "duplicate_sessions": DUPLICATE_SESSIONS_SQL,
}

# Orders whose merged credit would not sum to 1: a whole run must refuse to publish.
VIOLATIONS_AFTER_RUN_SQL = f"""WITH {_CURRENT}, {_PAIRS}, {_RUN}
SELECT conv_id FROM merged GROUP BY conv_id HAVING abs(sum(ihc) - 1) > 1e-6"""


def windowed(sql: str, start: str | None = None, end: str | None = None) -> str:
    """``sql`` with journeys limited to orders whose instant lies in ``[start, end)``."""
    cond = "c.conv_ts IS NOT NULL"
    if start:
        cond += f" AND c.conv_ts >= TIMESTAMP '{start}'"
    if end:
        cond += f" AND c.conv_ts < TIMESTAMP '{end}'"
    return sql.replace("WHERE c.conv_ts IS NOT NULL", f"WHERE {cond}")
