"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each constant reads the same tables, registered as views under their table
names, and returns the same rows as the job of the same name.  The test
suite runs both and compares them.  Jobs whose result is random (the forest),
approximate, iterative (PageRank, components) or defined over JSON parsing
rules DuckDB does not share are tested by other means.
"""

# Strict ISO-8601 event time -> naive UTC timestamp (null otherwise).
_TS = r"""CASE WHEN regexp_full_match(event_time,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
  THEN CASE
    WHEN NOT regexp_matches(event_time, '[+-][0-9]{2}:[0-9]{2}$')
      THEN TRY_CAST(regexp_extract(event_time, '^([^Z+]*[0-9])Z?$', 1) AS TIMESTAMP)
    WHEN CAST(substr(event_time, -5, 2) AS INTEGER) < 24 AND CAST(substr(event_time, -2, 2) AS INTEGER) < 60
      THEN CASE WHEN substr(event_time, -6, 1) = '+'
             THEN TRY_CAST(left(event_time, length(event_time) - 6) AS TIMESTAMP)
                  - to_hours(CAST(substr(event_time, -5, 2) AS INTEGER))
                  - to_minutes(CAST(substr(event_time, -2, 2) AS INTEGER))
             ELSE TRY_CAST(left(event_time, length(event_time) - 6) AS TIMESTAMP)
                  + to_hours(CAST(substr(event_time, -5, 2) AS INTEGER))
                  + to_minutes(CAST(substr(event_time, -2, 2) AS INTEGER)) END
    END END"""

_SEVERITY_SCORE = r"""CASE lower(severity) WHEN 'low' THEN 0.25 WHEN 'medium' THEN 0.5
  WHEN 'high' THEN 0.75 WHEN 'critical' THEN 1.0
  ELSE CASE WHEN regexp_full_match(lower(severity), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(severity AS DOUBLE) / 10.0 END END"""

# The whole-store batch and its features.
_FEATURES = f"""
parsed AS (SELECT *, {_TS} AS ts FROM event_store),
batch AS (SELECT * FROM parsed WHERE ts IS NOT NULL),
freq AS (SELECT event_type, count(*) AS n FROM batch WHERE event_type IS NOT NULL GROUP BY event_type),
tot AS (SELECT CAST(sum(n) AS DOUBLE) AS t FROM freq),
inst AS (SELECT ts, count(DISTINCT resource_arn) AS rc, count(DISTINCT source) AS ms FROM batch GROUP BY ts),
feat AS (
  SELECT b.*, hour(b.ts) AS hour, isodow(b.ts) - 1 AS day_of_week,
         {_SEVERITY_SCORE} AS severity_score,
         1.0 - coalesce(CAST(f.n AS DOUBLE) / tot.t, 0.0) AS event_rarity,
         i.rc AS resource_count, i.ms AS multi_source,
         CAST(i.rc + 2 * i.ms AS DOUBLE) / 3.0 AS scope
  FROM batch b LEFT JOIN freq f ON b.event_type = f.event_type
  CROSS JOIN tot JOIN inst i ON b.ts = i.ts),
standin AS (
  SELECT id, ts AS event_time, source, lower(severity) AS severity, event_type, resource_arn, account_id,
         description, raw_json, severity_score, event_rarity, scope,
         CAST((id * 7) % 20 - 2 AS DOUBLE) / 16.0 AS anomaly_score,
         CASE WHEN CAST((id * 7) % 20 - 2 AS DOUBLE) / 16.0 < 0 THEN 1 ELSE 0 END AS is_anomaly
  FROM feat),
scored AS (
  SELECT *, CASE WHEN severity_score IS NOT NULL THEN
              least(greatest(40.0 * severity_score + 30.0 * is_anomaly + 20.0 * event_rarity + 10.0 * scope, 0.0), 100.0)
            END AS risk_score
  FROM standin),
incidents AS (
  SELECT id, event_time, source, severity, event_type, description, resource_arn, risk_score, anomaly_score, raw_json
  FROM scored WHERE risk_score >= 60),
triaged AS (
  SELECT id, event_time, source, severity, event_type, description, resource_arn, risk_score, anomaly_score, raw_json
  FROM (SELECT *, row_number() OVER (PARTITION BY resource_arn, event_type
                                     ORDER BY risk_score DESC, event_time DESC, id) AS rn
        FROM incidents
        WHERE (risk_score >= 100 OR lower(severity) = 'critical')
          AND (contains(lower(resource_arn), 'eks') OR contains(lower(resource_arn), 's3')
               OR contains(lower(resource_arn), 'ec2') OR contains(lower(resource_arn), 'iam')))
  WHERE rn = 1)
"""

COUNT_BY_SOURCE_SEVERITY = """
SELECT source, severity, count(*) AS n FROM event_store GROUP BY source, severity
"""

EVENT_TYPE_FREQUENCY = f"""
WITH {_FEATURES}
SELECT event_type, n, CAST(n AS DOUBLE) / tot.t AS share FROM freq CROSS JOIN tot
"""

EVENT_FEATURES = f"""
WITH {_FEATURES}
SELECT id, ts AS event_time, hour, day_of_week, severity_score, event_rarity, resource_count,
       multi_source, scope FROM feat
"""

SCORES_STANDIN = f"""
WITH {_FEATURES}
SELECT id, event_time, source, severity, event_type, resource_arn, account_id, severity_score,
       event_rarity, scope, anomaly_score, is_anomaly, risk_score FROM scored
"""

INCIDENTS_STANDIN = f"""
WITH {_FEATURES}
SELECT * FROM incidents
"""

RISK_TIERS = f"""
WITH {_FEATURES}
SELECT id, risk_score,
       CASE WHEN risk_score >= 100 THEN 'Critical' WHEN risk_score >= 70 THEN 'High'
            WHEN risk_score >= 40 THEN 'Medium' WHEN risk_score IS NOT NULL THEN 'Low' END AS tier,
       CASE WHEN risk_score >= 100 THEN 'Auto-remediation + JIRA P0 ticket'
            WHEN risk_score >= 70 THEN 'JIRA ticket + Slack notification'
            WHEN risk_score >= 40 THEN 'Dashboard alert'
            WHEN risk_score IS NOT NULL THEN 'Log for review' END AS action
FROM scored
"""

DAILY_TIER_COUNTS = f"""
WITH {_FEATURES}
SELECT CAST(event_time AS DATE) AS day, source,
       CASE WHEN risk_score >= 100 THEN 'Critical' WHEN risk_score >= 70 THEN 'High'
            WHEN risk_score >= 40 THEN 'Medium' WHEN risk_score IS NOT NULL THEN 'Low' END AS tier,
       count(*) AS n
FROM scored GROUP BY ALL
"""

ACCOUNT_RISK_SUMMARY = f"""
WITH {_FEATURES}
SELECT account_id, count(*) AS n_events, count(*) FILTER (WHERE risk_score >= 60) AS n_incidents,
       max(risk_score) AS max_risk, count(DISTINCT resource_arn) AS n_resources
FROM scored GROUP BY account_id
"""

ADAPTIVE_THRESHOLDS = f"""
WITH {_FEATURES},
days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM scored)
SELECT d.day, count(s.risk_score) AS n,
       quantile_cont(s.risk_score, 0.9) AS p90, quantile_cont(s.risk_score, 0.99) AS p99
FROM days d LEFT JOIN scored s
  ON s.risk_score IS NOT NULL
 AND CAST(s.event_time AS DATE) >= d.day - 7 AND CAST(s.event_time AS DATE) <= d.day - 1
GROUP BY d.day
"""

TRIAGE_INCIDENTS = f"""
WITH {_FEATURES}
SELECT * FROM triaged
"""

REMEDIATION_PATTERNS = f"""
WITH {_FEATURES}
SELECT id AS incident_id,
       CASE WHEN contains(lower(resource_arn), 'iam') THEN 'iam' WHEN contains(lower(resource_arn), 's3') THEN 's3'
            WHEN contains(lower(resource_arn), 'ec2') THEN 'ec2' WHEN contains(lower(resource_arn), 'eks') THEN 'eks' END AS service,
       CASE WHEN contains(lower(resource_arn), 'iam') THEN 'Overprivileged role'
            WHEN contains(lower(resource_arn), 's3') THEN 'Public bucket'
            WHEN contains(lower(resource_arn), 'ec2') THEN 'Open security group'
            WHEN contains(lower(resource_arn), 'eks') THEN 'Public cluster endpoint' END AS issue,
       CASE WHEN contains(lower(resource_arn), 'iam') THEN 'Least-privilege policy attachment'
            WHEN contains(lower(resource_arn), 's3') THEN 'public_access_block configuration'
            WHEN contains(lower(resource_arn), 'ec2') THEN 'CIDR restriction + port filtering'
            WHEN contains(lower(resource_arn), 'eks') THEN 'Private endpoint + authorized networks' END AS fix
FROM triaged
"""

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_SPLIT = f"""
split AS (
  SELECT response_id, incident_id, received_at, response, s, strpos(s, chr(10) || chr(10)) AS p
  FROM (SELECT *, trim(response, {_WS}) AS s FROM remediation_responses)),
parts AS (
  SELECT response_id, incident_id, received_at, response,
         CASE WHEN p > 0 THEN trim(substr(s, 1, p - 1), {_WS}) ELSE s END AS description,
         CASE WHEN response IS NULL THEN NULL WHEN p > 0 THEN trim(substr(s, p + 2), {_WS}) ELSE '' END AS code
  FROM split)
"""

SPLIT_REMEDIATION_RESPONSES = f"""
WITH {_SPLIT}
SELECT response_id, incident_id, description, code FROM parts
"""

REMEDIATION_COVERAGE = f"""
WITH {_FEATURES}, {_SPLIT},
latest AS (
  SELECT incident_id, arg_max(code, {{'t': received_at, 'r': response_id}}) AS code
  FROM parts WHERE response IS NOT NULL GROUP BY incident_id),
counts AS (
  SELECT incident_id, count(*) AS n, count(response) AS nn FROM remediation_responses GROUP BY incident_id)
SELECT t.id AS incident_id, coalesce(c.n, 0) AS n_responses,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.nn = 0 THEN 'failed'
            WHEN l.code = '' THEN 'no_code' ELSE 'ready' END AS status
FROM triaged t LEFT JOIN counts c ON c.incident_id = t.id LEFT JOIN latest l ON l.incident_id = t.id
"""

REMEDIATION_BUNDLE = f"""
WITH {_FEATURES}, {_SPLIT},
latest AS (
  SELECT incident_id, arg_max({{'d': description, 'c': code}}, {{'t': received_at, 'r': response_id}}) AS dc
  FROM parts WHERE response IS NOT NULL GROUP BY incident_id),
blocks AS (
  SELECT t.id, t.risk_score, t.event_time,
         '# Description for Incident ID ' || CAST(t.id AS VARCHAR) || ':' || chr(10)
         || array_to_string(list_transform(string_split(l.dc.d, chr(10)), lambda x: '# ' || x || chr(10)), '')
         || chr(10) || l.dc.c || chr(10) AS block
  FROM triaged t JOIN latest l ON l.incident_id = t.id)
SELECT id AS incident_id,
       CAST(row_number() OVER (ORDER BY risk_score DESC, event_time DESC, id) AS INTEGER) AS rank, block
FROM blocks
"""

APPLY_RETENTION = f"""
WITH parsed AS (SELECT *, {_TS} AS ts FROM event_store)
SELECT id, event_time, source, severity, event_type, description, resource_arn, account_id, region,
       raw_json, anomaly_score, processed
FROM parsed
WHERE ts IS NULL OR ts >= TIMESTAMP '2024-04-01' - INTERVAL 30 DAY
"""

TYPED_EVENT_STORE = f"""
WITH parsed AS (SELECT *, {_TS} AS ts FROM event_store)
SELECT id, ts AS event_time, source, severity, event_type, description, resource_arn, account_id, region,
       raw_json, anomaly_score, processed, CAST(ts AS DATE) AS event_date
FROM parsed WHERE ts IS NOT NULL
"""

_GRAPH = """
gev AS (SELECT * FROM event_store WHERE severity = 'critical' OR anomaly_score < -0.1),
vertices AS (
  SELECT DISTINCT 'principal:' || account_id AS vertex_id, 'Principal' AS label, NULL::BIGINT AS event_id,
         NULL::VARCHAR AS timestamp, NULL::VARCHAR AS source, NULL::VARCHAR AS severity,
         NULL::VARCHAR AS event_type, NULL::VARCHAR AS description, NULL::DOUBLE AS anomaly_score
  FROM gev WHERE account_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'resource:' || resource_arn, 'Resource', NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM gev WHERE resource_arn IS NOT NULL
  UNION ALL
  SELECT 'event:' || CAST(id AS VARCHAR), 'Event', id, event_time, source, severity, event_type,
         description, anomaly_score FROM gev),
edges AS (
  SELECT 'principal:' || account_id AS src, 'event:' || CAST(id AS VARCHAR) AS dst, 'PERFORMS' AS label
  FROM gev WHERE account_id IS NOT NULL
  UNION ALL
  SELECT 'event:' || CAST(id AS VARCHAR), 'resource:' || resource_arn, 'AFFECTS'
  FROM gev WHERE resource_arn IS NOT NULL),
reach AS (
  SELECT gev.account_id, gev.resource_arn, count(DISTINCT gev.id) AS n_events
  FROM gev WHERE account_id IS NOT NULL AND resource_arn IS NOT NULL
    AND account_id <> 'unknown' AND resource_arn <> 'unknown'
  GROUP BY gev.account_id, gev.resource_arn)
"""

GRAPH_VERTICES = f"""
WITH {_GRAPH}
SELECT * FROM vertices
"""

GRAPH_EDGES = f"""
WITH {_GRAPH}
SELECT * FROM edges
"""

LOAD_EVENT_GRAPH = f"""
WITH {_GRAPH}
SELECT 'vertex' AS kind, label, count(*) AS n FROM vertices GROUP BY label
UNION ALL
SELECT 'edge', label, count(*) FROM edges GROUP BY label
"""

BLAST_RADIUS = f"""
WITH {_GRAPH}
SELECT * FROM reach
"""

ATTACK_PATHS = f"""
WITH RECURSIVE {_GRAPH},
seeds AS (
  SELECT DISTINCT resource_arn AS seed FROM gev
  WHERE lower(severity) = 'critical'
    AND (contains(lower(resource_arn), 'eks') OR contains(lower(resource_arn), 's3')
         OR contains(lower(resource_arn), 'ec2') OR contains(lower(resource_arn), 'iam'))
    AND resource_arn IN (SELECT resource_arn FROM reach)),
adj AS (
  SELECT DISTINCT a.resource_arn AS r1, b.resource_arn AS r2
  FROM reach a JOIN reach b ON a.account_id = b.account_id),
walk(seed, resource_arn, hops) AS (
  SELECT seed, seed, 0 FROM seeds
  UNION
  SELECT w.seed, adj.r2, w.hops + 1 FROM walk w JOIN adj ON adj.r1 = w.resource_arn WHERE w.hops < 3)
SELECT seed, resource_arn, CAST(min(hops) AS INTEGER) AS hops
FROM walk WHERE resource_arn <> seed GROUP BY seed, resource_arn
"""

_CANON = """
clean AS (
  SELECT *, upper(trim(link_type)) AS lt FROM resource_links
  WHERE dst_arn IS NOT NULL AND src_arn <> dst_arn),
canon AS (
  SELECT src_arn, lt AS link_type, dst_arn,
         arg_max(src_kind, {'t': observed_at, 'l': link_id}) FILTER (WHERE src_kind IS NOT NULL) AS src_kind,
         arg_max(dst_kind, {'t': observed_at, 'l': link_id}) FILTER (WHERE dst_kind IS NOT NULL) AS dst_kind,
         count(*) AS n_observed, timezone('UTC', min(observed_at)) AS first_seen,
         timezone('UTC', max(observed_at)) AS last_seen
  FROM clean GROUP BY src_arn, lt, dst_arn)
"""

CANONICAL_RESOURCE_LINKS = f"""
WITH {_CANON}
SELECT * FROM canon
"""

TYPED_PATH_PATTERNS = f"""
WITH {_CANON}
SELECT DISTINCT 'lateral_movement' AS pattern, a.src_arn AS start_arn, a.dst_arn AS mid_arn, b.dst_arn AS end_arn
FROM canon a JOIN canon b ON a.dst_arn = b.src_arn
WHERE a.src_kind = 'ec2' AND a.link_type = 'CONNECTS' AND a.dst_kind = 'rds'
  AND b.link_type = 'ACCESSIBLE_BY' AND b.dst_kind = 'iam_role'
UNION
SELECT DISTINCT 'privilege_escalation', a.src_arn, a.dst_arn, b.dst_arn
FROM canon a JOIN canon b ON a.dst_arn = b.src_arn
WHERE a.src_kind = 'iam_user' AND a.link_type = 'ASSUMED_ROLE' AND a.dst_kind = 'iam_role'
  AND b.link_type = 'POLICY' AND b.dst_kind = 'admin_policy'
"""

PRIVILEGE_REACH = f"""
WITH RECURSIVE {_CANON},
ar AS (SELECT src_arn, dst_arn, src_kind FROM canon WHERE link_type = 'ASSUMED_ROLE'),
walk(user_arn, node, hops) AS (
  SELECT src_arn, dst_arn, 1 FROM ar WHERE src_kind = 'iam_user'
  UNION
  SELECT w.user_arn, ar.dst_arn, w.hops + 1 FROM walk w JOIN ar ON ar.src_arn = w.node WHERE w.hops < 3)
SELECT w.user_arn, p.dst_arn AS policy_arn, CAST(min(w.hops + 1) AS INTEGER) AS hops
FROM walk w JOIN canon p ON p.src_arn = w.node AND p.link_type = 'POLICY' AND p.dst_kind = 'admin_policy'
GROUP BY w.user_arn, p.dst_arn
"""

# Query name -> reference SQL.
REFERENCE_SQL = {
    "count_by_source_severity": COUNT_BY_SOURCE_SEVERITY,
    "event_type_frequency": EVENT_TYPE_FREQUENCY,
    "event_features": EVENT_FEATURES,
    "scores_standin": SCORES_STANDIN,
    "incidents_standin": INCIDENTS_STANDIN,
    "risk_tiers": RISK_TIERS,
    "daily_tier_counts": DAILY_TIER_COUNTS,
    "account_risk_summary": ACCOUNT_RISK_SUMMARY,
    "adaptive_thresholds": ADAPTIVE_THRESHOLDS,
    "triage_incidents": TRIAGE_INCIDENTS,
    "remediation_patterns": REMEDIATION_PATTERNS,
    "split_remediation_responses": SPLIT_REMEDIATION_RESPONSES,
    "remediation_coverage": REMEDIATION_COVERAGE,
    "remediation_bundle": REMEDIATION_BUNDLE,
    "apply_retention": APPLY_RETENTION,
    "typed_event_store": TYPED_EVENT_STORE,
}
