"""Reference SQL (DuckDB dialect) for the change-log jobs.

Each constant states, in plain SQL over the input tables registered as views
under their own names, what one job returns. They are an independent second
formulation used by the tests; the jobs themselves never run them.
"""

# DuckDB: every message of the three captured topics with its outcome, reject
# reason, key, parsed payload and normalized change metadata.
CLASSIFIED_MESSAGES_SQL = """
SELECT *,
  CASE WHEN value IS NULL OR octet_length(value) = 0 OR json_type(j) = 'NULL' THEN 'tombstone'
       WHEN reason IS NOT NULL THEN 'rejected' ELSE 'staged' END AS outcome,
  CASE WHEN reason IS NULL AND json_type(j) = 'OBJECT' THEN json_extract_string(j, '$.' || key_field) END AS id,
  CASE WHEN json_extract_string(j, '$.__op') IS NULL AND json_extract_string(j, '$.__deleted') = 'true' THEN 'DELETE'
       WHEN json_extract_string(j, '$.__op') IN ('c', 'INSERT') THEN 'INSERT'
       WHEN json_extract_string(j, '$.__op') IN ('u', 'UPDATE') THEN 'UPDATE'
       WHEN json_extract_string(j, '$.__op') IN ('d', 'DELETE') THEN 'DELETE'
       WHEN json_extract_string(j, '$.__op') IN ('r', 'SNAPSHOT') THEN 'SNAPSHOT'
       ELSE 'INSERT' END AS cdc_op,
  CASE WHEN json_type(j, '$.__source_ts_ms') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.__source_ts_ms') AS BIGINT) END AS ts_ms
FROM (
  SELECT *,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
         WHEN txt IS NULL THEN 'invalid_utf8'
         WHEN j IS NULL THEN 'invalid_json'
         WHEN json_type(j) = 'NULL' THEN NULL
         WHEN json_type(j) = 'OBJECT' AND len(json_keys(j)) <> len(list_distinct(json_keys(j))) THEN 'invalid_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(j, '$.' || key_field), '') <> 'VARCHAR' THEN 'missing_key'
    END AS reason
  FROM (
    SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CAST(txt AS JSON) END AS j
    FROM (
      SELECT topic, "partition", "offset", "timestamp", value,
        'CDC_STAGING.' || upper(string_split(topic, '.')[-1]) AS staging_table,
        CASE topic WHEN 'cdc.public.claims' THEN 'claim_id' WHEN 'cdc.public.members' THEN 'member_id'
                   ELSE 'provider_npi' END AS key_field,
        try(decode(value)) AS txt
      FROM change_messages
      WHERE topic IN ('cdc.public.claims', 'cdc.public.members', 'cdc.public.providers')
    )
  )
)
"""

# DuckDB: good change events (one row per message copy) with source time.
CHANGE_EVENTS_SQL = f"""
SELECT *, make_timestamp(ts_ms * 1000) AS captured_at
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE outcome = 'staged'
"""

# DuckDB: newest event per (topic, id) by source time, offset, partition.
LATEST_EVENTS_SQL = f"""
SELECT * FROM ({CHANGE_EVENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY topic, id
  ORDER BY coalesce(ts_ms, -9223372036854775807) DESC, "offset" DESC, "partition" DESC) = 1
"""

# DuckDB: typed current state of every claim, deletes included.
CURRENT_CLAIM_STATE_SQL = f"""
SELECT id AS claim_id,
  json_extract_string(j, '$.member_id') AS member_id,
  json_extract_string(j, '$.provider_npi') AS provider_npi,
  CAST(try_strptime(json_extract_string(j, '$.service_date'), '%Y-%m-%d') AS DATE) AS service_date,
  TRY_CAST(json_extract_string(j, '$.billed_amount') AS DECIMAL(18,2)) AS billed_amount,
  TRY_CAST(json_extract_string(j, '$.paid_amount') AS DECIMAL(18,2)) AS paid_amount,
  json_extract_string(j, '$.claim_status') AS claim_status,
  json_extract_string(j, '$.claim_type') AS claim_type,
  cdc_op, captured_at, cdc_op = 'DELETE' AS _deleted
FROM ({LATEST_EVENTS_SQL}) WHERE topic = 'cdc.public.claims'
"""

# DuckDB: typed current state of every member, deletes included.
MEMBER_CURRENT_STATE_SQL = f"""
SELECT id AS member_id,
  json_extract_string(j, '$.first_name') AS first_name,
  json_extract_string(j, '$.last_name') AS last_name,
  CAST(try_strptime(json_extract_string(j, '$.dob'), '%Y-%m-%d') AS DATE) AS dob,
  json_extract_string(j, '$.gender') AS gender,
  json_extract_string(j, '$.state') AS state,
  json_extract_string(j, '$.plan_id') AS plan_id,
  CAST(try_strptime(json_extract_string(j, '$.effective_date'), '%Y-%m-%d') AS DATE) AS effective_date,
  cdc_op, captured_at, cdc_op = 'DELETE' AS _deleted
FROM ({LATEST_EVENTS_SQL}) WHERE topic = 'cdc.public.members'
"""

# DuckDB: typed current state of every provider, deletes included.
PROVIDER_CURRENT_STATE_SQL = f"""
SELECT id AS provider_npi,
  json_extract_string(j, '$.provider_name') AS provider_name,
  json_extract_string(j, '$.specialty') AS specialty,
  json_extract_string(j, '$.network_flag') AS network_flag,
  json_extract_string(j, '$.state') AS state,
  cdc_op, captured_at, cdc_op = 'DELETE' AS _deleted
FROM ({LATEST_EVENTS_SQL}) WHERE topic = 'cdc.public.providers'
"""

# DuckDB: live claims (newest change is not a delete).
LIVE_CLAIMS_SQL = f"SELECT * FROM ({CURRENT_CLAIM_STATE_SQL}) WHERE NOT _deleted"

# DuckDB: the daily claims summary over live claims.
DAILY_CLAIM_SUMMARY_SQL = f"""
SELECT service_date, claim_type, claim_status,
  count(*) AS total_claims,
  CAST(sum(billed_amount) AS DECIMAL(28,2)) AS total_billed,
  CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid,
  CAST(sum(paid_amount) AS DOUBLE) / count(paid_amount) AS avg_paid,
  count(*) FILTER (WHERE claim_status = 'DENIED') AS denied_count,
  round(100.0 * count(*) FILTER (WHERE claim_status = 'DENIED') / count(*), 2) AS denial_rate_pct
FROM ({LIVE_CLAIMS_SQL})
GROUP BY ALL
ORDER BY service_date DESC NULLS LAST, claim_type, claim_status
"""

# DuckDB: daily denial rate per claim type over live claims.
DENIAL_RATE_BY_TYPE_SQL = f"""
SELECT service_date, claim_type, count(*) AS total_claims,
  count(*) FILTER (WHERE claim_status = 'DENIED') AS denied_count,
  round(100.0 * count(*) FILTER (WHERE claim_status = 'DENIED') / count(*), 2) AS denial_rate_pct
FROM ({LIVE_CLAIMS_SQL}) GROUP BY ALL
"""

# DuckDB: denials and paid total per provider over live claims.
DENIAL_RATE_BY_PROVIDER_SQL = f"""
SELECT provider_npi, count(*) AS total_claims,
  count(*) FILTER (WHERE claim_status = 'DENIED') AS denied_count,
  round(100.0 * count(*) FILTER (WHERE claim_status = 'DENIED') / count(*), 2) AS denial_rate_pct,
  CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid
FROM ({LIVE_CLAIMS_SQL}) GROUP BY ALL
"""

# DuckDB: monthly figures per plan over live claims.
PLAN_MONTH_SUMMARY_SQL = f"""
SELECT json_extract_string(j, '$.plan_id') AS plan_id,
  CAST(date_trunc('month', CAST(try_strptime(json_extract_string(j, '$.service_date'), '%Y-%m-%d') AS DATE)) AS DATE)
    AS month,
  count(*) AS total_claims,
  CAST(sum(TRY_CAST(json_extract_string(j, '$.billed_amount') AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_billed,
  CAST(sum(TRY_CAST(json_extract_string(j, '$.paid_amount') AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_paid,
  count(*) FILTER (WHERE json_extract_string(j, '$.claim_status') = 'DENIED') AS denied_count,
  round(100.0 * count(*) FILTER (WHERE json_extract_string(j, '$.claim_status') = 'DENIED') / count(*), 2)
    AS denial_rate_pct
FROM ({LATEST_EVENTS_SQL}) WHERE topic = 'cdc.public.claims' AND cdc_op <> 'DELETE'
GROUP BY ALL
"""

# DuckDB: per-member totals of live claims.
MEMBER_CLAIM_TOTALS_SQL = f"""
SELECT member_id, count(*) AS total_claims,
  CAST(sum(billed_amount) AS DECIMAL(28,2)) AS total_billed,
  CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid,
  min(service_date) AS first_service_date, max(service_date) AS last_service_date
FROM ({LIVE_CLAIMS_SQL}) GROUP BY ALL
"""

# DuckDB: the 20 providers with the highest paid total over live claims.
TOP_PROVIDERS_BY_PAID_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_paid DESC NULLS LAST, provider_npi) AS INTEGER) AS rank,
  provider_npi, total_paid, total_claims
FROM (SELECT provider_npi, CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid, count(*) AS total_claims
      FROM ({LIVE_CLAIMS_SQL}) WHERE provider_npi IS NOT NULL GROUP BY ALL)
ORDER BY rank LIMIT 20
"""

# DuckDB: every claim as of 2024-07-01 00:00:00 UTC.
CLAIM_STATE_AS_OF_SQL = f"""
SELECT id AS claim_id,
  json_extract_string(j, '$.member_id') AS member_id,
  json_extract_string(j, '$.provider_npi') AS provider_npi,
  CAST(try_strptime(json_extract_string(j, '$.service_date'), '%Y-%m-%d') AS DATE) AS service_date,
  TRY_CAST(json_extract_string(j, '$.billed_amount') AS DECIMAL(18,2)) AS billed_amount,
  TRY_CAST(json_extract_string(j, '$.paid_amount') AS DECIMAL(18,2)) AS paid_amount,
  json_extract_string(j, '$.claim_status') AS claim_status,
  json_extract_string(j, '$.claim_type') AS claim_type,
  cdc_op, captured_at, cdc_op = 'DELETE' AS _deleted
FROM ({CHANGE_EVENTS_SQL})
WHERE topic = 'cdc.public.claims' AND captured_at <= TIMESTAMP '2024-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, "offset" DESC, "partition" DESC) = 1
"""

# DuckDB: newest claim events with the later submission_channel field.
PROMOTE_SUBMISSION_CHANNEL_SQL = f"""
SELECT id AS claim_id, cdc_op, captured_at, json_extract_string(j, '$.submission_channel') AS submission_channel
FROM ({LATEST_EVENTS_SQL}) WHERE topic = 'cdc.public.claims'
"""

# DuckDB: provider current state with the network_flag default for omitted fields.
PROVIDER_COLUMN_DEFAULTS_SQL = f"""
SELECT id AS provider_npi,
  json_extract_string(j, '$.provider_name') AS provider_name,
  json_extract_string(j, '$.specialty') AS specialty,
  CASE WHEN json_type(j, '$.network_flag') IS NULL THEN 'IN' ELSE json_extract_string(j, '$.network_flag') END
    AS network_flag,
  json_extract_string(j, '$.state') AS state, cdc_op,
  json_type(j, '$.network_flag') IS NULL AS defaulted
FROM ({LATEST_EVENTS_SQL}) WHERE topic = 'cdc.public.providers'
"""

# DuckDB: claims whose newest event is a delete, with their last known values.
DELETED_CLAIMS_AUDIT_SQL = f"""
WITH ev AS (
  SELECT DISTINCT ON ("partition", "offset") * FROM ({CHANGE_EVENTS_SQL}) WHERE topic = 'cdc.public.claims'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY coalesce(ts_ms, -9223372036854775807) DESC, "offset" DESC, "partition" DESC) AS rn
  FROM ev
), last_other AS (
  SELECT * FROM ranked WHERE cdc_op <> 'DELETE'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1
)
SELECT l.id AS claim_id, l.captured_at AS deleted_at,
  json_extract_string(o.j, '$.member_id') AS member_id,
  json_extract_string(o.j, '$.provider_npi') AS provider_npi,
  CAST(try_strptime(json_extract_string(o.j, '$.service_date'), '%Y-%m-%d') AS DATE) AS service_date,
  TRY_CAST(json_extract_string(o.j, '$.billed_amount') AS DECIMAL(18,2)) AS billed_amount,
  TRY_CAST(json_extract_string(o.j, '$.paid_amount') AS DECIMAL(18,2)) AS paid_amount,
  json_extract_string(o.j, '$.claim_status') AS claim_status,
  json_extract_string(o.j, '$.claim_type') AS claim_type,
  (SELECT count(*) FROM ev d WHERE d.id = l.id AND d.cdc_op = 'DELETE') AS delete_events
FROM ranked l LEFT JOIN last_other o ON o.id = l.id
WHERE l.rn = 1 AND l.cdc_op = 'DELETE'
"""

# DuckDB: claims with a non-delete event after some delete.
REINSERTED_CLAIMS_SQL = f"""
WITH ev AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY coalesce(ts_ms, -9223372036854775807), "offset", "partition") AS pos
  FROM (SELECT DISTINCT ON ("partition", "offset") * FROM ({CHANGE_EVENTS_SQL}) WHERE topic = 'cdc.public.claims')
), per AS (
  SELECT id,
    count(*) FILTER (WHERE cdc_op = 'DELETE') AS delete_events,
    min(pos) FILTER (WHERE cdc_op = 'DELETE') AS first_del,
    max(pos) FILTER (WHERE cdc_op = 'DELETE') AS last_del,
    max(pos) FILTER (WHERE cdc_op <> 'DELETE') AS last_other
  FROM ev GROUP BY id
)
SELECT per.id AS claim_id, delete_events,
  (SELECT make_timestamp(ts_ms * 1000) FROM ev WHERE ev.id = per.id AND ev.pos = per.last_del) AS last_delete_at,
  last_other > last_del AS live
FROM per WHERE last_other > first_del
"""

# DuckDB: live claims with their live member's and provider's attributes.
CLAIMS_ENRICHED_CURRENT_SQL = f"""
SELECT c.claim_id, c.member_id, c.provider_npi, c.service_date, c.claim_status, c.paid_amount,
  m.state AS member_state, m.plan_id AS member_plan_id,
  p.specialty AS provider_specialty, p.network_flag AS provider_network_flag
FROM ({LIVE_CLAIMS_SQL}) c
LEFT JOIN ({MEMBER_CURRENT_STATE_SQL}) m ON m.member_id = c.member_id AND NOT m._deleted
LEFT JOIN ({PROVIDER_CURRENT_STATE_SQL}) p ON p.provider_npi = c.provider_npi AND NOT p._deleted
"""

# DuckDB: live claims by the member's current state.
CLAIMS_BY_MEMBER_STATE_SQL = f"""
SELECT member_state, count(*) AS total_claims, CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid,
  count(*) FILTER (WHERE claim_status = 'DENIED') AS denied_count
FROM ({CLAIMS_ENRICHED_CURRENT_SQL}) GROUP BY ALL
"""

# DuckDB: live claims by the provider's network flag.
PROVIDER_NETWORK_PAID_SQL = f"""
SELECT provider_network_flag AS network_flag, count(*) AS total_claims,
  CAST(sum(paid_amount) AS DECIMAL(28,2)) AS total_paid,
  count(*) FILTER (WHERE claim_status = 'DENIED') AS denied_count
FROM ({CLAIMS_ENRICHED_CURRENT_SQL}) GROUP BY ALL
"""

# DuckDB: denial rate of live claims by the provider's specialty.
PROVIDER_SPECIALTY_DENIALS_SQL = f"""
SELECT provider_specialty AS specialty, count(*) AS total_claims,
  count(*) FILTER (WHERE claim_status = 'DENIED') AS denied_count,
  round(100.0 * count(*) FILTER (WHERE claim_status = 'DENIED') / count(*), 2) AS denial_rate_pct
FROM ({CLAIMS_ENRICHED_CURRENT_SQL}) GROUP BY ALL
"""

# DuckDB: live claims whose member or provider has no live row.
ORPHAN_CLAIM_REFERENCES_SQL = f"""
SELECT claim_id, 'member_id' AS "column", member_id AS value FROM ({LIVE_CLAIMS_SQL}) c
WHERE member_id IS NOT NULL AND member_id NOT IN
  (SELECT member_id FROM ({MEMBER_CURRENT_STATE_SQL}) WHERE NOT _deleted)
UNION ALL
SELECT claim_id, 'provider_npi', provider_npi FROM ({LIVE_CLAIMS_SQL}) c
WHERE provider_npi IS NOT NULL AND provider_npi NOT IN
  (SELECT provider_npi FROM ({PROVIDER_CURRENT_STATE_SQL}) WHERE NOT _deleted)
"""

# DuckDB: change-derived claims against the latest claims extract.
EXTRACT_RECONCILIATION_SQL = f"""
WITH c AS ({CURRENT_CLAIM_STATE_SQL}),
e AS (SELECT * FROM claim_extracts WHERE extract_date = (SELECT max(extract_date) FROM claim_extracts))
SELECT coalesce(c.claim_id, e.claim_id) AS claim_id,
  CASE WHEN c.claim_id IS NULL THEN 'missing_in_cdc'
       WHEN e.claim_id IS NOT NULL AND c._deleted THEN 'deleted_in_cdc'
       WHEN e.claim_id IS NULL AND c._deleted THEN 'deleted_both'
       WHEN e.claim_id IS NULL THEN 'missing_in_extract'
       WHEN c.member_id IS DISTINCT FROM e.member_id OR c.provider_npi IS DISTINCT FROM e.provider_npi
         OR c.service_date IS DISTINCT FROM e.service_date OR c.billed_amount IS DISTINCT FROM e.billed_amount
         OR c.paid_amount IS DISTINCT FROM e.paid_amount OR c.claim_status IS DISTINCT FROM e.claim_status
         OR c.claim_type IS DISTINCT FROM e.claim_type THEN 'mismatch'
       ELSE 'match' END AS status
FROM c FULL OUTER JOIN e ON c.claim_id = e.claim_id
"""

# DuckDB: malformed messages with their reasons.
REJECT_BAD_MESSAGES_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", reason, value AS raw_value
FROM ({CLASSIFIED_MESSAGES_SQL}) WHERE outcome = 'rejected'
"""

# DuckDB: message counts per staging table and outcome.
BATCH_OUTCOME_COUNTS_SQL = f"""
SELECT staging_table, outcome, count(*) AS records
FROM (SELECT DISTINCT topic, "partition", "offset", staging_table, outcome FROM ({CLASSIFIED_MESSAGES_SQL}))
GROUP BY ALL
"""

# DuckDB: newest change per (staging table, key).
LATEST_CHANGE_PER_KEY_SQL = f"""
SELECT staging_table, id, cdc_op, captured_at, "partition" AS _partition, "offset" AS _offset
FROM ({LATEST_EVENTS_SQL})
"""

# DuckDB: daily change volume per topic and operation.
CHANGE_VOLUME_DAILY_SQL = f"""
SELECT topic, CAST(captured_at AS DATE) AS day, cdc_op, count(*) AS events, count(DISTINCT id) AS keys
FROM (SELECT DISTINCT topic, "partition", "offset", id, cdc_op, captured_at FROM ({CHANGE_EVENTS_SQL}))
GROUP BY ALL
"""

# DuckDB: daily capture lag per topic.
CAPTURE_LAG_DAILY_SQL = f"""
SELECT topic, day, count(*) AS events, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms
FROM (SELECT DISTINCT topic, "partition", "offset",
        CAST(timezone('UTC', "timestamp") AS DATE) AS day,
        epoch_ms(CAST(timezone('UTC', "timestamp") AS TIMESTAMP)) - ts_ms AS lag_ms
      FROM ({CHANGE_EVENTS_SQL}) WHERE ts_ms IS NOT NULL)
GROUP BY ALL
"""

# DuckDB: the 10 keys with most events per topic.
HOT_KEYS_TOP_SQL = f"""
SELECT topic, CAST(rank AS INTEGER) AS rank, id, events FROM (
  SELECT topic, id, count(*) AS events,
    row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, id) AS rank
  FROM (SELECT DISTINCT topic, "partition", "offset", id FROM ({CHANGE_EVENTS_SQL}))
  GROUP BY topic, id
) WHERE rank <= 10
"""

# DuckDB: messages delivered more than once.
REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM change_messages GROUP BY ALL HAVING count(*) > 1
"""

# DuckDB: keys seen in more than one partition of a topic.
KEY_PARTITION_CONFLICTS_SQL = """
SELECT topic, key_text, count(DISTINCT "partition") AS partitions,
  count(DISTINCT ("partition", "offset")) AS messages
FROM (SELECT topic, "partition", "offset", decode(key) AS key_text FROM change_messages
      WHERE key IS NOT NULL AND topic IN ('cdc.public.claims', 'cdc.public.members', 'cdc.public.providers'))
GROUP BY ALL HAVING count(DISTINCT "partition") >= 2
"""

# DuckDB: top-level payload fields per topic.
PAYLOAD_FIELD_INVENTORY_SQL = f"""
SELECT topic, field, count(*) AS messages,
  count(*) FILTER (WHERE json_type(j, '$."' || field || '"') = 'NULL') AS null_values,
  make_timestamp(min(ts_ms) * 1000) AS first_seen, make_timestamp(max(ts_ms) * 1000) AS last_seen
FROM (SELECT topic, j, ts_ms, unnest(json_keys(j)) AS field
      FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ({CLASSIFIED_MESSAGES_SQL})
            WHERE outcome = 'staged' OR reason = 'missing_key'))
GROUP BY ALL
"""

# DuckDB: keys whose only events are deletes.
ORPHAN_DELETES_SQL = f"""
SELECT topic, id, count(*) AS delete_events, make_timestamp(min(ts_ms) * 1000) AS first_delete_at
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM ({CHANGE_EVENTS_SQL}))
GROUP BY topic, id
HAVING count(*) FILTER (WHERE cdc_op <> 'DELETE') = 0
"""

# DuckDB: claim version histories with validity intervals.
CLAIM_VERSION_HISTORY_SQL = f"""
SELECT id AS claim_id,
  CAST(row_number() OVER w AS INTEGER) AS version, cdc_op,
  json_extract_string(j, '$.claim_status') AS claim_status,
  TRY_CAST(json_extract_string(j, '$.paid_amount') AS DECIMAL(18,2)) AS paid_amount,
  captured_at AS valid_from, lead(captured_at) OVER w AS valid_to,
  lead(1) OVER w IS NULL AS is_current, "partition" AS _partition, "offset" AS _offset
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM ({CHANGE_EVENTS_SQL}) WHERE topic = 'cdc.public.claims')
WINDOW w AS (PARTITION BY id ORDER BY coalesce(ts_ms, -9223372036854775807), "offset", "partition")
"""

# DuckDB: member version histories with validity intervals.
MEMBER_VERSION_HISTORY_SQL = f"""
SELECT id AS member_id,
  CAST(row_number() OVER w AS INTEGER) AS version, cdc_op,
  json_extract_string(j, '$.plan_id') AS plan_id, json_extract_string(j, '$.state') AS state,
  captured_at AS valid_from, lead(captured_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT ON ("partition", "offset") * FROM ({CHANGE_EVENTS_SQL}) WHERE topic = 'cdc.public.members')
WINDOW w AS (PARTITION BY id ORDER BY coalesce(ts_ms, -9223372036854775807), "offset", "partition")
"""

# DuckDB: status transitions between consecutive non-delete claim events.
STATUS_TRANSITION_COUNTS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions FROM (
  SELECT lag(json_extract_string(j, '$.claim_status')) OVER w AS from_status,
    json_extract_string(j, '$.claim_status') AS to_status, lag(1) OVER w AS has_prev
  FROM (SELECT DISTINCT ON ("partition", "offset") * FROM ({CHANGE_EVENTS_SQL})
        WHERE topic = 'cdc.public.claims' AND cdc_op <> 'DELETE')
  WINDOW w AS (PARTITION BY id ORDER BY coalesce(ts_ms, -9223372036854775807), "offset", "partition")
) WHERE has_prev IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
"""

# DuckDB: claim events that arrived after a newer event of the same claim.
LATE_ARRIVAL_REPORT_SQL = f"""
SELECT claim_id, "partition", "offset", make_timestamp(ts_ms * 1000) AS source_ts,
  make_timestamp(newest * 1000) AS newest_before, newest - ts_ms AS behind_ms
FROM (
  SELECT id AS claim_id, "partition", "offset", ts_ms,
    max(ts_ms) OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset"
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM (SELECT DISTINCT ON ("partition", "offset") * FROM ({CHANGE_EVENTS_SQL})
        WHERE topic = 'cdc.public.claims' AND ts_ms IS NOT NULL)
) WHERE newest > ts_ms
"""

# DuckDB: typed claim events with the 12 conformed attributes.
CLAIM_EVENTS_TYPED_SQL = f"""
SELECT id, cdc_op, captured_at, ts_ms, "offset", "partition",
  json_extract_string(j, '$.member_id') AS member_id,
  json_extract_string(j, '$.provider_npi') AS provider_npi,
  CAST(try_strptime(json_extract_string(j, '$.service_date'), '%Y-%m-%d') AS DATE) AS service_date,
  CAST(try_strptime(json_extract_string(j, '$.discharge_date'), '%Y-%m-%d') AS DATE) AS discharge_date,
  json_extract_string(j, '$.diagnosis_code') AS diagnosis_code,
  json_extract_string(j, '$.procedure_code') AS procedure_code,
  TRY_CAST(json_extract_string(j, '$.billed_amount') AS DECIMAL(18,2)) AS billed_amount,
  TRY_CAST(json_extract_string(j, '$.allowed_amount') AS DECIMAL(18,2)) AS allowed_amount,
  TRY_CAST(json_extract_string(j, '$.paid_amount') AS DECIMAL(18,2)) AS paid_amount,
  json_extract_string(j, '$.claim_status') AS claim_status,
  json_extract_string(j, '$.claim_type') AS claim_type,
  json_extract_string(j, '$.plan_id') AS plan_id,
  row_number() OVER (PARTITION BY id
    ORDER BY coalesce(ts_ms, -9223372036854775807) DESC, "offset" DESC, "partition" DESC) AS rn
FROM ({CHANGE_EVENTS_SQL}) WHERE topic = 'cdc.public.claims'
"""

# DuckDB: the soft-delete merge into conformed_claims with now = 2025-01-01.
CONFORMED_CLAIMS_MERGE_SQL = f"""
WITH ev AS ({CLAIM_EVENTS_TYPED_SQL}),
l AS (SELECT * FROM ev WHERE rn = 1),
v AS (SELECT * FROM ev WHERE cdc_op <> 'DELETE' QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
j AS (
  SELECT t.claim_id AS t_id, l.id AS l_id, v.id AS v_id,
    t.member_id AS t_member_id, t.provider_npi AS t_provider_npi, t.service_date AS t_service_date,
    t.discharge_date AS t_discharge_date, t.diagnosis_code AS t_diagnosis_code,
    t.procedure_code AS t_procedure_code, t.billed_amount AS t_billed_amount,
    t.allowed_amount AS t_allowed_amount, t.paid_amount AS t_paid_amount, t.claim_status AS t_claim_status,
    t.claim_type AS t_claim_type, t.plan_id AS t_plan_id, t.cdc_op AS t_cdc_op, t.source_ts AS t_source_ts,
    t.ingested_at AS t_ingested_at, t._deleted AS t_deleted,
    v.member_id AS v_member_id, v.provider_npi AS v_provider_npi, v.service_date AS v_service_date,
    v.discharge_date AS v_discharge_date, v.diagnosis_code AS v_diagnosis_code,
    v.procedure_code AS v_procedure_code, v.billed_amount AS v_billed_amount,
    v.allowed_amount AS v_allowed_amount, v.paid_amount AS v_paid_amount, v.claim_status AS v_claim_status,
    v.claim_type AS v_claim_type, v.plan_id AS v_plan_id,
    l.cdc_op AS l_cdc_op, l.captured_at AS l_time,
    t.claim_id IS NOT NULL AND (l.id IS NULL OR (t.source_ts IS NOT NULL
      AND (l.captured_at IS NULL OR t.source_ts > l.captured_at))) AS keep
  FROM conformed_claims t FULL OUTER JOIN l ON t.claim_id = l.id LEFT JOIN v ON v.id = l.id
),
n AS (
  SELECT *,
    CASE WHEN keep OR v_id IS NULL THEN t_member_id ELSE v_member_id END AS member_id,
    CASE WHEN keep OR v_id IS NULL THEN t_provider_npi ELSE v_provider_npi END AS provider_npi,
    CASE WHEN keep OR v_id IS NULL THEN t_service_date ELSE v_service_date END AS service_date,
    CASE WHEN keep OR v_id IS NULL THEN t_discharge_date ELSE v_discharge_date END AS discharge_date,
    CASE WHEN keep OR v_id IS NULL THEN t_diagnosis_code ELSE v_diagnosis_code END AS diagnosis_code,
    CASE WHEN keep OR v_id IS NULL THEN t_procedure_code ELSE v_procedure_code END AS procedure_code,
    CASE WHEN keep OR v_id IS NULL THEN t_billed_amount ELSE v_billed_amount END AS billed_amount,
    CASE WHEN keep OR v_id IS NULL THEN t_allowed_amount ELSE v_allowed_amount END AS allowed_amount,
    CASE WHEN keep OR v_id IS NULL THEN t_paid_amount ELSE v_paid_amount END AS paid_amount,
    CASE WHEN keep OR v_id IS NULL THEN t_claim_status ELSE v_claim_status END AS claim_status,
    CASE WHEN keep OR v_id IS NULL THEN t_claim_type ELSE v_claim_type END AS claim_type,
    CASE WHEN keep OR v_id IS NULL THEN t_plan_id ELSE v_plan_id END AS plan_id,
    CASE WHEN keep THEN t_cdc_op ELSE l_cdc_op END AS cdc_op,
    CASE WHEN keep THEN t_source_ts ELSE l_time END AS source_ts,
    CASE WHEN keep THEN t_deleted ELSE l_cdc_op = 'DELETE' END AS _deleted
  FROM j WHERE t_id IS NOT NULL OR v_id IS NOT NULL
)
SELECT coalesce(t_id, l_id) AS claim_id, member_id, provider_npi, service_date, discharge_date, diagnosis_code,
  procedure_code, billed_amount, allowed_amount, paid_amount, claim_status, claim_type, plan_id, cdc_op, source_ts,
  CASE WHEN keep THEN t_ingested_at
       WHEN t_id IS NOT NULL AND member_id IS NOT DISTINCT FROM t_member_id
         AND provider_npi IS NOT DISTINCT FROM t_provider_npi AND service_date IS NOT DISTINCT FROM t_service_date
         AND discharge_date IS NOT DISTINCT FROM t_discharge_date
         AND diagnosis_code IS NOT DISTINCT FROM t_diagnosis_code
         AND procedure_code IS NOT DISTINCT FROM t_procedure_code
         AND billed_amount IS NOT DISTINCT FROM t_billed_amount
         AND allowed_amount IS NOT DISTINCT FROM t_allowed_amount
         AND paid_amount IS NOT DISTINCT FROM t_paid_amount AND claim_status IS NOT DISTINCT FROM t_claim_status
         AND claim_type IS NOT DISTINCT FROM t_claim_type AND plan_id IS NOT DISTINCT FROM t_plan_id
         AND cdc_op IS NOT DISTINCT FROM t_cdc_op AND source_ts IS NOT DISTINCT FROM t_source_ts
         AND _deleted IS NOT DISTINCT FROM t_deleted THEN t_ingested_at
       ELSE TIMESTAMP '2025-01-01 00:00:00' END AS ingested_at,
  _deleted
FROM n
"""

# DuckDB: the merge as the warehouse statement reads, with now = 2025-01-01.
CONFORMED_CLAIMS_MERGE_AS_WRITTEN_SQL = f"""
WITH l AS (SELECT * FROM ({CLAIM_EVENTS_TYPED_SQL}) WHERE rn = 1)
SELECT coalesce(t.claim_id, l.id) AS claim_id,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.member_id ELSE t.member_id END AS member_id,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.provider_npi ELSE t.provider_npi END AS provider_npi,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.service_date ELSE t.service_date END AS service_date,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.discharge_date ELSE t.discharge_date END
    AS discharge_date,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.diagnosis_code ELSE t.diagnosis_code END
    AS diagnosis_code,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.procedure_code ELSE t.procedure_code END
    AS procedure_code,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.billed_amount ELSE t.billed_amount END AS billed_amount,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.allowed_amount ELSE t.allowed_amount END
    AS allowed_amount,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.paid_amount ELSE t.paid_amount END AS paid_amount,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.claim_status ELSE t.claim_status END AS claim_status,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.claim_type ELSE t.claim_type END AS claim_type,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.plan_id ELSE t.plan_id END AS plan_id,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.cdc_op ELSE t.cdc_op END AS cdc_op,
  CASE WHEN l.id IS NOT NULL AND l.cdc_op <> 'DELETE' THEN l.captured_at ELSE t.source_ts END AS source_ts,
  CASE WHEN l.id IS NOT NULL THEN TIMESTAMP '2025-01-01 00:00:00' ELSE t.ingested_at END AS ingested_at,
  CASE WHEN t.claim_id IS NOT NULL AND l.cdc_op = 'DELETE' THEN TRUE
       WHEN t.claim_id IS NOT NULL THEN t._deleted ELSE FALSE END AS _deleted
FROM conformed_claims t FULL OUTER JOIN l ON t.claim_id = l.id
WHERE t.claim_id IS NOT NULL OR l.cdc_op <> 'DELETE'
"""

# DuckDB: latest claims extract with member and provider attributes.
CLAIMS_EXTRACT_ENRICHED_SQL = """
SELECT c.claim_id, c.service_date, c.claim_type, c.claim_status, c.paid_amount, c.member_id,
  m.state AS member_state, m.gender AS member_gender, c.provider_npi, p.specialty AS provider_specialty,
  p.network_flag
FROM (SELECT * FROM claim_extracts WHERE extract_date = (SELECT max(extract_date) FROM claim_extracts)) c
LEFT JOIN (SELECT * FROM member_extracts WHERE extract_date = (SELECT max(extract_date) FROM member_extracts)) m
  ON m.member_id = c.member_id
LEFT JOIN (SELECT * FROM provider_extracts
           WHERE extract_date = (SELECT max(extract_date) FROM provider_extracts)) p
  ON p.provider_npi = c.provider_npi
"""

# DuckDB: approve pending pre-July claims of the latest extract, touching updated_at.
CLAIM_UPDATE_TOUCH_SQL = """
SELECT claim_id, member_id, provider_npi, service_date, discharge_date, diagnosis_code, procedure_code,
  billed_amount, allowed_amount, paid_amount,
  CASE WHEN hit THEN 'APPROVED' ELSE claim_status END AS claim_status, claim_type, plan_id, created_at,
  CASE WHEN hit THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at, extract_date
FROM (SELECT *, coalesce(claim_status = 'PENDING' AND service_date < DATE '2024-07-01', FALSE) AS hit
      FROM claim_extracts WHERE extract_date = (SELECT max(extract_date) FROM claim_extracts))
"""

# DuckDB: earliest extract plus latest-extract claims not yet present.
SEED_INSERT_IF_ABSENT_SQL = """
WITH t AS (SELECT * FROM claim_extracts WHERE extract_date = (SELECT min(extract_date) FROM claim_extracts)),
i AS (SELECT * FROM claim_extracts WHERE extract_date = (SELECT max(extract_date) FROM claim_extracts)
      QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at NULLS LAST, created_at NULLS LAST) = 1)
SELECT * FROM t UNION ALL SELECT * FROM i WHERE claim_id NOT IN (SELECT claim_id FROM t)
"""

# DuckDB: claims inserted, updated and deleted between the two extracts, by type.
EXTRACT_CHANGE_COUNTS_SQL = """
WITH o AS (SELECT * EXCLUDE (extract_date) FROM claim_extracts
           WHERE extract_date = (SELECT min(extract_date) FROM claim_extracts)),
n AS (SELECT * EXCLUDE (extract_date) FROM claim_extracts
      WHERE extract_date = (SELECT max(extract_date) FROM claim_extracts))
SELECT claim_type, op, count(*) AS claims FROM (
  SELECT CASE WHEN o.claim_id IS NULL THEN n.claim_type WHEN n.claim_id IS NULL THEN o.claim_type
              ELSE n.claim_type END AS claim_type,
    CASE WHEN o.claim_id IS NULL THEN 'c' WHEN n.claim_id IS NULL THEN 'd'
         WHEN o.member_id IS DISTINCT FROM n.member_id OR o.provider_npi IS DISTINCT FROM n.provider_npi
           OR o.service_date IS DISTINCT FROM n.service_date OR o.discharge_date IS DISTINCT FROM n.discharge_date
           OR o.diagnosis_code IS DISTINCT FROM n.diagnosis_code OR o.procedure_code IS DISTINCT FROM n.procedure_code
           OR o.billed_amount IS DISTINCT FROM n.billed_amount OR o.allowed_amount IS DISTINCT FROM n.allowed_amount
           OR o.paid_amount IS DISTINCT FROM n.paid_amount OR o.claim_status IS DISTINCT FROM n.claim_status
           OR o.claim_type IS DISTINCT FROM n.claim_type OR o.plan_id IS DISTINCT FROM n.plan_id
           OR o.created_at IS DISTINCT FROM n.created_at OR o.updated_at IS DISTINCT FROM n.updated_at THEN 'u'
    END AS op
  FROM o FULL OUTER JOIN n ON o.claim_id = n.claim_id
) WHERE op IS NOT NULL GROUP BY ALL
"""

# DuckDB: conformed claims classified against the earliest extract.
CONFORMED_EXTRACT_RECONCILIATION_SQL = """
WITH e AS (SELECT * FROM claim_extracts WHERE extract_date = (SELECT min(extract_date) FROM claim_extracts)),
d AS (
  SELECT coalesce(t.claim_id, e.claim_id) AS claim_id, t.claim_id IS NOT NULL AS in_t,
    e.claim_id IS NOT NULL AS in_e, coalesce(t._deleted, FALSE) AS gone,
    concat_ws(',',
      CASE WHEN t.member_id IS DISTINCT FROM e.member_id THEN 'member_id' END,
      CASE WHEN t.provider_npi IS DISTINCT FROM e.provider_npi THEN 'provider_npi' END,
      CASE WHEN t.service_date IS DISTINCT FROM e.service_date THEN 'service_date' END,
      CASE WHEN t.discharge_date IS DISTINCT FROM e.discharge_date THEN 'discharge_date' END,
      CASE WHEN t.diagnosis_code IS DISTINCT FROM e.diagnosis_code THEN 'diagnosis_code' END,
      CASE WHEN t.procedure_code IS DISTINCT FROM e.procedure_code THEN 'procedure_code' END,
      CASE WHEN t.billed_amount IS DISTINCT FROM e.billed_amount THEN 'billed_amount' END,
      CASE WHEN t.allowed_amount IS DISTINCT FROM e.allowed_amount THEN 'allowed_amount' END,
      CASE WHEN t.paid_amount IS DISTINCT FROM e.paid_amount THEN 'paid_amount' END,
      CASE WHEN t.claim_status IS DISTINCT FROM e.claim_status THEN 'claim_status' END,
      CASE WHEN t.claim_type IS DISTINCT FROM e.claim_type THEN 'claim_type' END,
      CASE WHEN t.plan_id IS DISTINCT FROM e.plan_id THEN 'plan_id' END) AS diff
  FROM conformed_claims t FULL OUTER JOIN e ON t.claim_id = e.claim_id
)
SELECT claim_id, status, CASE WHEN status = 'mismatch' THEN diff END AS differing FROM (
  SELECT *, CASE WHEN NOT in_t THEN 'missing_in_target' WHEN in_e AND gone THEN 'deleted_in_target'
                 WHEN NOT in_e AND gone THEN 'deleted_both' WHEN NOT in_e THEN 'missing_in_source'
                 WHEN diff <> '' THEN 'mismatch' ELSE 'match' END AS status
  FROM d)
"""

# DuckDB: the clustered layout holds exactly the conformed rows.
CONFORMED_CLUSTERED_LAYOUT_SQL = "SELECT * FROM conformed_claims"

# DuckDB: the plan of a live claim beside the one its member held at the end of the day
# of service, from the second capture of the members topic.
MEMBER_LOG_EVENTS_SQL = CHANGE_EVENTS_SQL.replace("FROM change_messages", "FROM member_change_log")
CLAIMS_PLAN_AT_SERVICE_SQL = f"""
WITH claims AS (
  SELECT id AS claim_id, json_extract_string(j, '$.member_id') AS member_id,
    CAST(try_strptime(json_extract_string(j, '$.service_date'), '%Y-%m-%d') AS DATE) AS service_date,
    json_extract_string(j, '$.plan_id') AS plan_id
  FROM ({LATEST_EVENTS_SQL}) WHERE topic = 'cdc.public.claims' AND cdc_op <> 'DELETE'),
members AS (
  SELECT id, ts_ms, "offset", "partition", cdc_op, json_extract_string(j, '$.plan_id') AS plan_id
  FROM ({MEMBER_LOG_EVENTS_SQL}) WHERE ts_ms IS NOT NULL),
held AS (
  SELECT c.*, m.cdc_op, m.plan_id AS member_plan_id
  FROM claims c LEFT JOIN members m ON m.id = c.member_id AND m.ts_ms < epoch_ms(CAST(c.service_date + 1 AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY c.claim_id ORDER BY m.ts_ms DESC NULLS LAST, m."offset" DESC, m."partition" DESC) = 1)
SELECT claim_id, member_id, service_date, plan_id, coalesce(cdc_op <> 'DELETE', false) AS enrolled,
  CASE WHEN cdc_op <> 'DELETE' THEN member_plan_id END AS member_plan_id
FROM held
"""

# DuckDB: the earliest claims extract, and over it the newest change of every claim since.
CLAIMS_BOOTSTRAP_FROM_EXTRACT_SQL = f"""
WITH base AS (
  SELECT DISTINCT * FROM claim_extracts WHERE extract_date = (SELECT min(extract_date) FROM claim_extracts)),
events AS (
  SELECT * FROM ({CHANGE_EVENTS_SQL})
  WHERE topic = 'cdc.public.claims' AND captured_at >= (SELECT CAST(min(extract_date) AS TIMESTAMP) FROM claim_extracts)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts_ms DESC, "offset" DESC, "partition" DESC) = 1)
SELECT id AS claim_id, json_extract_string(j, '$.member_id') AS member_id,
  json_extract_string(j, '$.provider_npi') AS provider_npi,
  CAST(try_strptime(json_extract_string(j, '$.service_date'), '%Y-%m-%d') AS DATE) AS service_date,
  TRY_CAST(json_extract_string(j, '$.billed_amount') AS DECIMAL(18,2)) AS billed_amount,
  TRY_CAST(json_extract_string(j, '$.paid_amount') AS DECIMAL(18,2)) AS paid_amount,
  json_extract_string(j, '$.claim_status') AS claim_status, json_extract_string(j, '$.claim_type') AS claim_type,
  cdc_op, captured_at, cdc_op = 'DELETE' AS _deleted
FROM events
UNION ALL
SELECT claim_id, member_id, provider_npi, service_date, billed_amount, paid_amount, claim_status, claim_type,
  'SNAPSHOT', CAST(extract_date AS TIMESTAMP), false
FROM base WHERE claim_id NOT IN (SELECT id FROM events)
"""

# DuckDB: claims as they stood at each of twelve month ends, one ranking per month.
PAID_DEVELOPMENT_TRIANGLE_SQL = f"""
WITH months AS (SELECT CAST(m AS DATE) AS valuation_month FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
events AS (SELECT * FROM ({CHANGE_EVENTS_SQL}) WHERE topic = 'cdc.public.claims' AND ts_ms IS NOT NULL),
states AS (
  SELECT valuation_month, events.* FROM months JOIN events ON captured_at < valuation_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY valuation_month, id ORDER BY ts_ms DESC, "offset" DESC, "partition" DESC) = 1),
counted AS (
  SELECT valuation_month, TRY_CAST(json_extract_string(j, '$.paid_amount') AS DECIMAL(18,2)) AS paid_amount,
    CAST(date_trunc('month', try_strptime(json_extract_string(j, '$.service_date'), '%Y-%m-%d')) AS DATE) AS service_month
  FROM states WHERE cdc_op <> 'DELETE')
SELECT service_month, valuation_month, date_diff('month', service_month, valuation_month) AS development_month,
  count(*) AS claims, sum(paid_amount) AS paid_to_date
FROM counted GROUP BY ALL
"""

REFERENCE_SQL = {
    "claims_bootstrap_from_extract": CLAIMS_BOOTSTRAP_FROM_EXTRACT_SQL,
    "paid_development_triangle": PAID_DEVELOPMENT_TRIANGLE_SQL,
    "claims_plan_at_service": CLAIMS_PLAN_AT_SERVICE_SQL,
    "current_claim_state": CURRENT_CLAIM_STATE_SQL,
    "member_current_state": MEMBER_CURRENT_STATE_SQL,
    "provider_current_state": PROVIDER_CURRENT_STATE_SQL,
    "claim_state_as_of": CLAIM_STATE_AS_OF_SQL,
    "promote_submission_channel": PROMOTE_SUBMISSION_CHANNEL_SQL,
    "provider_column_defaults": PROVIDER_COLUMN_DEFAULTS_SQL,
    "deleted_claims_audit": DELETED_CLAIMS_AUDIT_SQL,
    "reinserted_claims": REINSERTED_CLAIMS_SQL,
    "claims_enriched_current": CLAIMS_ENRICHED_CURRENT_SQL,
    "claims_by_member_state": CLAIMS_BY_MEMBER_STATE_SQL,
    "provider_network_paid": PROVIDER_NETWORK_PAID_SQL,
    "provider_specialty_denials": PROVIDER_SPECIALTY_DENIALS_SQL,
    "orphan_claim_references": ORPHAN_CLAIM_REFERENCES_SQL,
    "extract_reconciliation": EXTRACT_RECONCILIATION_SQL,
    "reject_bad_messages": REJECT_BAD_MESSAGES_SQL,
    "batch_outcome_counts": BATCH_OUTCOME_COUNTS_SQL,
    "latest_change_per_key": LATEST_CHANGE_PER_KEY_SQL,
    "change_volume_daily": CHANGE_VOLUME_DAILY_SQL,
    "capture_lag_daily": CAPTURE_LAG_DAILY_SQL,
    "hot_keys_top": HOT_KEYS_TOP_SQL,
    "redelivered_messages": REDELIVERED_MESSAGES_SQL,
    "key_partition_conflicts": KEY_PARTITION_CONFLICTS_SQL,
    "payload_field_inventory": PAYLOAD_FIELD_INVENTORY_SQL,
    "orphan_deletes": ORPHAN_DELETES_SQL,
    "claim_version_history": CLAIM_VERSION_HISTORY_SQL,
    "member_version_history": MEMBER_VERSION_HISTORY_SQL,
    "status_transition_counts": STATUS_TRANSITION_COUNTS_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "claims_extract_enriched": CLAIMS_EXTRACT_ENRICHED_SQL,
    "claim_update_touch": CLAIM_UPDATE_TOUCH_SQL,
    "seed_insert_if_absent": SEED_INSERT_IF_ABSENT_SQL,
    "extract_change_counts": EXTRACT_CHANGE_COUNTS_SQL,
    "conformed_extract_reconciliation": CONFORMED_EXTRACT_RECONCILIATION_SQL,
    "conformed_clustered_layout": CONFORMED_CLUSTERED_LAYOUT_SQL,
}

# Streamed and incremental jobs end at the same rows as their batch forms.
STREAM_REFERENCE_SQL = {
}
