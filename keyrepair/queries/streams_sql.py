"""DuckDB SQL for the expected results of ``queries.streams`` after all logs are processed."""

from keyrepair.queries.common_sql import (
    INSERTS,
    LATEST_WRITES,
    LATEST_ANSWERS,
    PARSED_RESPONSES,
    unpivot_keys_sql,
)

STREAM_APPLY_WRITES = f"""
SELECT id, if(op = 'delete', NULL, name) AS name, if(op = 'delete', NULL, uuid) AS uuid,
       op = 'delete' AS deleted, write_id AS last_write_id
FROM {LATEST_WRITES}
UNION ALL
SELECT id, name, uuid, false, NULL FROM main_uuid ANTI JOIN {LATEST_WRITES} USING (id)
"""

STREAM_CONFLICT_MONITOR = f"""
SELECT kind, key_value,
       count(DISTINCT partner) FILTER (written_at IS NULL) AS partners_before,
       count(DISTINCT partner) AS partners_after,
       count(written_at) AS inserts, max(written_at) AS last_written_at
FROM (
    SELECT kind, key_value, partner, written_at FROM {unpivot_keys_sql(INSERTS)}
    UNION ALL SELECT kind, key_value, partner, NULL FROM {unpivot_keys_sql("main_uuid")}
)
GROUP BY kind, key_value HAVING inserts > 0 AND partners_after > 1
"""

STREAM_INSERT_BURSTS = f"""
WITH timely AS (
    SELECT lower(name) AS name_key, lower(uuid) AS uuid_key, written_at,
           epoch_us(written_at) - lag(epoch_us(written_at)) OVER (
               PARTITION BY lower(name) ORDER BY written_at
           ) AS pause
    FROM {INSERTS}
    WHERE name IS NOT NULL AND epoch_us(received_at) - epoch_us(written_at) <= 86400000000
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60000000) OVER (PARTITION BY name_key ORDER BY written_at)
               AS burst
    FROM timely
)
SELECT name_key, min(written_at) AS first_at, max(written_at) AS last_at, count(*) AS inserts,
       count(DISTINCT uuid_key) AS uuids
FROM numbered GROUP BY name_key, burst HAVING count(*) > 1
"""

STREAM_LOOKUP_CACHE = f"""
SELECT kind, lookup_key, outcome = 'found' AS found, profile_uuid, profile_name, request_id
FROM {LATEST_ANSWERS}
"""

STREAM_LOOKUP_HEALTH = """
SELECT date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start, kind,
       count(*) AS requests,
       count(*) FILTER (status IS NULL OR status NOT BETWEEN 200 AND 299) AS failures,
       count(*) FILTER (status = 429) AS throttled, avg(latency_ms) AS mean_latency_ms
FROM (SELECT DISTINCT * FROM lookup_responses)
GROUP BY hour_start, kind
"""

STREAM_VERIFY_INSERTS = f"""
SELECT write_id, request_id,
       CASE WHEN request_id IS NULL THEN 'unchecked' WHEN status = 204 THEN 'absent'
            WHEN lower(profile_name) = lower(name) THEN 'confirmed' ELSE 'other_name' END AS verdict
FROM {INSERTS}
LEFT JOIN (SELECT * FROM {PARSED_RESPONSES} WHERE kind = 'uuid' AND outcome IN ('found', 'absent'))
    ON lookup_key = uuid AND requested_at BETWEEN written_at AND written_at + INTERVAL 10 MINUTES
WHERE name IS NOT NULL AND uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY write_id ORDER BY requested_at, request_id) = 1
"""
