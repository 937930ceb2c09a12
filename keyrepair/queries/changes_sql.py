"""DuckDB reference SQL for ``queries.changes``."""

from keyrepair.queries.common_sql import (
    INSERTS,
    LATEST_WRITES,
    flagged_rows_sql,
    unpivot_keys_sql,
    is_orphan_sql,
)

DELETE_BY_IDS = "SELECT * FROM main_uuid ANTI JOIN delete_requests USING (id)"

FIX_CASE_DRIFT = """
SELECT id, if(changed, spelling, name) AS name, uuid, changed
FROM (
    SELECT m.*, spelling,
           spelling IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM main_players e WHERE e.name = m.name) AS changed
    FROM main_uuid m
    LEFT JOIN (
        SELECT lower(name) AS name_key, arg_min(name, player_id) AS spelling
        FROM main_players GROUP BY 1
    ) ON name_key = lower(m.name)
)
"""

ARCHIVE_ORPHANS = f"""
SELECT id, name, uuid,
       CASE WHEN NOT {is_orphan_sql("name")} THEN 'live'
            WHEN lower(name) IN (SELECT lower(name) FROM main_profiles)
              OR uuid IN (SELECT uuid FROM main_profiles) THEN 'held'
            ELSE 'archived' END AS placement
FROM main_uuid
"""

APPLY_WRITE_LOG = f"""
SELECT * FROM main_uuid ANTI JOIN {LATEST_WRITES} USING (id)
UNION ALL
SELECT id, w.name, w.uuid, created_at, origin
FROM {LATEST_WRITES} w LEFT JOIN main_uuid USING (id) WHERE op <> 'delete'
"""

MAPPING_HISTORY = """
WITH events AS (
    SELECT DISTINCT id, written_at, write_id, name, uuid, op <> 'delete' AS present
    FROM uuid_writes WHERE op IN ('insert', 'update', 'delete')
    UNION ALL SELECT id, NULL, NULL, name, uuid, true FROM main_uuid
), changes AS (
    SELECT * FROM events
    WINDOW w AS (PARTITION BY id ORDER BY written_at NULLS FIRST, write_id)
    QUALIFY present <> lag(present, 1, false) OVER w
         OR present AND (name IS DISTINCT FROM lag(name) OVER w
                         OR uuid IS DISTINCT FROM lag(uuid) OVER w)
)
SELECT id, CAST(count(*) FILTER (present) OVER w AS INT) AS version, name, uuid,
       written_at AS valid_from, lead(written_at) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY id ORDER BY written_at NULLS FIRST, write_id)
QUALIFY present
"""

INCREMENTAL_AUDIT = f"""
SELECT kind, key_value,
       count(*) FILTER (state = 'before') AS rows_before,
       count(*) FILTER (state = 'after') AS rows_after,
       CASE WHEN rows_before <= 1 THEN 'opened' WHEN rows_after <= 1 THEN 'closed'
            WHEN rows_after > rows_before THEN 'grown' ELSE 'shrunk' END AS change
FROM (
    SELECT 'before' AS state, kind, key_value FROM {unpivot_keys_sql("main_uuid")}
    UNION ALL SELECT 'after', kind, key_value FROM {unpivot_keys_sql(f"({APPLY_WRITE_LOG})")}
)
GROUP BY kind, key_value
HAVING rows_before <> rows_after AND greatest(rows_before, rows_after) > 1
"""

GUARDED_APPEND = f"""
SELECT write_id, kind, key_value, if(taken, 'in_table', 'in_batch') AS reason
FROM {unpivot_keys_sql(INSERTS)}
LEFT JOIN (SELECT DISTINCT kind, key_value, true AS taken FROM {unpivot_keys_sql("main_uuid")})
    USING (kind, key_value)
QUALIFY taken OR count(*) OVER (PARTITION BY kind, key_value) > 1
"""


def _one_to_one_rows_sql(table: str) -> str:
    non_null_rows = flagged_rows_sql(
        f"{table} WHERE name IS NOT NULL AND uuid IS NOT NULL"
    )
    return f"(SELECT * FROM {non_null_rows} WHERE id = name_first AND id = uuid_first)"


MERGE_INSTALLATIONS = f"""
SELECT a.id AS annex_id,
       CASE WHEN n.id = u.id THEN 'same' WHEN n.id <> u.id THEN 'both_taken'
            WHEN n.id IS NOT NULL THEN 'name_taken' WHEN u.id IS NOT NULL THEN 'uuid_taken'
            ELSE 'added' END AS action,
       n.id AS name_holder, u.id AS uuid_holder
FROM {_one_to_one_rows_sql("annex_uuid")} a
LEFT JOIN {_one_to_one_rows_sql("main_uuid")} n ON n.name_key = a.name_key
LEFT JOIN {_one_to_one_rows_sql("main_uuid")} u ON u.uuid_key = a.uuid_key
"""
