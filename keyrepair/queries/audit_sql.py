"""DuckDB reference SQL for ``queries.audit``."""

from keyrepair.queries.common_sql import (
    MAIN_ROWS,
    affected_keys_sql,
    case_drift_sql,
    unpivot_keys_sql,
    is_orphan_sql,
    overlapping_keys_sql,
)

DUPLICATE_ROWS = (
    f"SELECT id, uuid, name, pair_rows AS count FROM {MAIN_ROWS} WHERE pair_rows > 1"
)

CONFLICTS_BY_NAME = f"""
SELECT id, name, uuid, name_rows AS count, name_uuids AS unique_count
FROM {MAIN_ROWS} WHERE name_rows > 1
"""

CONFLICTS_BY_UUID = f"""
SELECT id, uuid, name, uuid_rows AS count, uuid_names AS unique_count
FROM {MAIN_ROWS} WHERE uuid_rows > 1
"""

TRUE_CONFLICTS = f"""
SELECT 'name' AS kind, id, name, uuid, name_uuids AS unique_count
FROM {MAIN_ROWS} WHERE name_uuids > 1
UNION ALL
SELECT 'uuid', id, name, uuid, uuid_names FROM {MAIN_ROWS} WHERE uuid_names > 1
"""

AFFECTED_KEYS = f"SELECT * FROM {affected_keys_sql('main_uuid')}"

CONFLICT_OVERLAP = f"SELECT * FROM {overlapping_keys_sql('main_uuid')}"

KEY_GROUP_STATS = f"""
SELECT 'name' AS kind, name_key, NULL AS uuid_key, name_rows AS count,
       name_uuids AS unique_count, name_first AS min_id
FROM {MAIN_ROWS} WHERE name_rows > 1
UNION
SELECT 'uuid', NULL, uuid_key, uuid_rows, uuid_names, uuid_first
FROM {MAIN_ROWS} WHERE uuid_rows > 1
UNION
SELECT 'pair', name_key, uuid_key, pair_rows, 1, pair_first FROM {MAIN_ROWS} WHERE pair_rows > 1
"""

TOP_REPEATED_KEYS = f"""
SELECT kind,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, min(id)) AS INT) AS rank,
       key_value, count(*) AS count, count(DISTINCT partner) AS unique_count,
       count(*) / (SELECT count(*) FROM main_uuid) AS share
FROM {unpivot_keys_sql("main_uuid")}
GROUP BY kind, key_value
HAVING count(*) > 1
QUALIFY rank <= 100
"""

ORPHAN_ROWS = f"SELECT id, uuid, name FROM main_uuid WHERE {is_orphan_sql('name')}"

CASE_DRIFT = f"SELECT * FROM {case_drift_sql('main_uuid')}"

CHECK_UNIQUE = f"""
SELECT kind, key_value, count(*) AS count
FROM {unpivot_keys_sql("main_uuid")}
GROUP BY kind, key_value HAVING count(*) > 1
"""

CHECK_UNIQUE_COMPOSITE_KEY = """
SELECT l_orderkey, l_linenumber, count(*) AS count, count(DISTINCT l_partkey) AS unique_count
FROM lineitem
WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
"""

ROW_FAULTS = f"""
SELECT * FROM (
    SELECT id, name IS NULL OR uuid IS NULL AS missing_key, pair_rows > 1 AS duplicate,
           name_uuids > 1 AS name_conflict, uuid_names > 1 AS uuid_conflict,
           coalesce(name IN (SELECT name2 FROM ({CASE_DRIFT})), false) AS case_drift,
           {is_orphan_sql("name")} AS orphan
    FROM {MAIN_ROWS}
)
WHERE missing_key OR duplicate OR name_conflict OR uuid_conflict OR case_drift OR orphan
"""

REPEAT_TREND = f"""
SELECT strftime(make_timestamp(epoch_us(created_at)), '%Y-%m') AS month, origin,
       count(*) AS row_count,
       count(*) FILTER (repeats) AS repeat_rows,
       count(*) FILTER (name IS NOT NULL AND abs(apart) <= 5000000) AS racing_rows,
       repeat_rows / row_count AS repeat_share
FROM (
    SELECT *, (name_rows > 1 AND id > name_first) OR (uuid_rows > 1 AND id > uuid_first) AS repeats,
           epoch_us(created_at)
               - epoch_us(lag(created_at) OVER (PARTITION BY name_key ORDER BY id)) AS apart
    FROM {MAIN_ROWS}
)
GROUP BY month, origin
"""

UUID_FORMAT_AUDIT = """
WITH formed AS (
    SELECT id,
           CASE WHEN uuid IS NULL THEN 'missing'
                WHEN uuid SIMILAR TO '[0-9a-f]{32}' THEN 'fine'
                WHEN uuid SIMILAR TO '[0-9a-fA-F]{32}' THEN 'upper_case'
                WHEN regexp_replace(uuid, '[0-9a-fA-F]', '0', 'g')
                     = '00000000-0000-0000-0000-000000000000' THEN 'dashed'
                ELSE 'invalid' END AS form,
           if(form IN ('missing', 'invalid'), NULL, lower(replace(uuid, '-', ''))) AS canonical_uuid
    FROM main_uuid
)
SELECT *, greatest(count(canonical_uuid) OVER (PARTITION BY canonical_uuid) - 1, 0) AS other_rows
FROM formed QUALIFY form <> 'fine'
"""

SNAPSHOT_DIFF = """
SELECT coalesce(b.id, m.id) AS id,
       CASE WHEN m.id IS NULL THEN 'removed' WHEN b.id IS NULL THEN 'added' ELSE 'changed' END
           AS change,
       b.name AS old_name, b.uuid AS old_uuid, m.name AS new_name, m.uuid AS new_uuid
FROM uuid_backup b FULL JOIN main_uuid m ON b.id = m.id
WHERE b.id IS NULL OR m.id IS NULL
   OR b.name IS DISTINCT FROM m.name OR b.uuid IS DISTINCT FROM m.uuid
"""

REMOVED_IDS = "SELECT id FROM uuid_backup EXCEPT SELECT id FROM main_uuid"

EXPORT_ORDERED_REPORT = f"""
SELECT 'duplicates' AS report, row_number() OVER (ORDER BY name_key, id) AS position,
       id, name, uuid, pair_rows AS count
FROM {MAIN_ROWS} WHERE pair_rows > 1
UNION ALL
SELECT 'by_name', row_number() OVER (ORDER BY name_key, id), id, name, uuid, name_rows
FROM {MAIN_ROWS} WHERE name_rows > 1
UNION ALL
SELECT 'by_uuid', row_number() OVER (ORDER BY uuid_key, id), id, name, uuid, uuid_rows
FROM {MAIN_ROWS} WHERE uuid_rows > 1
"""

CHANGED_ID_RANGES = """
SELECT (id >> 10) * 1024 AS first_id, first_id + 1023 AS last_id,
       count(b.id) AS old_rows, count(m.id) AS new_rows
FROM uuid_backup b FULL JOIN main_uuid m USING (id)
GROUP BY first_id
HAVING bool_or((b.id, b.name, b.uuid, b.created_at, b.origin)
               IS DISTINCT FROM (m.id, m.name, m.uuid, m.created_at, m.origin))
"""
