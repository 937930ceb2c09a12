"""DuckDB SQL equivalents of the queries in ``queries.profiles``."""

from keyrepair.queries.common_sql import (
    LATEST_ANSWERS,
    MAIN_ROWS,
    PARSED_RESPONSES,
    affected_keys_sql,
    is_orphan_sql,
)

PROFILES_BY_UUID = f"""
SELECT k.uuid AS key_value, p.uuid IS NOT NULL AS found,
       p.uuid AS profile_uuid, p.name AS profile_name
FROM (SELECT DISTINCT uuid FROM {MAIN_ROWS} WHERE affected AND uuid IS NOT NULL) k
LEFT JOIN main_profiles p ON p.uuid = k.uuid
"""

_LOOKED_UP_NAMES = f"""(
    SELECT k.name, count(p.uuid) AS matches,
           if(matches = 1, min(p.uuid), NULL) AS profile_uuid,
           if(matches = 1, min(p.name), NULL) AS profile_name,
           {is_orphan_sql("k.name")} AS orphan
    FROM (SELECT DISTINCT name FROM {MAIN_ROWS} WHERE affected) k
    LEFT JOIN main_profiles p ON lower(p.name) = lower(k.name)
    GROUP BY k.name
)"""

PROFILES_BY_NAME = f"""
SELECT name AS key_value, matches,
       CASE matches WHEN 0 THEN 'absent' WHEN 1 THEN 'found' ELSE 'multiple' END AS outcome,
       profile_uuid, profile_name
FROM {_LOOKED_UP_NAMES} WHERE name IS NOT NULL
"""

CHECK_ORPHAN_PROFILES = f"""
SELECT name, matches AS profiles FROM {_LOOKED_UP_NAMES} WHERE orphan AND matches > 0
"""

CHECK_PROFILE_EXISTENCE = f"""
SELECT name, 'orphan_has_profile' AS reason FROM {_LOOKED_UP_NAMES} WHERE orphan AND matches > 0
UNION ALL
SELECT name, 'missing_profile' FROM {_LOOKED_UP_NAMES} WHERE NOT orphan AND matches = 0
"""

CHECK_UUID_SURVIVORS = f"""
SELECT id, if(orphan, NULL, s.name) AS expected, p.name AS actual,
       CASE WHEN orphan THEN if(p.uuid IS NULL, NULL, 'orphan_has_profile')
            WHEN p.uuid IS NULL THEN 'missing_profile'
            WHEN lower(s.name) = lower(p.name) THEN NULL
            ELSE 'name_mismatch' END AS reason
FROM (SELECT *, {is_orphan_sql("name")} AS orphan FROM {MAIN_ROWS} WHERE uuid_survivor) s
LEFT JOIN main_profiles p ON p.uuid = s.uuid
WHERE reason IS NOT NULL
"""

CHECK_NAME_SURVIVORS = f"""
SELECT id, if(orphan, NULL, uuid) AS expected, profile_uuid AS actual,
       CASE WHEN matches > 1 THEN 'multiple_profiles'
            WHEN orphan THEN if(matches = 0, NULL, 'orphan_has_profile')
            WHEN matches = 0 THEN 'missing_profile'
            WHEN uuid IS DISTINCT FROM profile_uuid THEN 'uuid_mismatch' END AS reason
FROM {MAIN_ROWS} JOIN {_LOOKED_UP_NAMES} USING (name)
WHERE name_survivor AND reason IS NOT NULL
"""

RECONCILE_WITH_AUTHORITY = """
SELECT id,
       CASE WHEN m.name IS NULL OR m.uuid IS NULL THEN 'incomplete'
            WHEN lower(p.name) = lower(m.name) THEN 'confirmed'
            WHEN p.uuid IS NOT NULL THEN if(name_profiles > 0, 'crossed', 'other_name')
            ELSE if(name_profiles > 0, 'other_uuid', 'unknown') END AS verdict,
       p.name AS profile_name, name_profiles
FROM (
    SELECT *, (SELECT count(*) FROM main_profiles n WHERE lower(n.name) = lower(u.name))
               AS name_profiles
    FROM main_uuid u
) m
LEFT JOIN main_profiles p ON p.uuid = m.uuid
"""

NAME_COVERAGE = """
SELECT name_key, coalesce(m.n, 0) AS mapping_rows, coalesce(p.n, 0) AS player_rows,
       coalesce(a.n, 0) AS profile_rows
FROM (SELECT lower(name) AS name_key, count(*) AS n FROM main_uuid GROUP BY 1) m
FULL JOIN (SELECT lower(name) AS name_key, count(*) AS n FROM main_players GROUP BY 1) p
    USING (name_key)
FULL JOIN (SELECT lower(name) AS name_key, count(*) AS n FROM main_profiles GROUP BY 1) a
    USING (name_key)
WHERE name_key IS NOT NULL AND (mapping_rows <> 1 OR player_rows <> 1 OR profile_rows <> 1)
"""

PARSE_LOOKUP_RESPONSES = f"""
SELECT request_id, kind, lookup_key, outcome, profile_uuid, profile_name FROM {PARSED_RESPONSES}
"""

REFRESH_PROFILE_SNAPSHOT = f"""
WITH answers AS (SELECT * FROM {LATEST_ANSWERS} WHERE kind = 'uuid')
SELECT uuid, name FROM main_profiles WHERE uuid NOT IN (SELECT lookup_key FROM answers)
UNION ALL
SELECT lookup_key, profile_name FROM answers WHERE outcome = 'found'
"""

PENDING_LOOKUPS = f"""
SELECT k.kind, key_value, count(request_id) AS attempts, max(requested_at) AS last_requested_at
FROM {affected_keys_sql("main_uuid")} k
LEFT JOIN {PARSED_RESPONSES} r ON r.kind = k.kind AND r.lookup_key = k.key_value
WHERE key_value IS NOT NULL
GROUP BY k.kind, key_value HAVING count(*) FILTER (outcome IN ('found', 'absent')) = 0
"""

CHECK_ANSWERS_AS_OF = f"""
WITH states AS (
    SELECT *, lead(written_at) OVER (
        PARTITION BY id ORDER BY written_at NULLS FIRST, write_id
    ) AS replaced_at
    FROM (
        SELECT id, name, uuid, 'insert' AS op, NULL AS written_at, NULL AS write_id FROM main_uuid
        UNION
        SELECT id, name, uuid, op, written_at, write_id FROM uuid_writes
        WHERE op IN ('insert', 'update', 'delete')
    )
), held AS (
    SELECT 'name' AS kind, lower(name) AS key_value, * FROM states WHERE op <> 'delete'
    UNION ALL
    SELECT 'uuid', uuid, * FROM states WHERE op <> 'delete'
)
SELECT request_id, count(id) AS holders, min(id) AS holder_id,
       CASE WHEN outcome = 'absent' THEN if(holders = 0, 'unused', 'no_profile')
            WHEN holders = 0 THEN 'no_row'
            WHEN first(if(r.kind = 'name', uuid = profile_uuid, lower(name) = lower(profile_name))
                       ORDER BY id) THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM {PARSED_RESPONSES} r
LEFT JOIN held h
  ON h.kind = r.kind AND key_value = if(r.kind = 'name', lower(lookup_key), lookup_key)
 AND coalesce(written_at <= requested_at, true) AND coalesce(replaced_at > requested_at, true)
WHERE outcome IN ('found', 'absent')
GROUP BY request_id, outcome
"""
