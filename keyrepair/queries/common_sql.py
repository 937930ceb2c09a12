"""Subqueries shared by the DuckDB reference SQL."""

from __future__ import annotations


def flagged_rows_sql(table: str) -> str:
    """Build a subquery that adds key group statistics and plan/repair deletion flags to each row."""
    return f"""(
    SELECT *,
           name_rows > 1 OR uuid_rows > 1 AS affected,
           affected AND NOT name_survivor AND NOT uuid_survivor AS planned,
           pair_rows > 1 AND id <> pair_first AS loses_pair,
           name_uuids > 1 AND id <> name_first AS loses_name,
           uuid_names > 1 AND id <> uuid_first AS loses_uuid,
           loses_pair OR loses_name OR loses_uuid AS deleted
    FROM (
        SELECT *, lower(name) AS name_key, lower(uuid) AS uuid_key,
               count(name) OVER by_name AS name_rows,
               count(uuid) OVER by_uuid AS uuid_rows,
               count(name || uuid) OVER by_pair AS pair_rows,
               count(DISTINCT if(name IS NULL, NULL, lower(uuid))) OVER by_name AS name_uuids,
               count(DISTINCT if(uuid IS NULL, NULL, lower(name))) OVER by_uuid AS uuid_names,
               min(id) OVER by_name AS name_first,
               min(id) OVER by_uuid AS uuid_first,
               min(id) OVER by_pair AS pair_first,
               name_rows > 1 AND id = min(id) OVER (PARTITION BY name) AS name_survivor,
               uuid_rows > 1 AND id = min(id) OVER (PARTITION BY uuid) AS uuid_survivor
        FROM {table}
        WINDOW by_name AS (PARTITION BY lower(name)),
               by_uuid AS (PARTITION BY lower(uuid)),
               by_pair AS (PARTITION BY lower(name), lower(uuid))
    )
)"""


def is_orphan_sql(name_col: str, players_table: str = "main_players") -> str:
    return f"coalesce(lower({name_col}) NOT IN (SELECT lower(name) FROM {players_table}), false)"


def overlapping_keys_sql(table: str) -> str:
    flagged_rows = flagged_rows_sql(table)
    return f"""(
    (SELECT 'name' AS kind, name AS key_value FROM {flagged_rows} WHERE name_uuids > 1
     INTERSECT SELECT 'name', name FROM {flagged_rows} WHERE uuid_names > 1)
    UNION ALL
    (SELECT 'uuid', uuid FROM {flagged_rows} WHERE name_uuids > 1
     INTERSECT SELECT 'uuid', uuid FROM {flagged_rows} WHERE uuid_names > 1)
)"""


def affected_keys_sql(table: str) -> str:
    flagged_rows = flagged_rows_sql(table)
    return f"""(
    SELECT 'name' AS kind, name AS key_value FROM {flagged_rows} WHERE affected
    UNION SELECT 'uuid', uuid FROM {flagged_rows} WHERE affected
)"""


def case_drift_sql(table: str, players_table: str = "main_players") -> str:
    return f"""(
    SELECT DISTINCT p.name AS name1, m.name AS name2
    FROM {players_table} p JOIN {table} m ON lower(p.name) = lower(m.name) AND p.name <> m.name
)"""


def unpivot_keys_sql(relation: str) -> str:
    return f"""(
    SELECT 'name' AS kind, lower(name) AS key_value, lower(uuid) AS partner, *
    FROM {relation} WHERE name IS NOT NULL
    UNION ALL
    SELECT 'uuid', lower(uuid), lower(name), * FROM {relation} WHERE uuid IS NOT NULL
)"""


MAIN_ROWS = flagged_rows_sql("main_uuid")

INSERTS = "(SELECT DISTINCT * FROM uuid_writes WHERE op = 'insert')"

LATEST_WRITES = """(
    SELECT * FROM uuid_writes WHERE op IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, write_id DESC) = 1
)"""

PARSED_RESPONSES = """(
    SELECT *,
           if(outcome = 'found', profile ->> '$.id', NULL) AS profile_uuid,
           if(outcome = 'found', profile ->> '$.name', NULL) AS profile_name
    FROM (
        SELECT *,
               if(kind = 'name', document -> '$[0]', document) AS profile,
               kind = 'name' AND json_type(document) = 'ARRAY' AS is_list,
               CASE WHEN status IS NULL OR status NOT BETWEEN 200 AND 299
                         OR kind NOT IN ('uuid', 'name') THEN 'error'
                    WHEN status = 204 OR (is_list AND json_array_length(document) = 0) THEN 'absent'
                    WHEN is_list AND json_array_length(document) > 1 THEN 'multiple'
                    WHEN json_type(profile, '$.id') = 'VARCHAR'
                         AND json_type(profile, '$.name') = 'VARCHAR' THEN 'found'
                    ELSE 'malformed' END AS outcome
        FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS document FROM lookup_responses)
    )
)"""

LATEST_ANSWERS = f"""(
    SELECT * FROM {PARSED_RESPONSES}
    WHERE outcome IN ('found', 'absent') AND lookup_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, lookup_key ORDER BY requested_at DESC, request_id DESC
    ) = 1
)"""
