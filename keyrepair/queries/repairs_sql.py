"""DuckDB SQL equivalents of the queries in ``queries.repairs``."""

from keyrepair.queries.common_sql import MAIN_ROWS, flagged_rows_sql, unpivot_keys_sql

SURVIVORS_BY_NAME = f"SELECT id, name, uuid FROM {MAIN_ROWS} WHERE name_survivor"

SURVIVORS_BY_UUID = f"SELECT id, uuid, name FROM {MAIN_ROWS} WHERE uuid_survivor"

DELETION_PLAN = f"SELECT id FROM {MAIN_ROWS} WHERE planned"

DUPLICATE_LOSERS = (
    f"SELECT id, pair_first AS winner_id FROM {MAIN_ROWS} WHERE loses_pair"
)

NAME_GROUP_LOSERS = (
    f"SELECT id, name_first AS winner_id FROM {MAIN_ROWS} WHERE loses_name"
)

UUID_GROUP_LOSERS = (
    f"SELECT id, uuid_first AS winner_id FROM {MAIN_ROWS} WHERE loses_uuid"
)

REPAIR_LOSERS = f"""
SELECT 'duplicate' AS rule, * FROM ({DUPLICATE_LOSERS})
UNION ALL SELECT 'name', * FROM ({NAME_GROUP_LOSERS})
UNION ALL SELECT 'uuid', * FROM ({UUID_GROUP_LOSERS})
"""

REPAIR_IDS = f"SELECT id FROM {MAIN_ROWS} WHERE deleted"

VERIFY_DELETIONS = f"""
SELECT id, if(planned, 'expected_only', 'actual_only') AS side
FROM {MAIN_ROWS} WHERE planned <> deleted
"""

KEYS_LOST_BY_REPAIR = f"""
SELECT kind, key_value, count(*) AS deleted_rows,
       if(kind = 'name',
          EXISTS (SELECT 1 FROM main_players p WHERE lower(p.name) = key_value),
          EXISTS (SELECT 1 FROM main_profiles p WHERE lower(p.uuid) = key_value)) AS in_use
FROM {unpivot_keys_sql(MAIN_ROWS)}
GROUP BY kind, key_value HAVING bool_and(deleted)
"""

ACCOUNT_IMPACT = f"""
SELECT account_id, count(*) AS players,
       count(*) FILTER (loses) AS affected_players,
       count(*) FILTER (loses AND NOT keeps) AS stranded_players
FROM (
    SELECT account_id,
           EXISTS (SELECT 1 FROM {MAIN_ROWS} WHERE deleted AND name_key = lower(p.name)) AS loses,
           EXISTS (SELECT 1 FROM {MAIN_ROWS} WHERE NOT deleted AND name_key = lower(p.name))
               AS keeps
    FROM main_players p WHERE account_id IS NOT NULL
)
GROUP BY account_id HAVING affected_players > 0
"""

UUID_REDIRECTS = f"""
WITH judged AS {MAIN_ROWS}
SELECT gone.uuid_key AS old_uuid, count(DISTINCT heir.id) AS heirs,
       if(heirs = 1, min(heir.id), NULL) AS new_id, if(heirs = 1, min(heir.uuid), NULL) AS new_uuid
FROM judged gone
LEFT JOIN (SELECT * FROM judged WHERE NOT deleted AND uuid IS NOT NULL) heir USING (name_key)
WHERE gone.uuid IS NOT NULL
GROUP BY gone.uuid_key HAVING bool_and(gone.deleted)
"""

RESOLVE_FINAL_SURVIVOR = f"""
WITH RECURSIVE beaten AS (
    SELECT id, min(winner_id) AS winner_id FROM ({REPAIR_LOSERS}) GROUP BY id
), walk AS (
    SELECT id, winner_id, winner_id AS final_id, 1 AS hops FROM beaten
    UNION ALL
    SELECT walk.id, walk.winner_id, beaten.winner_id, hops + 1
    FROM walk JOIN beaten ON beaten.id = walk.final_id
)
SELECT * FROM walk WHERE final_id NOT IN (SELECT id FROM beaten)
"""

REPAIR_DRY_RUN = (
    f"SELECT id, name, uuid, created_at, origin FROM {MAIN_ROWS} WHERE NOT deleted"
)

REPAIR_WITH_QUARANTINE = f"""
WITH complete AS {flagged_rows_sql("main_uuid WHERE name IS NOT NULL AND uuid IS NOT NULL")},
tangled AS (SELECT * FROM complete WHERE name_uuids > 1 AND uuid_names > 1)
SELECT id, name, uuid,
       CASE WHEN name_key IN (SELECT name_key FROM tangled)
              OR uuid_key IN (SELECT uuid_key FROM tangled) THEN 'quarantine'
            WHEN id = name_first AND id = uuid_first THEN 'keep'
            ELSE 'delete' END AS action
FROM complete
UNION ALL
SELECT id, name, uuid, 'incomplete' FROM main_uuid WHERE name IS NULL OR uuid IS NULL
"""

REPAIR_BY_AUTHORITY = """
SELECT m.id, m.name, m.uuid, p.uuid IS NOT NULL AS confirmed
FROM main_uuid m LEFT JOIN main_profiles p ON p.uuid = m.uuid AND lower(p.name) = lower(m.name)
QUALIFY (m.name IS NULL
         OR row_number() OVER (PARTITION BY lower(m.name) ORDER BY confirmed DESC, id) = 1)
    AND (m.uuid IS NULL
         OR row_number() OVER (PARTITION BY lower(m.uuid) ORDER BY confirmed DESC, id) = 1)
"""

DEDUPE_TYPED_KEYS = """
SELECT min(o_orderkey) AS o_orderkey, o_custkey, count(*) - 1 AS removed
FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY o_custkey, o_orderdate
UNION ALL
SELECT o_orderkey, o_custkey, 0 FROM orders WHERE o_custkey IS NULL OR o_orderdate IS NULL
"""
