"""DuckDB SQL equivalents of the queries in ``queries.migrations``."""

from keyrepair.queries.common_sql import (
    MAIN_ROWS,
    affected_keys_sql,
    case_drift_sql,
    flagged_rows_sql,
    is_orphan_sql,
    overlapping_keys_sql,
)
from keyrepair.queries.profiles_sql import (
    CHECK_NAME_SURVIVORS,
    CHECK_PROFILE_EXISTENCE,
    CHECK_UUID_SURVIVORS,
    REFRESH_PROFILE_SNAPSHOT,
)


def _report_row_counts_sql(table: str) -> str:
    rows = flagged_rows_sql(table)
    return f"""(
    SELECT 'duplicates' AS stage, count(*) AS row_count FROM {rows} WHERE pair_rows > 1
    UNION ALL SELECT 'by_name', count(*) FROM {rows} WHERE name_rows > 1
    UNION ALL SELECT 'by_uuid', count(*) FROM {rows} WHERE uuid_rows > 1
    UNION ALL SELECT 'affected', count(*) FROM {affected_keys_sql(table)}
    UNION ALL SELECT 'orphans', count(*) FROM {table} WHERE {is_orphan_sql("name")}
    UNION ALL SELECT 'case_drift', count(*) FROM {case_drift_sql(table)}
)"""


def _precheck_failure_sql(prefix: str) -> str:
    """Build a subquery that returns the first failed precheck validation, or null if all pass."""
    return f"""(
    SELECT CASE WHEN EXISTS {overlapping_keys_sql(f"{prefix}uuid")} THEN 'overlap'
                WHEN count(*) > 0 THEN 'authority' END
    FROM (
        SELECT *, {is_orphan_sql("name", f"{prefix}players")} AS orphan,
               (SELECT count(*) FROM {prefix}profiles n WHERE lower(n.name) = name_key) AS named
        FROM {flagged_rows_sql(f"{prefix}uuid")} WHERE affected
    ) r
    LEFT JOIN {prefix}profiles p ON p.uuid = r.uuid
    WHERE named <> if(orphan, 0, 1)
       OR uuid_survivor AND orphan AND p.uuid IS NOT NULL
       OR (uuid_survivor OR name_survivor) AND NOT orphan
          AND NOT coalesce(lower(p.name) = name_key, false)
)"""


def migration_failure_sql(table: str) -> str:
    """Build a subquery that returns the first failed migration check, or null if all pass."""
    return f"""(
    SELECT CASE WHEN bool_or(planned <> deleted) THEN 'plan_mismatch'
                WHEN count(name_key) FILTER (NOT deleted)
                     > count(DISTINCT name_key) FILTER (NOT deleted)
                  OR count(uuid_key) FILTER (NOT deleted)
                     > count(DISTINCT uuid_key) FILTER (NOT deleted) THEN 'not_unique' END
    FROM {flagged_rows_sql(table)}
)"""


def _outcome_sql(prefix: str) -> str:
    return f"""
SELECT '{prefix}' AS prefix, coalesce(stopped, refused, 'migrated') AS outcome, rows_before,
       if(stopped IS NULL, ids, NULL) AS planned,
       rows_before - if(outcome = 'migrated', ids, 0) AS rows_after,
       if(outcome = 'migrated', rows_before, NULL) AS backup_rows
FROM (
    SELECT count(*) AS rows_before, count(*) FILTER (planned) AS ids,
           {_precheck_failure_sql(prefix)} AS stopped, {migration_failure_sql(f"{prefix}uuid")} AS refused
    FROM {flagged_rows_sql(f"{prefix}uuid")}
)
"""


def _description(table: str, id_column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
       min({id_column}) AS min_id, max({id_column}) AS max_id,
       count(*) - count(name) AS null_names, CAST(max(length(name)) AS INT) AS longest_name
FROM {table}
"""


SNAPSHOT_SOURCE_TABLES = "UNION ALL".join(
    _description(prefix + table, id_column)
    for prefix in ("main_", "annex_")
    for table, id_column in (("uuid", "id"), ("players", "player_id"))
)

PRECHECK_AUDIT = f"""
WITH affected AS {affected_keys_sql("main_uuid")}, overlap AS {overlapping_keys_sql("main_uuid")}
SELECT CASE stage WHEN 'by_name' THEN 'repeated_name_rows' WHEN 'by_uuid' THEN 'repeated_uuid_rows'
                  ELSE stage END AS metric,
       row_count AS value
FROM {_report_row_counts_sql("main_uuid")} WHERE stage <> 'affected'
UNION ALL SELECT 'affected_uuids', count(*) FROM affected WHERE kind = 'uuid'
UNION ALL SELECT 'affected_names', count(*) FROM affected WHERE kind = 'name'
UNION ALL SELECT 'overlap_uuids', count(*) FROM overlap WHERE kind = 'uuid'
UNION ALL SELECT 'overlap_names', count(*) FROM overlap WHERE kind = 'name'
"""

PRECHECK_PLAN = f"""
SELECT id, {_precheck_failure_sql("annex_")} IS NULL AS plan_saved
FROM {flagged_rows_sql("annex_uuid")} WHERE planned
"""

PRECHECK_RESTART = f"""
WITH sizes AS (
    SELECT *, stage IN ('duplicates', 'by_name', 'by_uuid') AS early
    FROM {_report_row_counts_sql("main_uuid")}
)
SELECT 1 AS run, stage, row_count, false AS reused FROM sizes WHERE early
UNION ALL SELECT 2, stage, row_count, early FROM sizes
UNION ALL SELECT 3, stage, row_count, false FROM {_report_row_counts_sql("uuid_backup")}
"""

_VIOLATIONS_BY_KEY = f"""(
    SELECT 'existence' AS check_name, name AS key_value, reason FROM ({CHECK_PROFILE_EXISTENCE})
    UNION ALL
    SELECT 'uuid_survivor', uuid, reason FROM ({CHECK_UUID_SURVIVORS}) JOIN main_uuid USING (id)
    UNION ALL
    SELECT 'name_survivor', name, reason FROM ({CHECK_NAME_SURVIVORS}) JOIN main_uuid USING (id)
)"""

PRECHECK_AFTER_AUTHORITY_CHANGE = f"""
WITH refreshed AS ({REFRESH_PROFILE_SNAPSHOT})
SELECT coalesce(b.check_name, a.check_name) AS check_name,
       coalesce(b.key_value, a.key_value) AS key_value,
       b.reason AS reason_before, a.reason AS reason_after,
       CASE WHEN b.reason IS NULL THEN 'opened' WHEN a.reason IS NULL THEN 'closed'
            WHEN b.reason <> a.reason THEN 'changed' ELSE 'same' END AS change
FROM {_VIOLATIONS_BY_KEY} b
FULL JOIN {_VIOLATIONS_BY_KEY.replace("main_profiles", "refreshed")} a
  ON b.check_name = a.check_name AND b.key_value IS NOT DISTINCT FROM a.key_value
"""

EXCHANGE_RESULTS_FOLDER = f"""
WITH judged AS {flagged_rows_sql("annex_uuid")}, spellings AS {affected_keys_sql("annex_uuid")},
asked AS (
    SELECT * FROM spellings
    WHERE key_value IS NOT NULL AND NOT EXISTS {overlapping_keys_sql("annex_uuid")}
), by_name AS (
    SELECT key_value, name, uuid, count(*) OVER (PARTITION BY key_value) AS matches
    FROM asked LEFT JOIN annex_profiles ON lower(name) = lower(key_value) WHERE kind = 'name'
)
SELECT section, key_value, id, name, uuid, count, unique_count FROM (
    SELECT 'duplicates' AS section, id, name, uuid, pair_rows AS count
    FROM judged WHERE pair_rows > 1
    UNION ALL BY NAME
    SELECT 'uuid_conflicts' AS section, id, name, uuid, name_rows AS count,
           name_uuids AS unique_count
    FROM judged WHERE name_rows > 1
    UNION ALL BY NAME
    SELECT 'name_conflicts' AS section, id, name, uuid, uuid_rows AS count,
           uuid_names AS unique_count
    FROM judged WHERE uuid_rows > 1
    UNION ALL BY NAME
    SELECT 'dangling_uuids' AS section, id, name, uuid
    FROM annex_uuid WHERE {is_orphan_sql("name", "annex_players")}
    UNION ALL BY NAME
    SELECT 'case_inconsistent_names' AS section, name1 AS key_value, name2 AS name
    FROM {case_drift_sql("annex_uuid", "annex_players")}
    UNION ALL BY NAME
    SELECT if(kind = 'name', 'affectedNames', 'affectedUuids') AS section, key_value FROM spellings
    UNION ALL BY NAME
    SELECT 'uuid2profile' AS section, key_value, name, uuid
    FROM asked LEFT JOIN annex_profiles ON uuid = key_value WHERE kind = 'uuid'
    UNION ALL BY NAME
    SELECT 'name2profile' AS section, key_value, name, uuid
    FROM by_name WHERE NOT EXISTS (FROM by_name WHERE matches > 1)
    UNION ALL BY NAME
    SELECT 'ids_to_delete' AS section, id FROM ({PRECHECK_PLAN}) WHERE plan_saved
)
"""

_EDITS = ", ".join(
    f"if(m.{column} IS DISTINCT FROM b.{column}, '{column}', NULL)"
    for column in ("name", "uuid", "created_at", "origin")
)

MIGRATE_CHANGED_SURVIVORS = f"""
SELECT m.id, if(b.id IS NULL, 'added', 'edited') AS change,
       if(b.id IS NULL, NULL, concat_ws(',', {_EDITS})) AS changed_columns,
       coalesce(b.name_survivor OR b.uuid_survivor, false) AS was_survivor
FROM {MAIN_ROWS} m LEFT JOIN {flagged_rows_sql("uuid_backup")} b ON b.id = m.id
WHERE NOT m.deleted AND changed_columns IS DISTINCT FROM ''
"""

MIGRATE_TABLE = f"""
SELECT id, name, uuid, created_at, origin FROM {flagged_rows_sql("annex_uuid")}
WHERE NOT deleted OR {migration_failure_sql("annex_uuid")} IS NOT NULL
"""

MIGRATE_STALE_PLAN = f"""
SELECT id, if(planned, 'expected_only', 'actual_only') AS side
FROM (SELECT id, planned FROM {flagged_rows_sql("uuid_backup")} WHERE planned)
FULL JOIN (SELECT id, deleted FROM {MAIN_ROWS} WHERE deleted) USING (id)
WHERE planned IS NULL OR deleted IS NULL
"""

MIGRATE_RESTART = f"""
SELECT 'live' AS table_role, id, name, uuid FROM ({MIGRATE_TABLE})
UNION ALL
SELECT 'backup', id, name, uuid FROM annex_uuid WHERE {migration_failure_sql("annex_uuid")} IS NULL
"""

MIGRATE_UNDER_READERS = f"""
SELECT unnest(['staged', 'verified', 'backed_up', 'rolled_back']) AS step, count(*) AS live_rows,
       count(name) - count(DISTINCT lower(name)) AS surplus_names
FROM annex_uuid
UNION ALL
SELECT 'swapped', count(*), count(name) - count(DISTINCT lower(name)) FROM ({MIGRATE_TABLE})
"""

MIGRATE_BEHIND_VIEW = MIGRATE_UNDER_READERS

MIGRATE_ROLLBACK = """
SELECT 'live' AS table_role, * FROM uuid_backup
UNION ALL
SELECT 'displaced', * FROM (SELECT * FROM main_uuid EXCEPT SELECT * FROM uuid_backup)
"""

PRECHECK_AND_MIGRATE = f"{_outcome_sql('main_')} UNION ALL {_outcome_sql('annex_')}"
