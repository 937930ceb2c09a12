"""DuckDB reference SQL for the parts of ``queries.estimates`` that have exact results."""

from keyrepair.queries.common_sql import LATEST_ANSWERS, MAIN_ROWS

IDS_PER_STRATUM = f"""
SELECT CASE WHEN name_rows > 1 THEN if(uuid_rows > 1, 'both', 'name')
            ELSE if(uuid_rows > 1, 'uuid', 'clean') END AS stratum,
       list(id) AS ids
FROM {MAIN_ROWS} GROUP BY stratum
"""

KEEP_LABELS = f"""
SELECT id, (SELECT arg_max(verdict, (reviewed_at, review_id)) FROM row_reviews r
            WHERE r.id = m.id AND verdict IN ('keep', 'drop')) AS label
FROM {MAIN_ROWS} m WHERE affected
"""

CONTRADICTION_LABELS = f"""
SELECT min(id) AS id,
       any_value(outcome = 'absent' OR lower(profile_name) <> lower(name)) AS contradicted
FROM main_uuid LEFT JOIN {LATEST_ANSWERS} ON kind = 'uuid' AND lookup_key = uuid
WHERE name IS NOT NULL AND uuid IS NOT NULL GROUP BY name, uuid
"""
