"""Reference SQL (DuckDB dialect) for the SSH anomaly features."""

from loglake.plans.ssh_sql import SSH_SILVER_CTE

FEATURES_CTE = SSH_SILVER_CTE + """
, freq AS (SELECT EventId, count(*) AS event_frequency FROM gold GROUP BY EventId)
, ev_codes AS (SELECT EventId, CAST(row_number() OVER (ORDER BY EventId) - 1 AS INTEGER) AS code
               FROM (SELECT DISTINCT EventId FROM gold WHERE EventId IS NOT NULL))
, host_codes AS (SELECT Component, CAST(row_number() OVER (ORDER BY Component) - 1 AS INTEGER) AS code
                 FROM (SELECT DISTINCT Component FROM gold WHERE Component IS NOT NULL))
, matrix AS (
  SELECT g.source_file, g.line_no AS LineId,
         coalesce(e.code, -1) AS event_encoded,
         CAST(hour(g.event_time) AS INTEGER) AS hour,
         CAST(isodow(g.event_time) - 1 AS INTEGER) AS day_of_week,
         CAST(g.EventId IN ('E9', 'E10') AS INTEGER) AS is_failed_login,
         CAST(g.EventId IN ('E12', 'E13') AS INTEGER) AS is_invalid_user,
         CAST(g.EventId IN ('E27') AS INTEGER) AS is_break_in_attempt,
         CAST(g.EventId IN ('E19', 'E21') AS INTEGER) AS is_auth_failure,
         coalesce(1.0 / f.event_frequency, 1.0) AS event_rarity,
         coalesce(h.code, -1) AS component_encoded
  FROM gold g LEFT JOIN ev_codes e ON g.EventId = e.EventId
  LEFT JOIN host_codes h ON g.Component = h.Component
  LEFT JOIN freq f ON g.EventId = f.EventId
)
"""

SSH_FEATURE_MATRIX = FEATURES_CTE + "SELECT * FROM matrix"

EVENT_RARITY = FEATURES_CTE + """
SELECT g.source_file, g.line_no AS LineId, g.EventId, f.event_frequency, 1.0 / f.event_frequency AS event_rarity
FROM gold g JOIN freq f ON g.EventId = f.EventId
"""

LABEL_CODES = FEATURES_CTE + """
SELECT 'EventId' AS field, EventId AS value, code FROM ev_codes
UNION ALL SELECT 'Component', Component, code FROM host_codes
"""

STANDARDIZE_FEATURES = FEATURES_CTE + """
, m AS (SELECT * FROM matrix WHERE hour IS NOT NULL)
SELECT source_file, LineId,
""" + ",\n".join(
    f"  coalesce((CAST({c} AS DOUBLE) - avg({c}) OVER ()) / NULLIF(stddev_pop({c}) OVER (), 0), 0.0) AS {c}"
    for c in [
        "event_encoded", "hour", "day_of_week", "is_failed_login", "is_invalid_user", "is_break_in_attempt",
        "is_auth_failure", "event_rarity", "component_encoded",
    ]
) + "\nFROM m\n"
