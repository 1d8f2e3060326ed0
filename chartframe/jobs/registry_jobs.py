"""Jobs that maintain keyed tables: the live-file registry and the newest spec per goal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from chartframe.plans.registry import file_summaries, gone_files, registry_rows
from chartframe.session import output_dir
from chartframe.sources.tables import load_table

# Reference SQL (DuckDB) for the registry and the newest spec per goal.
FILE_REGISTRY_CURRENT_SQL = """
WITH a AS (SELECT DISTINCT file_id, lower(action) AS act, file_name, event_at, event_id FROM file_events),
f AS (SELECT file_id, bool_or(act = 'upload') AS up, bool_or(act = 'delete') AS del,
             min(event_at) FILTER (WHERE act = 'upload') AS uploaded_at, max(event_at) AS last_event_at,
             count(DISTINCT event_id) FILTER (WHERE act = 'rename') AS n_renames
      FROM a GROUP BY file_id),
n AS (SELECT file_id, file_name FROM a WHERE act IN ('upload', 'rename')
      QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY event_at DESC, event_id DESC) = 1)
SELECT f.file_id, n.file_name, f.uploaded_at, f.last_event_at, f.n_renames::BIGINT AS n_renames
FROM f LEFT JOIN n USING (file_id) WHERE up AND NOT del
"""

LATEST_SPEC_PER_GOAL_SQL = """
SELECT file_id, goal_index, spec_id, created_at, spec_json FROM chart_specs WHERE goal_index IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, goal_index ORDER BY created_at DESC, spec_id DESC) = 1
"""
