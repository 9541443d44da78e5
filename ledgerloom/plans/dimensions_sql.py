"""Expected-result SQL (DuckDB dialect) of the reporting tables."""

from ledgerloom.plans.vault_sql import HASHED_RAW_ROWS_CTE

ACCOUNT_DIMENSION_SQL = f"""
WITH {HASHED_RAW_ROWS_CTE},
timed AS (
  SELECT r.*, coalesce(f.extracted_at, f.landed_at) AS known_at
  FROM raw_rows r JOIN landed_files f USING (file_id) WHERE r.id IS NOT NULL
),
last_loaded AS (
  SELECT * FROM timed
  QUALIFY row_number() OVER (PARTITION BY tenant_name, source_system, id, known_at
                             ORDER BY process_id DESC, line_no DESC) = 1
),
compared AS (
  SELECT *, struct_pack(a := name, b := email, c := country, d := amount, e := opened_on, f := status) AS content,
         lag(content) OVER account AS before, row_number() OVER account AS n
  FROM last_loaded WINDOW account AS (PARTITION BY tenant_name, source_system, id ORDER BY known_at)
),
opened AS (SELECT * FROM compared WHERE n = 1 OR content IS DISTINCT FROM before)
SELECT tenant_name, source_system, id, name, email, country, amount, opened_on, status, known_at AS valid_from,
       lead(known_at) OVER account AS valid_to,
       lead(known_at) OVER account IS NULL AS is_current
FROM opened WINDOW account AS (PARTITION BY tenant_name, source_system, id ORDER BY known_at)
"""

# Account state after the last file that landed before April 2026.
POINT_IN_TIME_SQL = f"""
WITH {HASHED_RAW_ROWS_CTE},
counted AS (
  SELECT * FROM hashed WHERE id IS NOT NULL AND process_id <= (
    SELECT max(process_id) FROM landed_files WHERE landed_at < '2026-04-01 00:00:00+00'::TIMESTAMPTZ)
)
SELECT tenant_name, id, name, email, country, amount, opened_on, status, source_system, diff_hash,
       process_id AS loaded_by,
       min(process_id) OVER (PARTITION BY tenant_name, id_hash, diff_hash) AS added_by
FROM counted
QUALIFY row_number() OVER (PARTITION BY tenant_name, id ORDER BY process_id DESC, line_no DESC) = 1
"""
