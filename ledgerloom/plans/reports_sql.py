"""Expected-result SQL (DuckDB dialect) for the vault reports and landing audits.

Used as tests: each states what its query returns over the landing-zone
tables registered as views under their own names.
"""

from ledgerloom.plans.vault_sql import (
    HASHED_RAW_ROWS_CTE, PARSED_ACCOUNT_LINES_CTE, PARSED_BULK_LINES_CTE,
)

_LOADED_FILES_CTE = """
loaded_files AS (
  SELECT f.file_id, f.process_id, s.tenant_name, s.source_system
  FROM landed_files f JOIN load_specs s USING (spec_id)
  WHERE f.kind = 'account_csv' AND s.tenant_name IS NOT NULL AND trim(s.tenant_name) <> ''
)"""

ACCOUNT_CURRENT_STATE_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """
SELECT tenant_name, id, name, email, country, amount, opened_on, status, source_system, process_id
FROM (SELECT *, row_number() OVER (PARTITION BY tenant_name, id
                                   ORDER BY process_id DESC, line_no DESC) AS rn
      FROM hashed_raw WHERE id IS NOT NULL)
WHERE rn = 1
"""

ACCOUNT_CHANGE_LOG_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """
SELECT tenant_name, id, process_id, line_no, diff_hash,
       row_number() OVER (PARTITION BY tenant_name, id ORDER BY process_id, line_no)::INTEGER
         AS version_no
FROM (SELECT *, lag(diff_hash) OVER (PARTITION BY tenant_name, id
                                     ORDER BY process_id, line_no) AS prev
      FROM hashed_raw WHERE id IS NOT NULL)
WHERE prev IS NULL OR prev <> diff_hash
"""

CORE_VERSIONS_PER_ENTITY_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """
SELECT tenant_name, id_hash, count(*) AS n_rows, count(DISTINCT diff_hash) AS n_versions,
       min(process_id) AS first_process_id, max(process_id) AS last_process_id
FROM core_rows GROUP BY tenant_name, id_hash
"""

TENANT_LOAD_SUMMARY_SQL = "WITH " + HASHED_RAW_ROWS_CTE + "," + _LOADED_FILES_CTE + """,
files AS (SELECT tenant_name, source_system, count(*) AS n_files FROM loaded_files GROUP BY ALL),
r AS (SELECT tenant_name, source_system, count(*) AS n FROM raw_rows GROUP BY ALL),
c AS (SELECT tenant_name, source_system, count(*) AS n FROM core_rows GROUP BY ALL),
q AS (SELECT tenant_name, source_system, count(*) AS n FROM loads WHERE id IS NULL GROUP BY ALL)
SELECT files.tenant_name, files.source_system, n_files,
       coalesce(r.n, 0)::BIGINT AS raw_rows, coalesce(c.n, 0)::BIGINT AS core_rows,
       coalesce(q.n, 0)::BIGINT AS quarantined
FROM files LEFT JOIN r USING (tenant_name, source_system)
LEFT JOIN c USING (tenant_name, source_system) LEFT JOIN q USING (tenant_name, source_system)
"""

RAW_CORE_RECONCILIATION_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """,
rv AS (SELECT DISTINCT tenant_name, id_hash, diff_hash FROM hashed_raw),
cv AS (SELECT DISTINCT tenant_name, id_hash, diff_hash FROM core_rows)
SELECT tenant_name,
       (SELECT count(*) FROM rv WHERE rv.tenant_name = t.tenant_name) AS raw_versions,
       (SELECT count(*) FROM cv WHERE cv.tenant_name = t.tenant_name) AS core_versions,
       (SELECT count(*) FROM rv WHERE rv.tenant_name = t.tenant_name AND NOT EXISTS (
          SELECT 1 FROM cv WHERE cv.tenant_name = rv.tenant_name AND cv.id_hash = rv.id_hash
            AND cv.diff_hash = rv.diff_hash)) AS missing
FROM (SELECT DISTINCT tenant_name FROM rv UNION SELECT DISTINCT tenant_name FROM cv) t
"""

TOP_ACCOUNTS_BY_LINES_SQL = "WITH " + PARSED_ACCOUNT_LINES_CTE + """,
c AS (SELECT id, count(*) AS n FROM acct WHERE id IS NOT NULL GROUP BY id),
tot AS (SELECT sum(n) AS t FROM c)
SELECT (row_number() OVER (ORDER BY n DESC, id))::INTEGER AS rank, id, n AS n_rows,
       n / t AS share
FROM c, tot ORDER BY n DESC, id LIMIT 10
"""

LANDING_FILE_PROFILE_SQL = "WITH " + PARSED_ACCOUNT_LINES_CTE + """,
files AS (SELECT file_id FROM landed_files WHERE kind = 'account_csv'),
tot AS (SELECT file_id, count(*) AS n_lines,
               count(*) FILTER (WHERE line_no > 0 AND text = '') AS n_blank
        FROM acct_lines GROUP BY file_id),
o AS (SELECT file_id, count(*) FILTER (WHERE all_null) AS n_all_empty,
             count(*) FILTER (WHERE malformed) AS n_malformed,
             count(*) FILTER (WHERE id IS NULL AND NOT all_null) AS n_null_id,
             count(*) FILTER (WHERE NOT malformed AND id IS NOT NULL) AS n_ok
      FROM acct GROUP BY file_id)
SELECT files.file_id, coalesce(n_lines, 0)::BIGINT AS n_lines,
       coalesce(n_blank, 0)::BIGINT AS n_blank, coalesce(n_all_empty, 0)::BIGINT AS n_all_empty,
       coalesce(n_malformed, 0)::BIGINT AS n_malformed,
       coalesce(n_null_id, 0)::BIGINT AS n_null_id, coalesce(n_ok, 0)::BIGINT AS n_ok
FROM files LEFT JOIN tot USING (file_id) LEFT JOIN o USING (file_id)
"""

HEADER_CHECK_SQL = "WITH " + PARSED_ACCOUNT_LINES_CTE + """,
files AS (SELECT file_id FROM landed_files WHERE kind = 'account_csv'),
h AS (SELECT file_id, text AS header FROM acct_lines WHERE line_no = 0),
rep AS (SELECT l.file_id, count(*) AS n FROM acct_lines l JOIN h
          ON l.file_id = h.file_id AND l.text = h.header
        WHERE l.line_no > 0 GROUP BY l.file_id)
SELECT files.file_id, h.header,
       coalesce(list_transform(string_split(h.header, ','), lambda x: lower(trim(x)))
                = ['id', 'name', 'email', 'country', 'amount', 'opened_on', 'status'], false)
         AS header_ok,
       coalesce(rep.n, 0)::BIGINT AS n_repeated_headers
FROM files LEFT JOIN h USING (file_id) LEFT JOIN rep USING (file_id)
"""

DUPLICATE_LINES_IN_BATCH_SQL = "WITH " + PARSED_ACCOUNT_LINES_CTE + """
SELECT file_id, text AS line, count(*) AS n_copies, min(line_no) AS first_line_no
FROM acct_lines WHERE line_no > 0 AND text <> ''
GROUP BY file_id, text HAVING count(*) >= 2
"""

REPLAYED_FILES_SQL = "WITH " + PARSED_ACCOUNT_LINES_CTE + """,
fl AS (SELECT file_id, spec_id, process_id FROM landed_files WHERE kind = 'account_csv'),
n AS (SELECT file_id, count(*) AS n FROM acct_lines GROUP BY file_id),
cand AS (
  SELECT a.file_id AS a_id, b.file_id AS b_id, b.process_id AS b_pid, a.spec_id, na.n
  FROM fl a JOIN fl b ON a.spec_id = b.spec_id AND b.process_id < a.process_id
  JOIN n na ON na.file_id = a.file_id JOIN n nb ON nb.file_id = b.file_id AND nb.n = na.n
),
same AS (
  SELECT c.a_id, c.b_id, c.b_pid, c.spec_id FROM cand c
  WHERE c.n = (SELECT count(*) FROM acct_lines la JOIN acct_lines lb
                 ON la.line_no = lb.line_no AND la.text = lb.text
               WHERE la.file_id = c.a_id AND lb.file_id = c.b_id)
)
SELECT a_id AS file_id, arg_min(b_id, b_pid) AS original_file_id, any_value(spec_id) AS spec_id
FROM same GROUP BY a_id
"""

LATE_FILES_SQL = """
WITH lf AS (
  SELECT file_id, kind, process_id, coalesce(spec_id::VARCHAR, 'kind:' || kind) AS grp,
         epoch_us(extracted_at) AS ext, epoch_us(landed_at) AS landed
  FROM landed_files
)
SELECT l.file_id, l.kind, ((l.landed - l.ext) // 1000000)::BIGINT AS lag_s,
       (SELECT count(*) FROM lf f
        WHERE f.grp = l.grp AND f.ext > l.ext AND f.process_id < l.process_id)::BIGINT
         AS n_overtaken
FROM lf l WHERE l.landed - l.ext > 86400000000
"""

QUARANTINE_PATH_COLLISIONS_SQL = """
SELECT regexp_extract(f.path, '([^/]*)$', 1) AS base_name, count(*) AS n_files,
       count(DISTINCT s.tenant_name) AS n_tenants
FROM landed_files f LEFT JOIN load_specs s USING (spec_id)
WHERE f.kind = 'account_csv'
GROUP BY 1 HAVING count(*) >= 2
"""

REFUSED_LOADS_SQL = """
SELECT f.file_id, f.path,
       CASE WHEN s.spec_id IS NULL THEN 'no_spec' ELSE 'no_tenant' END AS reason
FROM landed_files f LEFT JOIN load_specs s USING (spec_id)
WHERE f.kind IN ('account_csv', 'bulk_csv')
  AND (s.spec_id IS NULL OR s.tenant_name IS NULL OR trim(s.tenant_name) = '')
"""

BULK_LOAD_OUTCOMES_SQL = "WITH " + PARSED_BULK_LINES_CTE + """,
files AS (SELECT file_id FROM landed_files WHERE kind = 'bulk_csv'),
st AS (SELECT file_id, count(*) AS n_rows, min(line_no) FILTER (WHERE malformed) AS first_bad
       FROM bulk GROUP BY file_id)
SELECT files.file_id, st.first_bad IS NULL AS loaded, coalesce(st.n_rows, 0)::BIGINT AS n_rows,
       st.first_bad::INTEGER AS first_bad_line_no
FROM files LEFT JOIN st USING (file_id)
"""

BULK_COPY_ACCOUNTS_SQL = "WITH " + PARSED_BULK_LINES_CTE + """,
bad AS (SELECT DISTINCT file_id FROM bulk WHERE malformed)
SELECT id, name, email, country, amount, opened_on, status
FROM bulk WHERE file_id NOT IN (SELECT file_id FROM bad)
"""
