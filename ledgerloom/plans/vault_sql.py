"""Expected-result SQL (DuckDB dialect) for the vault queries, used as tests.

Each constant states what a query returns over the landing-zone tables
registered as views under their own names. They are independent of the
Spark code: DuckDB's regular expressions have no look-around, so fields are
cut by a left-to-right tokenizer instead.
"""


def _csv_parse_ctes(lines_sql: str, name: str, header: bool) -> str:
    """CTEs parsing account CSV lines (file_id, line_no, text, ...) into
    ``<name>``: typed fields and the malformed flag. Blank lines give no row
    when ``header``; headerless (bulk) parsing keeps them as one-field lines."""
    keep_rows = "line_no > 0 AND text <> ''" if header else "TRUE"
    return rf"""
{name}_lines AS ({lines_sql}),
{name}_tok AS (
  SELECT *, list_transform(
           regexp_extract_all(text || ',', '((?:"(?:[^"]|"")*"|[^,"])*),', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM {name}_lines WHERE {keep_rows}
),
{name}_raw AS (
  SELECT *, nullif(f[1], '') AS s_id, nullif(f[2], '') AS name, nullif(f[3], '') AS email,
         nullif(f[4], '') AS country, nullif(f[5], '') AS s_amount,
         nullif(f[6], '') AS s_opened, nullif(f[7], '') AS status
  FROM {name}_tok
),
{name}_parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(s_id, '[+-]?[0-9]+') THEN TRY_CAST(s_id AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(s_amount, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(s_amount AS DECIMAL(12,2)) END AS amount,
         CASE WHEN regexp_full_match(s_opened, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(s_opened AS DATE) END AS opened_on,
         len(f) AS n_fields
  FROM {name}_raw
),
{name} AS (
  SELECT * EXCLUDE (f, s_id, s_amount, s_opened, n_fields),
         (n_fields <> 7 OR (s_id IS NOT NULL AND id IS NULL)
          OR (s_amount IS NOT NULL AND amount IS NULL)
          OR (s_opened IS NOT NULL AND opened_on IS NULL)) AS malformed,
         (id IS NULL AND name IS NULL AND email IS NULL AND country IS NULL
          AND amount IS NULL AND opened_on IS NULL AND status IS NULL) AS all_null
  FROM {name}_parsed
)"""


# Every account CSV data line parsed: lineage, typed fields, malformed flag.
PARSED_ACCOUNT_LINES_CTE = _csv_parse_ctes(
    r"""SELECT l.file_id, l.line_no, regexp_replace(l.line, '\r$', '') AS text,
         f.process_id, f.spec_id, f.path
  FROM file_lines l JOIN landed_files f USING (file_id)
  WHERE f.kind = 'account_csv'""", "acct", header=True)

# Every line of every headerless bulk file parsed the same way.
PARSED_BULK_LINES_CTE = _csv_parse_ctes(
    r"""SELECT l.file_id, l.line_no, regexp_replace(l.line, '\r$', '') AS text
  FROM file_lines l JOIN landed_files f USING (file_id)
  WHERE f.kind = 'bulk_csv'""", "bulk", header=False)

# Raw rows of every load (spec with a tenant), with the four fingerprints.
HASHED_RAW_ROWS_CTE = PARSED_ACCOUNT_LINES_CTE + r""",
loads AS (
  SELECT a.*, s.tenant_name, s.source_system, s.on_bad, s.id_fields, s.sid_fields
  FROM acct a JOIN load_specs s USING (spec_id)
  WHERE s.tenant_name IS NOT NULL AND trim(s.tenant_name) <> ''
),
raw_rows AS (
  SELECT * FROM loads
  WHERE CASE WHEN lower(coalesce(on_bad, 'copy')) = 'reject'
             THEN NOT malformed AND id IS NOT NULL
             ELSE NOT all_null END
),
enc AS (
  SELECT *,
    CASE WHEN id IS NULL THEN 'N' ELSE length(id::VARCHAR)::VARCHAR || ':' || id::VARCHAR END AS e_id,
    CASE WHEN name IS NULL THEN 'N' ELSE length(name)::VARCHAR || ':' || name END AS e_name,
    CASE WHEN email IS NULL THEN 'N' ELSE length(email)::VARCHAR || ':' || email END AS e_email,
    CASE WHEN country IS NULL THEN 'N' ELSE length(country)::VARCHAR || ':' || country END AS e_country,
    CASE WHEN amount IS NULL THEN 'N' ELSE length(amount::VARCHAR)::VARCHAR || ':' || amount::VARCHAR END AS e_amount,
    CASE WHEN opened_on IS NULL THEN 'N' ELSE length(opened_on::VARCHAR)::VARCHAR || ':' || opened_on::VARCHAR END AS e_opened,
    CASE WHEN status IS NULL THEN 'N' ELSE length(status)::VARCHAR || ':' || status END AS e_status,
    CASE WHEN source_system IS NULL THEN 'N' ELSE length(source_system)::VARCHAR || ':' || source_system END AS e_source,
    CASE WHEN tenant_name IS NULL THEN 'N' ELSE length(tenant_name)::VARCHAR || ':' || tenant_name END AS e_tenant
  FROM raw_rows
),
hashed AS (
  SELECT *,
    md5(array_to_string(list_transform(list_sort(list_transform(id_fields, lambda x: lower(x))),
        lambda k: CASE k WHEN 'id' THEN e_id WHEN 'name' THEN e_name WHEN 'email' THEN e_email
                    WHEN 'country' THEN e_country WHEN 'amount' THEN e_amount
                    WHEN 'opened_on' THEN e_opened WHEN 'status' THEN e_status
                    WHEN 'source_system' THEN e_source WHEN 'tenant_name' THEN e_tenant END), '')) AS id_hash,
    md5(array_to_string(list_transform(list_sort(list_transform(sid_fields, lambda x: lower(x))),
        lambda k: CASE k WHEN 'id' THEN e_id WHEN 'name' THEN e_name WHEN 'email' THEN e_email
                    WHEN 'country' THEN e_country WHEN 'amount' THEN e_amount
                    WHEN 'opened_on' THEN e_opened WHEN 'status' THEN e_status
                    WHEN 'source_system' THEN e_source WHEN 'tenant_name' THEN e_tenant END), '')) AS sid_hash,
    md5(e_id || e_name || e_email || e_country || e_amount || e_opened || e_status
        || e_source || e_tenant) AS diff_hash
  FROM enc
),
hashed_raw AS (
  SELECT *, md5(e_id || e_name || e_email || e_country || e_amount || e_opened || e_status
                || e_source || e_tenant || '32:' || id_hash || '32:' || diff_hash) AS record_hash
  FROM hashed
),
core_rows AS (
  SELECT * FROM (
    SELECT *, min(process_id) OVER (PARTITION BY tenant_name, id_hash, diff_hash) AS first_pid
    FROM hashed_raw) WHERE process_id = first_pid
)"""

SCAN_CSV_TYPED_SQL = "WITH " + PARSED_ACCOUNT_LINES_CTE + """
SELECT file_id, line_no, id, name, email, country, amount, opened_on, status FROM acct
"""

SCAN_CSV_CORRUPT_SQL = "WITH " + PARSED_ACCOUNT_LINES_CTE + """
SELECT file_id, line_no, id, name, email, country, amount, opened_on, status,
       CASE WHEN malformed THEN text END AS bad_record
FROM acct
"""

ID_HASH_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """
SELECT file_id, line_no, id, id_hash FROM hashed_raw
"""

SID_HASH_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """
SELECT file_id, line_no, sid_hash FROM hashed_raw
"""

DIFF_HASH_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """
SELECT file_id, line_no, diff_hash FROM hashed_raw
"""

RECORD_HASH_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """
SELECT file_id, line_no, record_hash FROM hashed_raw
"""

# Core after the whole landing zone, without the load-time column.
CORE_AFTER_LANDING_ZONE_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """
SELECT id, name, email, country, amount, opened_on, status, source_system,
       id_hash, sid_hash, diff_hash, record_hash, process_id, tenant_name
FROM core_rows
"""

VAULT_QUARANTINE_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """
SELECT file_id, id, name, email, country, amount, opened_on, status,
       CASE WHEN malformed THEN text END AS bad_record
FROM loads WHERE id IS NULL
"""

UNSEEN_VERSIONS_OF_LATEST_LOAD_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """,
latest AS (SELECT max(process_id) AS pid FROM loads)
SELECT b.line_no, b.id, b.id_hash, b.diff_hash, b.tenant_name
FROM hashed_raw b, latest
WHERE b.process_id = latest.pid
  AND NOT EXISTS (SELECT 1 FROM hashed_raw h
                  WHERE h.process_id < latest.pid AND h.tenant_name = b.tenant_name
                    AND h.id_hash = b.id_hash AND h.diff_hash = b.diff_hash)
"""

VAULT_LOAD_COUNTS_SQL = "WITH " + HASHED_RAW_ROWS_CTE + """,
load_files AS (
  SELECT f.file_id, f.process_id, s.tenant_name
  FROM landed_files f JOIN load_specs s USING (spec_id)
  WHERE f.kind = 'account_csv' AND s.tenant_name IS NOT NULL AND trim(s.tenant_name) <> ''
),
per_load AS (
  SELECT lf.process_id, lf.file_id, lf.tenant_name,
         (SELECT count(*) FROM raw_rows r WHERE r.process_id = lf.process_id) AS raw_n,
         (SELECT count(*) FROM core_rows c WHERE c.process_id = lf.process_id) AS inserted
  FROM load_files lf
)
SELECT process_id, file_id, tenant_name,
       sum(raw_n) OVER (ORDER BY process_id)::BIGINT AS raw_rows,
       (sum(inserted) OVER (ORDER BY process_id) - inserted)::BIGINT AS core_rows_before,
       inserted::BIGINT AS inserted
FROM per_load
"""
