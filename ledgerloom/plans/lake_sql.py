"""Expected-result SQL (DuckDB dialect) for the summary-text loads and requests
reports, used as tests over the tables registered under their names."""

_SUMMARY_LINES_CTE = r"""
st AS (
  SELECT l.file_id, l.line_no, regexp_replace(l.line, '\r$', '') AS value, f.process_id
  FROM file_lines l JOIN landed_files f USING (file_id)
  WHERE f.kind = 'summary_txt' AND l.line_no > 0
),
pd AS (
  SELECT file_id, line_no, process_id,
         string_split(replace(replace(value, '"', ''), chr(13) || chr(10), ''), ',') AS p
  FROM st
),
summary AS (
  SELECT file_id, line_no, process_id, p[1] AS customer_id, p[2] AS "Frequency",
         p[3] AS recency, p[4] AS "T", p[5] AS monetary_value
  FROM pd
),
current_summary AS (
  SELECT * FROM summary WHERE process_id = (
    SELECT max(process_id) FROM landed_files WHERE kind = 'summary_txt')
)"""


def _plain_int(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({x}) AS INTEGER) END")


def _plain_decimal(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST(trim({x}) AS DECIMAL(12,2)) END")


_MAPPED = (f"customer_id, {_plain_int('\"Frequency\"')} AS frequency, "
           f"{_plain_int('recency')} AS recency, {_plain_int('\"T\"')} AS tenure, "
           f"{_plain_decimal('monetary_value')} AS monetary_value")

SCAN_TEXT_LINES_SQL = "WITH " + _SUMMARY_LINES_CTE + """
SELECT file_id, line_no, value FROM st
"""

PARSE_DELIMITED_SQL = "WITH " + _SUMMARY_LINES_CTE + """
SELECT file_id, line_no, customer_id, "Frequency", recency, "T", monetary_value FROM summary
"""

APPLY_MAPPING_SQL = "WITH " + _SUMMARY_LINES_CTE + f"""
SELECT file_id, line_no, {_MAPPED} FROM summary
"""

TEXT_TO_TABLE_SQL = "WITH " + _SUMMARY_LINES_CTE + """
SELECT customer_id, "Frequency", recency, "T", monetary_value FROM current_summary
"""

SUMMARY_TO_LAKE_SQL = "WITH " + _SUMMARY_LINES_CTE + f"""
SELECT {_MAPPED} FROM current_summary
"""

SUMMARY_DUPLICATE_CUSTOMERS_SQL = "WITH " + _SUMMARY_LINES_CTE + """
SELECT customer_id, count(*) AS n_lines,
       count(DISTINCT ("Frequency", recency, "T", monetary_value, customer_id)) AS n_variants
FROM current_summary GROUP BY customer_id HAVING count(*) >= 2
"""

# Request classes: JSON object check and numeric feature keys.
_FEATURES = ["frequency", "recency_days", "tenure_days", "monetary_value", "avg_basket",
             "return_ratio", "web_share", "support_tickets"]
_USABLE = " + ".join(
    f"(CASE WHEN json_type(body, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 1 ELSE 0 END)"
    for f in _FEATURES)
_CLASSIFIED_CTE = f"""
valid AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object
  FROM prediction_requests
),
usable AS (
  SELECT *, CASE WHEN is_object THEN {_USABLE} END AS n_usable FROM valid
),
classified AS (
  SELECT *, CASE WHEN NOT is_object THEN 'invalid_json'
                 WHEN n_usable = 0 THEN 'no_features'
                 WHEN n_usable < 8 THEN 'partial' ELSE 'complete' END AS class
  FROM usable
)"""

REQUEST_VALIDATION_REPORT_SQL = "WITH " + _CLASSIFIED_CTE + """
SELECT client_id, class, count(*) AS n_requests, count(DISTINCT request_id) AS n_distinct
FROM classified GROUP BY client_id, class
"""

REQUEST_RETRIES_SQL = """
SELECT request_id, count(*) AS n_rows, min(received_at) AS first_received,
       max(received_at) AS last_received, count(DISTINCT body) = 1 AS same_body
FROM prediction_requests GROUP BY request_id HAVING count(*) > 1
"""

CLIENT_DAILY_VOLUME_SQL = """
WITH per AS (
  SELECT client_id, (timezone('UTC', received_at))::DATE AS day, count(*) AS n_requests
  FROM prediction_requests GROUP BY ALL
)
SELECT client_id, day, n_requests, n_requests / sum(n_requests) OVER (PARTITION BY day) AS share
FROM per
"""
