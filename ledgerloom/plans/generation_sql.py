"""Expected-result SQL (DuckDB dialect) for the generation and token-audit
queries, used as tests over the tables registered under their names."""

_NL = "chr(10)"

BUILD_PROMPTS_SQL = f"""
WITH ex AS (
  SELECT prompt_id,
         string_agg('Input:' || {_NL} || coalesce(input, '') || {_NL} || {_NL} || 'Output:' || {_NL}
                    || coalesce(output, '') || {_NL} || {_NL}, ''
                    ORDER BY position, coalesce(input, ''), coalesce(output, '')) AS shots,
         count(*) AS n
  FROM prompt_examples GROUP BY prompt_id
)
SELECT p.prompt_id,
       coalesce(ex.shots, '') || 'Input:' || {_NL} || p.question || {_NL} || {_NL} || 'Output:'
         || {_NL} AS prompt_text,
       coalesce(ex.n, 0)::INTEGER AS n_examples
FROM prompts p LEFT JOIN ex USING (prompt_id)
"""

_PARSED_CTE = """
parsed AS (
  SELECT *,
    CASE WHEN json_valid(body) THEN json_type(body, '$.results[0].generated_text') END AS t_type
  FROM (SELECT DISTINCT * FROM generation_responses)
),
parsed2 AS (
  SELECT response_id, prompt_id, attempt, status, received_at,
         CASE WHEN status = 200
              THEN CASE WHEN t_type = 'VARCHAR'
                        THEN json_extract_string(body, '$.results[0].generated_text') END
              ELSE body END AS text,
         coalesce(status = 200 AND t_type = 'VARCHAR', false) AS ok
  FROM parsed
),
finals AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY prompt_id
                   ORDER BY attempt DESC, received_at DESC, response_id DESC) AS rn FROM parsed2)
  WHERE rn = 1
)"""

PARSE_GENERATION_RESPONSES_SQL = """
WITH parsed AS (
  SELECT *,
    CASE WHEN json_valid(body) THEN json_type(body, '$.results[0].generated_text') END AS t_type
  FROM generation_responses
)
SELECT response_id, prompt_id, attempt, status,
       CASE WHEN status = 200
            THEN CASE WHEN t_type = 'VARCHAR'
                      THEN json_extract_string(body, '$.results[0].generated_text') END
            ELSE body END AS text,
       coalesce(status = 200 AND t_type = 'VARCHAR', false) AS ok
FROM parsed
"""

FINAL_GENERATION_PER_PROMPT_SQL = "WITH " + _PARSED_CTE + """
SELECT prompt_id, response_id, attempt, status, text, ok FROM finals
"""

GENERATION_OUTCOMES_SQL = "WITH " + _PARSED_CTE + """
SELECT p.model_id, r.attempt, r.status, count(*) AS n_responses,
       count(*) FILTER (WHERE r.ok) AS n_ok
FROM parsed2 r JOIN prompts p USING (prompt_id)
GROUP BY p.model_id, r.attempt, r.status
"""

PROMPTS_WITHOUT_OUTPUT_SQL = "WITH " + _PARSED_CTE + """
SELECT p.prompt_id, p.script_name,
       (SELECT count(DISTINCT response_id) FROM parsed2 r WHERE r.prompt_id = p.prompt_id)
         AS n_attempts,
       f.status AS last_status
FROM prompts p LEFT JOIN finals f USING (prompt_id)
WHERE NOT EXISTS (SELECT 1 FROM parsed2 r WHERE r.prompt_id = p.prompt_id AND r.ok)
"""

GENERATION_LATENCY_SQL = "WITH " + _PARSED_CTE + """,
d AS (
  SELECT p.model_id, (epoch_us(f.received_at) - epoch_us(p.created_at)) / 1e6 AS s
  FROM finals f JOIN prompts p USING (prompt_id)
)
SELECT model_id, count(*) AS n_prompts, floor(min(s))::BIGINT AS min_s,
       floor(max(s))::BIGINT AS max_s, avg(s) AS mean_s
FROM d GROUP BY model_id
"""

COLLATE_TRANSCRIPTS_SQL = "WITH " + _PARSED_CTE + ", bp AS (" + BUILD_PROMPTS_SQL + f""")
SELECT p.project_id, count(*) AS n_prompts,
       string_agg(bp.prompt_text || ' ' || coalesce(f.text, '') || {_NL}, ''
                  ORDER BY p.script_name, p.prompt_id) AS report
FROM prompts p JOIN bp USING (prompt_id) JOIN finals f USING (prompt_id)
GROUP BY p.project_id
"""

# Token decoding: three parts, base64url alphabet, UTF-8 JSON objects.
_B64 = ("try(decode(from_base64(translate(rtrim({p}, '='), '-_', '+/') || "
        "repeat('=', (4 - length(rtrim({p}, '=')) % 4) % 4))))")
_DECODED_TOKENS_CTE = f"""
parts AS (SELECT *, string_split(token, '.') AS p FROM token_log),
pre AS (
  SELECT *, CASE WHEN token IS NULL THEN 'null' WHEN len(p) <> 3 THEN 'parts'
                 WHEN NOT (regexp_full_match(p[1], '[A-Za-z0-9_-]*=*')
                           AND regexp_full_match(p[2], '[A-Za-z0-9_-]*=*')) THEN 'alphabet'
            END AS pre_reason
  FROM parts
),
texts AS (
  SELECT *, CASE WHEN pre_reason IS NULL AND length(rtrim(p[1], '=')) % 4 <> 1
                 THEN {_B64.format(p='p[1]')} END AS h,
            CASE WHEN pre_reason IS NULL AND length(rtrim(p[2], '=')) % 4 <> 1
                 THEN {_B64.format(p='p[2]')} END AS pl
  FROM pre
),
objs AS (
  SELECT *, coalesce(pre_reason, CASE WHEN h_obj AND pl_obj THEN NULL ELSE 'decode' END) AS reason
  FROM (SELECT *,
          coalesce(CASE WHEN json_valid(h) THEN json_type(h) = 'OBJECT' END, false) AS h_obj,
          coalesce(CASE WHEN json_valid(pl) THEN json_type(pl) = 'OBJECT' END, false) AS pl_obj
        FROM texts)
),
decoded AS (
  SELECT token_id, service, logged_at, token, reason, reason IS NULL AS well_formed,
         CASE WHEN reason IS NULL THEN h END AS header,
         CASE WHEN reason IS NULL THEN pl END AS payload,
         CASE WHEN reason IS NULL AND json_type(pl, '$.sub') = 'VARCHAR'
              THEN json_extract_string(pl, '$.sub') END AS sub,
         CASE WHEN reason IS NULL AND json_type(pl, '$.iss') = 'VARCHAR'
              THEN json_extract_string(pl, '$.iss') END AS iss,
         CASE WHEN reason IS NULL AND json_type(pl, '$.iat') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(pl, '$.iat') AS BIGINT) END AS iat,
         CASE WHEN reason IS NULL AND json_type(pl, '$.exp') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(pl, '$.exp') AS BIGINT) END AS exp
  FROM objs
),
checked AS (
  SELECT *, exp - epoch_us(logged_at) // 1000000 AS seconds_left,
         coalesce(exp - epoch_us(logged_at) // 1000000 <= 60, true) AS due
  FROM decoded
)"""

DECODE_TOKEN_LOG_SQL = "WITH " + _DECODED_TOKENS_CTE + """
SELECT token_id, well_formed, header, payload, sub, iss, iat, exp FROM decoded
"""

TOKENS_DUE_FOR_RENEWAL_SQL = "WITH " + _DECODED_TOKENS_CTE + """
SELECT token_id, service, seconds_left, due FROM checked
"""

TOKEN_RENEWAL_AUDIT_SQL = "WITH " + _DECODED_TOKENS_CTE + """
SELECT service, count(*) AS n_uses, count(DISTINCT token) AS n_tokens,
       count(*) FILTER (WHERE NOT well_formed) AS n_malformed,
       count(*) FILTER (WHERE well_formed AND exp IS NULL) AS n_no_exp,
       count(*) FILTER (WHERE seconds_left < 0) AS n_expired,
       count(*) FILTER (WHERE seconds_left BETWEEN 0 AND 60) AS n_near_expiry,
       count(*) FILTER (WHERE due) AS n_due
FROM checked GROUP BY service
"""

TOKEN_USE_AFTER_EXPIRY_SQL = "WITH " + _DECODED_TOKENS_CTE + """
SELECT token, max(sub) AS sub, max(exp) AS exp, count(*) AS n_late_uses,
       min(logged_at) AS first_late, max(logged_at) AS last_late
FROM checked WHERE well_formed AND seconds_left < 0 GROUP BY token
"""

TOKEN_LIFETIMES_SQL = "WITH " + _DECODED_TOKENS_CTE + """,
t AS (SELECT DISTINCT service, token, exp - iat AS life FROM decoded
      WHERE well_formed AND iat IS NOT NULL AND exp IS NOT NULL)
SELECT service, count(*) AS n_tokens, min(life) AS min_life, max(life) AS max_life,
       quantile_disc(life, 0.5) AS median_life
FROM t GROUP BY service
"""

MALFORMED_TOKEN_REPORT_SQL = "WITH " + _DECODED_TOKENS_CTE + """
SELECT service, reason, count(*) AS n_rows FROM decoded WHERE NOT well_formed
GROUP BY service, reason
"""

TOKEN_HOURLY_USAGE_SQL = "WITH " + _DECODED_TOKENS_CTE + """
SELECT service, time_bucket(INTERVAL 1 HOUR, logged_at) AS hour, count(*) AS n_uses,
       avg(due::INTEGER) AS due_share
FROM checked GROUP BY ALL
"""
