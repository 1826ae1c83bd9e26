-- Kept lines that are JSON objects with an integer id, with their flat envelope fields.
WITH kept AS (
  SELECT file_name, line_no, line FROM capture_lines WHERE substr(line, 1, 1) = '{'
), ok AS (
  SELECT * FROM kept
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT
  file_name,
  line_no,
  CAST(json_extract(line, '$.id') AS BIGINT) AS envelope_id,
  TRY_CAST(json_extract_string(line, '$.timestamp_ms') AS BIGINT) AS arrival_ms,
  TRY_CAST(strptime(substr(json_extract_string(line, '$.created_at'), 5), '%b %d %H:%M:%S %z %Y') AS TIMESTAMPTZ) AS created_at,
  CAST(json_extract(line, '$.user.id') AS BIGINT) AS user_id,
  coalesce(json_type(line, '$.retweeted_status') NOT IN ('NULL'), false) AS is_retweet,
  coalesce(json_type(line, '$.quoted_status') NOT IN ('NULL'), false) AS has_quote,
  CAST(json_extract(line, '$.in_reply_to_status_id') AS BIGINT) AS reply_to
FROM ok
