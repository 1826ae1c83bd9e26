-- Retweet, quote and reply flags of every accepted envelope.
SELECT
  file_name,
  line_no,
  CAST(json_extract(line, '$.id') AS BIGINT) AS envelope_id,
  coalesce(json_type(line, '$.retweeted_status') <> 'NULL', false) AS is_retweet,
  coalesce(json_type(line, '$.quoted_status') <> 'NULL', false) AS is_quote,
  coalesce(json_type(line, '$.in_reply_to_status_id') <> 'NULL', false) AS is_reply
FROM capture_lines
WHERE substr(line, 1, 1) = '{' AND json_valid(line) AND json_type(line) = 'OBJECT'
  AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT')
