-- One row per (kind, accepted line) the line meets, tested on top-level fields.
WITH ok AS (
  SELECT file_name, line_no, line, CAST(json_extract(line, '$.id') AS BIGINT) AS envelope_id,
    coalesce(json_type(line, '$.retweeted_status') <> 'NULL', false) AS rt,
    coalesce(json_type(line, '$.quoted_status') <> 'NULL', false) AS qt,
    coalesce(json_type(line, '$.in_reply_to_status_id') <> 'NULL', false) AS rp
  FROM capture_lines
  WHERE substr(line, 1, 1) = '{' AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT')
)
SELECT 'retweet' AS kind, file_name, line_no, envelope_id FROM ok WHERE rt
UNION ALL SELECT 'quote', file_name, line_no, envelope_id FROM ok WHERE qt
UNION ALL SELECT 'reply', file_name, line_no, envelope_id FROM ok WHERE rp
UNION ALL SELECT 'original', file_name, line_no, envelope_id FROM ok WHERE NOT rt AND NOT qt
UNION ALL SELECT 'plain', file_name, line_no, envelope_id FROM ok WHERE NOT rt AND NOT qt AND NOT rp
