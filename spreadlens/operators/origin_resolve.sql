-- Origin of each accepted envelope: into the retweeted status, then down the quoted statuses.
WITH ok AS (
  SELECT file_name, line_no, CAST(json_extract(line, '$.id') AS BIGINT) AS envelope_id,
    coalesce(json_type(line, '$.retweeted_status') <> 'NULL', false) AS rt, line
  FROM capture_lines
  WHERE substr(line, 1, 1) = '{' AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT')
), b AS (
  SELECT file_name, line_no, envelope_id, rt,
    CASE WHEN rt THEN json_extract(line, '$.retweeted_status') ELSE line::JSON END AS s0
  FROM ok
), q AS (
  SELECT *,
    CASE WHEN coalesce(json_type(s0, '$.quoted_status') <> 'NULL', false) THEN json_extract(s0, '$.quoted_status') END AS s1
  FROM b
), q2 AS (
  SELECT *,
    CASE WHEN coalesce(json_type(s1, '$.quoted_status') <> 'NULL', false) THEN json_extract(s1, '$.quoted_status') END AS s2
  FROM q
), q3 AS (
  SELECT *,
    CASE WHEN coalesce(json_type(s2, '$.quoted_status') <> 'NULL', false) THEN json_extract(s2, '$.quoted_status') END AS s3
  FROM q2
), q4 AS (
  SELECT *,
    CASE WHEN coalesce(json_type(s3, '$.quoted_status') <> 'NULL', false) THEN json_extract(s3, '$.quoted_status') END AS s4
  FROM q3
), r AS (
  SELECT file_name, line_no, envelope_id,
    CAST(json_extract(coalesce(s4, s3, s2, s1, s0), '$.id') AS BIGINT) AS origin_id,
    (rt::INT + (s1 IS NOT NULL)::INT + (s2 IS NOT NULL)::INT + (s3 IS NOT NULL)::INT + (s4 IS NOT NULL)::INT)::INT AS hops
  FROM q4
)
SELECT file_name, line_no, envelope_id, origin_id, hops,
  origin_id IN (SELECT post_id FROM stored_posts) AS in_stored
FROM r
