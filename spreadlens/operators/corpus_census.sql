-- Accepted envelopes counted in total and by kind, tested on top-level fields.
WITH ok AS (
  SELECT line FROM capture_lines
  WHERE substr(line, 1, 1) = '{' AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT')
), k AS (
  SELECT
    coalesce(json_type(line, '$.retweeted_status') <> 'NULL', false) AS rt,
    coalesce(json_type(line, '$.quoted_status') <> 'NULL', false) AS qt,
    coalesce(json_type(line, '$.in_reply_to_status_id') <> 'NULL', false) AS rp
  FROM ok
)
SELECT
  count(*) AS envelopes,
  count(*) FILTER (WHERE rt) AS retweets,
  count(*) FILTER (WHERE qt) AS quotes,
  count(*) FILTER (WHERE NOT rt AND NOT qt) AS originals,
  count(*) FILTER (WHERE rp) AS replies
FROM k
