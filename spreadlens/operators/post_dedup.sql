-- One row per post, every column fixed by its first observation.
WITH ok AS (
  SELECT file_name, line_no, line,
    CAST(json_extract(line, '$.id') AS BIGINT) AS envelope_id,
    TRY_CAST(json_extract_string(line, '$.timestamp_ms') AS BIGINT) AS arrival_ms,
    coalesce(json_type(line, '$.retweeted_status') <> 'NULL', false) AS rt
  FROM capture_lines
  WHERE substr(line, 1, 1) = '{' AND json_valid(line) AND json_type(line) = 'OBJECT'
    AND json_type(line, '$.id') IN ('UBIGINT', 'BIGINT')
), l0 AS (
  SELECT *, CASE WHEN rt THEN json_extract(line, '$.retweeted_status') ELSE line::JSON END AS s0 FROM ok
), l1 AS (
  SELECT *, coalesce(json_type(s0, '$.quoted_status') <> 'NULL', false)
              AND coalesce(json_extract(s0, '$.is_quote_status')::BOOLEAN, false) AS g0 FROM l0
), l2 AS (
  SELECT *, CASE WHEN g0 THEN json_extract(s0, '$.quoted_status') END AS s1 FROM l1
), l3 AS (
  SELECT *, coalesce(json_type(s1, '$.quoted_status') <> 'NULL', false)
              AND coalesce(json_extract(s1, '$.is_quote_status')::BOOLEAN, false) AS g1 FROM l2
), l4 AS (
  SELECT *, CASE WHEN g1 THEN json_extract(s1, '$.quoted_status') END AS s2 FROM l3
), l5 AS (
  SELECT *, coalesce(json_type(s2, '$.quoted_status') <> 'NULL', false)
              AND coalesce(json_extract(s2, '$.is_quote_status')::BOOLEAN, false) AS g2 FROM l4
), l6 AS (
  SELECT *, CASE WHEN g2 THEN json_extract(s2, '$.quoted_status') END AS s3 FROM l5
), l7 AS (
  SELECT *, coalesce(json_type(s3, '$.quoted_status') <> 'NULL', false)
              AND coalesce(json_extract(s3, '$.is_quote_status')::BOOLEAN, false) AS g3,
    1 + g0::INT + g1::INT + g2::INT AS nlev
  FROM l6
), chain AS (
  SELECT file_name, line_no, envelope_id, arrival_ms, nlev AS position, 'RT' AS role, line::JSON AS s,
    CAST(json_extract(s0, '$.id') AS BIGINT) AS target_id FROM l7 WHERE rt
  UNION ALL
  SELECT file_name, line_no, envelope_id, arrival_ms, nlev - 1, CASE WHEN g0 THEN 'quote' ELSE 'normal' END, s0,
    CASE WHEN g0 THEN CAST(json_extract(s0, '$.quoted_status.id') AS BIGINT) END FROM l7
  UNION ALL
  SELECT file_name, line_no, envelope_id, arrival_ms, nlev - 2, CASE WHEN g1 THEN 'quote' ELSE 'normal' END, s1,
    CASE WHEN g1 THEN CAST(json_extract(s1, '$.quoted_status.id') AS BIGINT) END FROM l7 WHERE g0
  UNION ALL
  SELECT file_name, line_no, envelope_id, arrival_ms, nlev - 3, CASE WHEN g2 THEN 'quote' ELSE 'normal' END, s2,
    CASE WHEN g2 THEN CAST(json_extract(s2, '$.quoted_status.id') AS BIGINT) END FROM l7 WHERE g1
  UNION ALL
  SELECT file_name, line_no, envelope_id, arrival_ms, nlev - 4, CASE WHEN g3 THEN 'quote' ELSE 'normal' END, s3,
    CASE WHEN g3 THEN CAST(json_extract(s3, '$.quoted_status.id') AS BIGINT) END FROM l7 WHERE g2
), obs AS (
  SELECT file_name, line_no, envelope_id, arrival_ms, position::INT AS position, role, target_id,
    CAST(json_extract(s, '$.id') AS BIGINT) AS status_id,
    CAST(json_extract(s, '$.user.id') AS BIGINT) AS user_id,
    CAST(json_extract(s, '$.user.followers_count') AS BIGINT) AS followers,
    CAST(json_extract(s, '$.in_reply_to_status_id') AS BIGINT) AS reply_to,
    CAST(json_extract(s, '$.retweet_count') AS BIGINT) AS retweet_count,
    CAST(json_extract(s, '$.reply_count') AS BIGINT) AS reply_count,
    CAST(json_extract(s, '$.quote_count') AS BIGINT) AS quote_count,
    CAST(json_extract(s, '$.favorite_count') AS BIGINT) AS favorite_count,
    TRY_CAST(strptime(substr(json_extract_string(s, '$.created_at'), 5), '%b %d %H:%M:%S %z %Y') AS TIMESTAMPTZ) AS created_at,
    row_number() OVER (ORDER BY arrival_ms NULLS LAST, envelope_id, position) AS seq,
    s
  FROM chain
), flat AS (
  SELECT *, coalesce(json_extract(s, '$.truncated')::BOOLEAN, false) AS is_long,
    CASE WHEN coalesce(json_extract(s, '$.truncated')::BOOLEAN, false)
      THEN json_extract_string(s, '$.extended_tweet.full_text') ELSE json_extract_string(s, '$.text') END AS text,
    CASE WHEN coalesce(json_extract(s, '$.truncated')::BOOLEAN, false)
      THEN json_extract(s, '$.extended_tweet.entities') ELSE json_extract(s, '$.entities') END AS ents,
    CAST(json_extract(s, '$.display_text_range[1]') AS INT) AS end0,
    CAST(json_extract(s, '$.extended_tweet.display_text_range[1]') AS INT) AS end1
  FROM obs WHERE role <> 'RT'
), rows AS (
  SELECT *, status_id AS post_id, role = 'quote' AS is_quote, CASE WHEN role = 'quote' THEN target_id END AS quote_to,
    reply_to IS NOT NULL AS is_reply,
    coalesce(CASE WHEN is_long THEN end0 + end1 ELSE end0 END, -1)::INT AS characters,
    len(regexp_extract_all(text, '[^\t\n\v\f\r\x1c-\x1f\x85\pZ]+'))::INT AS terms_count
  FROM flat
)
SELECT post_id, created_at, text, json_extract_string(s, '$.lang') AS lang, user_id, followers, is_quote, quote_to,
  is_reply, reply_to, reply_count, characters, terms_count, arrival_ms AS first_seq_arrival
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY seq) AS k FROM rows) WHERE k = 1
