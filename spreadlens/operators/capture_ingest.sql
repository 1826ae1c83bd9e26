-- One row per captured post: first observation, merged counters, visibility and RS.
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
    row_number() OVER (ORDER BY arrival_ms NULLS LAST, envelope_id, position) AS seq
  FROM chain
), pobs AS (
  SELECT *, status_id AS post_id, role = 'quote' AS is_quote, CASE WHEN role = 'quote' THEN target_id END AS quote_to,
    reply_to IS NOT NULL AS is_reply,
    (retweet_count + 0.5 * reply_count + quote_count)::DOUBLE
      / CASE WHEN followers IS NULL OR followers <= 0 THEN 1.0 ELSE followers END AS rs_obs
  FROM obs WHERE role <> 'RT'
), first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY seq) AS k FROM pobs) WHERE k = 1
), rtd AS (
  SELECT target_id, user_id, status_id AS retweet_id, followers, created_at, arrival_ms FROM (
    SELECT *, row_number() OVER (PARTITION BY target_id, user_id ORDER BY seq) AS k
    FROM obs WHERE role = 'RT' AND user_id IS NOT NULL AND target_id IS NOT NULL
  ) WHERE k = 1
), credit AS (
  SELECT target_id AS post_id, coalesce(followers, 0)::DOUBLE AS v, 1 AS n_rt, 0 AS n_qt, 0 AS n_rp FROM rtd
  UNION ALL
  SELECT quote_to, coalesce(followers, 0)::DOUBLE, 0, 1, CASE WHEN is_reply AND reply_to = quote_to THEN 1 ELSE 0 END
  FROM first WHERE is_quote
  UNION ALL
  SELECT r.reply_to, 0.5 * coalesce(r.followers, 0), 0, 0, 1
  FROM first r JOIN first t ON t.post_id = r.reply_to
  WHERE r.is_quote AND r.is_reply AND r.reply_to <> r.quote_to AND t.seq < r.seq
), summed AS (
  SELECT post_id, sum(v) AS v, sum(n_rt) AS n_rt, sum(n_qt) AS n_qt, sum(n_rp) AS n_rp FROM credit GROUP BY post_id
), counters AS (
  SELECT post_id, max(retweet_count) AS retweet_count, max(quote_count) AS quote_count, max(favorite_count) AS favorite_count
  FROM pobs GROUP BY post_id
), pick AS (
  SELECT post_id, seq, rs_obs,
    row_number() OVER (PARTITION BY post_id ORDER BY retweet_count DESC NULLS LAST, seq) AS k_rt,
    row_number() OVER (PARTITION BY post_id ORDER BY favorite_count DESC NULLS LAST, seq) AS k_fav,
    row_number() OVER (PARTITION BY post_id ORDER BY quote_count DESC NULLS LAST, seq) AS k_qt
  FROM pobs
), rs AS (
  SELECT post_id, arg_max(rs_obs, seq) AS rs FROM pick WHERE k_rt = 1 OR k_fav = 1 OR k_qt = 1 GROUP BY post_id
)
SELECT f.post_id, f.created_at, f.user_id, f.is_quote, f.quote_to, f.is_reply, f.reply_to,
  c.retweet_count, f.reply_count, c.quote_count, c.favorite_count,
  coalesce(f.followers, 0)::DOUBLE + coalesce(s.v, 0) AS visibility_value,
  coalesce(s.n_rt, 0)::BIGINT AS visibility_count_rt,
  coalesce(s.n_qt, 0)::BIGINT AS visibility_count_quote,
  coalesce(s.n_rp, 0)::BIGINT AS visibility_count_reply,
  r.rs
FROM first f JOIN counters c USING (post_id) JOIN rs r USING (post_id) LEFT JOIN summed s USING (post_id)
