-- Number of resembling posts per top post (top posts without any are omitted).
WITH RECURSIVE e AS (
  SELECT DISTINCT child_id, parent_id,
    CASE link_type WHEN 'RP' THEN 0.5 ELSE 1.0 END::DOUBLE AS w
  FROM cascade_links
), paths(start_id, node, d, w) AS (
  SELECT parent_id, child_id, 1, w FROM e
  UNION ALL
  SELECT p.start_id, e.child_id, p.d + 1, e.w FROM paths p JOIN e ON e.parent_id = p.node
), m AS (
  SELECT start_id AS id, sum(w / pow(2, d - 1)) AS md, count(*)::BIGINT AS pd FROM paths GROUP BY start_id
), s AS (
  SELECT p.post_id, p.rs::DOUBLE AS rs,
    (p.retweet_count + 0.5 * p.reply_count + p.quote_count)::DOUBLE
      / CASE WHEN p.visibility_value IS NULL OR p.visibility_value <= 0 THEN 1.0 ELSE p.visibility_value END AS rsa,
    p.visibility_value::DOUBLE AS visibility_value,
    coalesce(m.md, 0.0) AS md, coalesce(m.pd, 0)::BIGINT AS pd
  FROM stored_posts p LEFT JOIN m ON m.id = p.post_id
), b AS (
  SELECT min(rs) AS rs_lo, max(rs) AS rs_hi, min(rsa) AS rsa_lo, max(rsa) AS rsa_hi,
    min(visibility_value) AS v_lo, max(visibility_value) AS v_hi,
    min(md) AS md_lo, max(md) AS md_hi, min(pd)::DOUBLE AS pd_lo, max(pd)::DOUBLE AS pd_hi
  FROM s
), n AS (
  SELECT s.*,
    CASE WHEN rs IS NULL THEN NULL WHEN rs_hi = rs_lo THEN 0.0 ELSE (rs - rs_lo) / (rs_hi - rs_lo) END AS rs_normalized,
    CASE WHEN rsa IS NULL THEN NULL WHEN rsa_hi = rsa_lo THEN 0.0 ELSE (rsa - rsa_lo) / (rsa_hi - rsa_lo) END AS rsa_normalized,
    CASE WHEN visibility_value IS NULL THEN NULL WHEN v_hi = v_lo THEN 0.0 ELSE (visibility_value - v_lo) / (v_hi - v_lo) END AS visibility_normalized,
    CASE WHEN md IS NULL THEN NULL WHEN md_hi = md_lo THEN 0.0 ELSE (md - md_lo) / (md_hi - md_lo) END AS md_normalized,
    CASE WHEN pd IS NULL THEN NULL WHEN pd_hi = pd_lo THEN 0.0 ELSE (pd - pd_lo) / (pd_hi - pd_lo) END AS pd_normalized
  FROM s CROSS JOIN b
), scored AS (
  SELECT n.*,
    CASE WHEN (CASE WHEN rs_normalized IS NULL THEN 0 ELSE 1 END + CASE WHEN rsa_normalized IS NULL THEN 0 ELSE 1 END
               + CASE WHEN visibility_normalized IS NULL THEN 0 ELSE 0.4 END + CASE WHEN md_normalized IS NULL THEN 0 ELSE 1 END
               + CASE WHEN pd_normalized IS NULL THEN 0 ELSE 1 END) = 0 THEN NULL
    ELSE (coalesce(rs_normalized, 0) + coalesce(rsa_normalized, 0) + 0.4 * coalesce(visibility_normalized, 0)
          + coalesce(md_normalized, 0) + coalesce(pd_normalized, 0))
       / (CASE WHEN rs_normalized IS NULL THEN 0 ELSE 1 END + CASE WHEN rsa_normalized IS NULL THEN 0 ELSE 1 END
          + CASE WHEN visibility_normalized IS NULL THEN 0 ELSE 0.4 END + CASE WHEN md_normalized IS NULL THEN 0 ELSE 1 END
          + CASE WHEN pd_normalized IS NULL THEN 0 ELSE 1 END) END AS avg_m
  FROM n
), anchors AS (
  SELECT post_id FROM scored WHERE avg_m IS NOT NULL ORDER BY avg_m DESC, post_id ASC LIMIT 20
), f AS (
  SELECT post_id, user.verified AS verified, is_reply, is_quote, urls, hashtags, mentions,
    hour(created_at AT TIME ZONE 'UTC') AS hr,
    CASE WHEN text IS NULL THEN NULL ELSE greatest(length(regexp_replace(body, 'https?://[^ ]*', '', 'g'))
         - len(regexp_extract_all(body, 'https?://[^ ]*')), 0) END AS chars,
    CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(list_slice(toks, skip + 1, len(toks)),
         lambda x: NOT (starts_with(x, 'http://') OR starts_with(x, 'https://')))) END AS terms
  FROM (
    SELECT *, CASE WHEN is_reply
      THEN coalesce(list_position(list_transform(toks, lambda x: starts_with(x, '@')), false) - 1, len(toks)) ELSE 0 END AS skip
    FROM (
      SELECT *, CASE WHEN is_reply THEN regexp_replace(text, '(?s)^.[^ ]*(?: @[^ ]*)* ?', '') ELSE text END AS body,
        regexp_extract_all(text, '[^\t\n\v\f\r\x1c-\x1f\x85\pZ]+') AS toks
      FROM stored_posts
    )
  )
), d AS (
  SELECT *, coalesce(hr BETWEEN 7 AND 12, false) AS mo, coalesce(hr BETWEEN 13 AND 15, false) AS mi,
    coalesce(hr BETWEEN 16 AND 20, false) AS af, coalesce(hr BETWEEN 21 AND 23, false) AS ni,
    CASE WHEN urls IS NULL THEN 0 WHEN len(urls) > 0 THEN 1 ELSE 2 END AS u,
    CASE WHEN hashtags IS NULL THEN 0 WHEN len(hashtags) > 0 THEN 1 ELSE 2 END AS h,
    CASE WHEN mentions IS NULL THEN 0 WHEN len(mentions) > 0 THEN 1 ELSE 2 END AS m
  FROM f
), pairs AS (
  SELECT a.post_id AS anchor_id, c.post_id AS candidate_id,
    ((a.verified IS NOT DISTINCT FROM c.verified)::INT + (a.is_reply IS NOT DISTINCT FROM c.is_reply)::INT
     + (a.is_quote IS NOT DISTINCT FROM c.is_quote)::INT
     + (a.u = c.u AND a.u <> 2)::INT + (a.h = c.h AND a.h <> 2)::INT + (a.m = c.m AND a.m <> 2)::INT
     + (a.mo = c.mo)::INT + (a.mi = c.mi)::INT + (a.af = c.af)::INT + (a.ni = c.ni)::INT
     + coalesce(abs(a.chars - c.chars) <= 15, false)::INT + coalesce(abs(a.terms - c.terms) <= 3, false)::INT)::INT AS score
  FROM (SELECT * FROM d WHERE post_id IN (SELECT post_id FROM anchors)) a
  CROSS JOIN (SELECT * FROM d WHERE post_id NOT IN (SELECT post_id FROM anchors)) c
), kept AS (SELECT * FROM pairs WHERE score >= 9)
SELECT anchor_id, count(*) AS matches FROM kept GROUP BY anchor_id
