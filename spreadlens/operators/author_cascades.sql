-- Per author: cascades rooted at their posts (roots with something below) and the largest PD and MD.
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
  SELECT p.post_id, p.user.id AS user_id, p.rs::DOUBLE AS rs,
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
), roots AS (
  SELECT post_id FROM stored_posts WHERE post_id NOT IN (SELECT child_id FROM cascade_links)
)
SELECT user_id, count(*) AS cascades, max(pd)::BIGINT AS largest_pd, max(md) AS largest_md
FROM scored WHERE pd > 0 AND post_id IN (SELECT post_id FROM roots)
GROUP BY user_id
