-- MD and PD on every vertex (0 where nothing lies below), with is_post.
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
), ids AS (
  SELECT post_id AS id, true AS p, false AS c FROM stored_posts
  UNION ALL SELECT child_id, false, true FROM cascade_links
  UNION ALL SELECT parent_id, false, false FROM cascade_links
), f AS (
  SELECT id, bool_or(p) AS is_post, bool_or(c) AS is_child FROM ids GROUP BY id
)
SELECT f.id, f.is_post, coalesce(m.md, 0.0) AS md, coalesce(m.pd, 0)::BIGINT AS pd
FROM f LEFT JOIN m ON m.id = f.id
