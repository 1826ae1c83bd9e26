-- Every (seed, descendant) below each parent: shallowest distance and number of paths.
WITH RECURSIVE e AS (
  SELECT DISTINCT child_id, parent_id FROM cascade_links
), paths(seed_id, node, d) AS (
  SELECT parent_id, child_id, 1 FROM e
  UNION ALL
  SELECT p.seed_id, e.child_id, p.d + 1 FROM paths p JOIN e ON e.parent_id = p.node
)
SELECT seed_id, node AS descendant_id, min(d)::INT AS min_distance, count(*)::BIGINT AS paths
FROM paths GROUP BY seed_id, node
