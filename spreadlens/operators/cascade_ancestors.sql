-- Every (seed, ancestor) above each child: nearest and farthest distance.
WITH RECURSIVE e AS (
  SELECT DISTINCT child_id, parent_id FROM cascade_links
), up(seed_id, node, d) AS (
  SELECT child_id, parent_id, 1 FROM e
  UNION ALL
  SELECT u.seed_id, e.parent_id, u.d + 1 FROM up u JOIN e ON e.child_id = u.node
)
SELECT seed_id, node AS ancestor_id, min(d)::INT AS min_distance, max(d)::INT AS max_distance
FROM up GROUP BY seed_id, node
