-- Vertices at each shortest distance below every root.
WITH RECURSIVE e AS (
  SELECT DISTINCT child_id, parent_id FROM cascade_links
), roots AS (
  SELECT DISTINCT parent_id AS id FROM e WHERE parent_id NOT IN (SELECT child_id FROM e)
), walk(root_id, node, d) AS (
  SELECT r.id, e.child_id, 1 FROM roots r JOIN e ON e.parent_id = r.id
  UNION
  SELECT w.root_id, e.child_id, w.d + 1 FROM walk w JOIN e ON e.parent_id = w.node
), nearest AS (
  SELECT root_id, node, min(d) AS depth FROM walk GROUP BY root_id, node
)
SELECT root_id, depth::INT AS depth, count(*) AS vertices FROM nearest GROUP BY root_id, depth
