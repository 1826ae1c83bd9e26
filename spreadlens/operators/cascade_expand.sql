-- Every edge reachable below every root, once per root.
WITH RECURSIVE e AS (
  SELECT child_id, parent_id, any_value(link_type) AS link_type FROM cascade_links GROUP BY child_id, parent_id
), roots AS (
  SELECT DISTINCT parent_id AS id FROM e WHERE parent_id NOT IN (SELECT child_id FROM e)
), reach(root_id, node) AS (
  SELECT id, id FROM roots
  UNION
  SELECT r.root_id, e.child_id FROM reach r JOIN e ON e.parent_id = r.node
)
SELECT DISTINCT r.root_id, e.parent_id, e.child_id, e.link_type
FROM reach r JOIN e ON e.parent_id = r.node
