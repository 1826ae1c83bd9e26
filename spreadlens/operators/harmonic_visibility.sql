-- Harmonic visibility of every parent: each downward path of length d adds its deepest weight / d.
WITH RECURSIVE e AS (
  SELECT DISTINCT child_id, parent_id,
    CASE link_type WHEN 'RP' THEN 0.5 ELSE 1.0 END::DOUBLE AS w
  FROM cascade_links
), paths(start_id, node, d, w) AS (
  SELECT parent_id, child_id, 1, w FROM e
  UNION ALL
  SELECT p.start_id, e.child_id, p.d + 1, e.w FROM paths p JOIN e ON e.parent_id = p.node
)
SELECT start_id AS id, sum(w / d) AS harmonic_visibility
FROM paths GROUP BY start_id
