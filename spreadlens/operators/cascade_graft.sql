-- Recorded edges missing from the graph are added; roots and longest depths before and after.
WITH RECURSIVE base AS (
  SELECT child_id, parent_id, any_value(link_type) AS link_type FROM cascade_links GROUP BY child_id, parent_id
), hist AS (
  SELECT post_id AS child_id, target_id AS parent_id,
    CASE max(CASE type WHEN 'RT' THEN 1 WHEN 'QT' THEN 2 WHEN 'RP' THEN 3 END)
      WHEN 1 THEN 'RT' WHEN 2 THEN 'QT' WHEN 3 THEN 'RP' END AS link_type
  FROM stored_history WHERE type IN ('RT', 'QT', 'RP') GROUP BY post_id, target_id
), merged AS (
  SELECT * FROM base
  UNION ALL
  SELECT h.* FROM hist h
  WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.child_id = h.child_id AND b.parent_id = h.parent_id)
), mroots AS (
  SELECT DISTINCT parent_id AS id FROM merged WHERE parent_id NOT IN (SELECT child_id FROM merged)
), mwalk(node, d) AS (
  SELECT id, 0 FROM mroots
  UNION
  SELECT e.child_id, w.d + 1 FROM mwalk w JOIN merged e ON e.parent_id = w.node
), broots AS (
  SELECT DISTINCT parent_id AS id FROM base WHERE parent_id NOT IN (SELECT child_id FROM base)
), bwalk(node, d) AS (
  SELECT id, 0 FROM broots
  UNION
  SELECT e.child_id, w.d + 1 FROM bwalk w JOIN base e ON e.parent_id = w.node
), after AS (SELECT node AS id, max(d) AS depth FROM mwalk GROUP BY node
), before AS (SELECT node AS id, max(d) AS depth FROM bwalk GROUP BY node)
SELECT a.id, a.depth = 0 AS root, a.depth::INT AS depth,
  (b.depth IS NULL OR b.depth <> a.depth OR (b.depth = 0) <> (a.depth = 0)) AS grafted
FROM after a LEFT JOIN before b ON b.id = a.id
