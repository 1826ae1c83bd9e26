-- Recorded interactions per cascade (stored root) and whole hours since the root was created.
WITH RECURSIVE e AS (
  SELECT DISTINCT child_id, parent_id FROM cascade_links
), up(seed_id, node) AS (
  SELECT child_id, parent_id FROM e
  UNION
  SELECT u.seed_id, e.parent_id FROM up u JOIN e ON e.child_id = u.node
), ids AS (
  SELECT post_id AS id FROM stored_posts UNION SELECT child_id FROM e UNION SELECT parent_id FROM e
), roots AS (
  SELECT id FROM ids WHERE id NOT IN (SELECT child_id FROM e)
), under AS (
  SELECT u.seed_id AS post_id, u.node AS root_id FROM up u JOIN roots r ON r.id = u.node
)
SELECT u.root_id,
  floor((epoch(h.created_at) - epoch(p.created_at)) / 3600)::INT AS hour,
  count(*) AS interactions
FROM (SELECT post_id, type, any_value(created_at) AS created_at FROM stored_history GROUP BY post_id, type) h
JOIN under u ON u.post_id = h.post_id
JOIN stored_posts p ON p.post_id = u.root_id
GROUP BY u.root_id, hour
