-- Contradictions between stored posts, recorded interactions and cascade edges.
WITH recorded AS (
  SELECT post_id, target_id, max(CASE type WHEN 'RP' THEN 3 WHEN 'QT' THEN 2 ELSE 1 END) AS kind
  FROM stored_history GROUP BY post_id, target_id
), linked AS (
  SELECT child_id AS post_id, parent_id AS target_id, CASE link_type WHEN 'RP' THEN 3 WHEN 'QT' THEN 2 ELSE 1 END AS kind
  FROM cascade_links
)
SELECT 'edge_missing' AS problem, post_id, target_id FROM recorded ANTI JOIN linked USING (post_id, target_id)
UNION SELECT 'interaction_missing', post_id, target_id FROM linked ANTI JOIN recorded USING (post_id, target_id)
UNION SELECT 'type_differs', r.post_id, r.target_id FROM recorded r JOIN linked l USING (post_id, target_id) WHERE r.kind <> l.kind
UNION SELECT 'post_missing', post_id, target_id FROM stored_history
  WHERE type <> 'RT' AND post_id NOT IN (SELECT post_id FROM stored_posts)
UNION SELECT 'quote_missing', post_id, quote_to FROM stored_posts p WHERE quote_to IS NOT NULL
  AND NOT EXISTS (FROM stored_history h WHERE h.type = 'QT' AND h.post_id = p.post_id AND h.target_id = p.quote_to)
UNION SELECT 'reply_missing', post_id, reply_to FROM stored_posts p WHERE reply_to IS NOT NULL
  AND NOT EXISTS (FROM stored_history h WHERE h.type = 'RP' AND h.post_id = p.post_id AND h.target_id = p.reply_to)
