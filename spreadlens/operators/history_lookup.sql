-- Recorded interactions aimed at the most targeted post (smallest id on ties).
WITH t AS (
  SELECT target_id FROM stored_history GROUP BY target_id ORDER BY count(*) DESC, target_id ASC LIMIT 1
)
SELECT post_id, target_id, user_id, type, created_at
FROM stored_history WHERE target_id = (SELECT target_id FROM t)
