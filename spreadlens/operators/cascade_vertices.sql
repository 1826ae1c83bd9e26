-- Every stored post, child and parent once, with root, post and placeholder flags.
WITH ids AS (
  SELECT post_id AS id, true AS p, false AS c FROM stored_posts
  UNION ALL SELECT child_id, false, true FROM cascade_links
  UNION ALL SELECT parent_id, false, false FROM cascade_links
), f AS (
  SELECT id, bool_or(p) AS is_post, bool_or(c) AS is_child FROM ids GROUP BY id
)
SELECT id, NOT is_child AS root, is_post, NOT is_post AND NOT is_child AS placeholder FROM f
