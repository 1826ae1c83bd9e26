-- Stored posts that are neither a child nor a parent of any edge.
SELECT post_id FROM stored_posts
WHERE post_id NOT IN (SELECT child_id FROM cascade_links)
  AND post_id NOT IN (SELECT parent_id FROM cascade_links)
