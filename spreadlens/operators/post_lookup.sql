-- Stored posts whose id the patch table names.
SELECT post_id, user.id AS user_id, is_quote, is_reply, visibility_value
FROM stored_posts
WHERE post_id IN (SELECT post_id FROM post_patches)
