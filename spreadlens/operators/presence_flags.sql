-- 0/1 presence features of every stored post.
SELECT post_id,
  coalesce(user.verified::INT, 0) AS verified,
  coalesce(is_reply::INT, 0) AS rp,
  coalesce(is_quote::INT, 0) AS qt,
  coalesce((len(urls) > 0)::INT, 0) AS has_url,
  coalesce((len(hashtags) > 0)::INT, 0) AS has_hashtags,
  coalesce((len(mentions) > 0)::INT, 0) AS has_mentions,
  coalesce((len(media) > 0)::INT, 0) AS has_media,
  (coordinates IS NOT NULL)::INT AS has_coordinates
FROM stored_posts
