-- The unscaled ten-feature variant of every stored post.
SELECT post_id,
  greatest(characters, 0)::DOUBLE AS characters,
  user.followers_count::DOUBLE AS followers,
  coalesce(user.verified::INT, 0)::DOUBLE AS verified,
  coalesce((len(urls) > 0)::INT, 0)::DOUBLE AS has_url,
  coalesce((len(hashtags) > 0)::INT, 0)::DOUBLE AS has_hashtags,
  coalesce((len(mentions) > 0)::INT, 0)::DOUBLE AS has_mentions,
  (coordinates IS NOT NULL)::INT::DOUBLE AS has_coordinates,
  coalesce(is_reply::INT, 0)::DOUBLE AS rp,
  coalesce(is_quote::INT, 0)::DOUBLE AS qt,
  (hour(created_at AT TIME ZONE 'UTC') * 60 + minute(created_at AT TIME ZONE 'UTC'))::DOUBLE AS minute_of_day
FROM stored_posts
