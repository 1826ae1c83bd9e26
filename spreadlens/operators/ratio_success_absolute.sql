-- RSA = E / visibility_value, a visibility <= 0 or null counting as 1.
SELECT post_id,
  (retweet_count + 0.5 * reply_count + quote_count)::DOUBLE
    / CASE WHEN visibility_value IS NULL OR visibility_value <= 0 THEN 1.0 ELSE visibility_value END AS rsa
FROM stored_posts
