-- English stored posts created in [2026-10-03, 2026-10-06) UTC.
SELECT post_id, created_at, lang, text, retweet_count
FROM stored_posts
WHERE lang = 'en'
  AND created_at >= TIMESTAMPTZ '2026-10-03 00:00:00+00'
  AND created_at < TIMESTAMPTZ '2026-10-06 00:00:00+00'
