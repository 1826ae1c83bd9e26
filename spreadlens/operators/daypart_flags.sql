-- Part of day (UTC hour) in which each stored post was created.
WITH h AS (SELECT post_id, hour(created_at AT TIME ZONE 'UTC') AS hr FROM stored_posts)
SELECT post_id,
  coalesce((hr BETWEEN 7 AND 12)::INT, 0) AS morning,
  coalesce((hr BETWEEN 13 AND 15)::INT, 0) AS midday,
  coalesce((hr BETWEEN 16 AND 20)::INT, 0) AS afternoon,
  coalesce((hr BETWEEN 21 AND 23)::INT, 0) AS night
FROM h
