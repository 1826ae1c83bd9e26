-- Minute of day, ISO weekday, month and day of year (UTC) of each stored post.
WITH t AS (SELECT post_id, created_at AT TIME ZONE 'UTC' AS ts FROM stored_posts)
SELECT post_id,
  (hour(ts) * 60 + minute(ts))::INT AS minute_of_day,
  isodow(ts)::INT AS weekday,
  month(ts)::INT AS month,
  dayofyear(ts)::INT AS day_of_year
FROM t
