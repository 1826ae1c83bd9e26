-- Split part of every stored post from md5('5::' || post_id): 60 / 20 / 20.
WITH u AS (
  SELECT post_id,
    CAST(('0x' || substr(md5('5::' || CAST(post_id AS VARCHAR)), 1, 13)) AS BIGINT)::DOUBLE / 4503599627370496.0 AS u
  FROM stored_posts
)
SELECT post_id, CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS split FROM u
