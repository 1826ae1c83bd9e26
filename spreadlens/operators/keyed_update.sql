-- Stored posts after the set / inc patches, applied per (post, field) in patch order.
WITH v AS (
  SELECT * FROM post_patches
  WHERE field IN ('retweet_count', 'quote_count', 'favorite_count', 'visibility_value',
                  'visibility_count_rt', 'visibility_count_quote', 'visibility_count_reply')
    AND op IN ('set', 'inc') AND amount IS NOT NULL
    AND post_id IN (SELECT post_id FROM stored_posts)
), last_set AS (
  SELECT post_id, field, max(patch_id) AS set_id, arg_max(amount, patch_id) AS set_value
  FROM v WHERE op = 'set' GROUP BY post_id, field
), eff AS (
  SELECT k.post_id, k.field, s.set_value,
    (SELECT sum(amount) FROM v i WHERE i.op = 'inc' AND i.post_id = k.post_id AND i.field = k.field
       AND (s.set_id IS NULL OR i.patch_id > s.set_id)) AS inc_after
  FROM (SELECT DISTINCT post_id, field FROM v) k
  LEFT JOIN last_set s ON s.post_id = k.post_id AND s.field = k.field
), w AS (
  SELECT post_id,
    bool_or(field = 'retweet_count') AS retweet_count__hit,
    max(CASE WHEN field = 'retweet_count' THEN set_value END) AS retweet_count__set,
    max(CASE WHEN field = 'retweet_count' THEN inc_after END) AS retweet_count__inc,
    bool_or(field = 'quote_count') AS quote_count__hit,
    max(CASE WHEN field = 'quote_count' THEN set_value END) AS quote_count__set,
    max(CASE WHEN field = 'quote_count' THEN inc_after END) AS quote_count__inc,
    bool_or(field = 'favorite_count') AS favorite_count__hit,
    max(CASE WHEN field = 'favorite_count' THEN set_value END) AS favorite_count__set,
    max(CASE WHEN field = 'favorite_count' THEN inc_after END) AS favorite_count__inc,
    bool_or(field = 'visibility_value') AS visibility_value__hit,
    max(CASE WHEN field = 'visibility_value' THEN set_value END) AS visibility_value__set,
    max(CASE WHEN field = 'visibility_value' THEN inc_after END) AS visibility_value__inc,
    bool_or(field = 'visibility_count_rt') AS visibility_count_rt__hit,
    max(CASE WHEN field = 'visibility_count_rt' THEN set_value END) AS visibility_count_rt__set,
    max(CASE WHEN field = 'visibility_count_rt' THEN inc_after END) AS visibility_count_rt__inc,
    bool_or(field = 'visibility_count_quote') AS visibility_count_quote__hit,
    max(CASE WHEN field = 'visibility_count_quote' THEN set_value END) AS visibility_count_quote__set,
    max(CASE WHEN field = 'visibility_count_quote' THEN inc_after END) AS visibility_count_quote__inc,
    bool_or(field = 'visibility_count_reply') AS visibility_count_reply__hit,
    max(CASE WHEN field = 'visibility_count_reply' THEN set_value END) AS visibility_count_reply__set,
    max(CASE WHEN field = 'visibility_count_reply' THEN inc_after END) AS visibility_count_reply__inc
  FROM eff GROUP BY post_id
)
SELECT p.post_id,
  CASE WHEN w.retweet_count__hit IS NULL THEN p.retweet_count ELSE trunc(coalesce(w.retweet_count__set, p.retweet_count::DOUBLE) + coalesce(w.retweet_count__inc, 0))::BIGINT END AS retweet_count,
  CASE WHEN w.quote_count__hit IS NULL THEN p.quote_count ELSE trunc(coalesce(w.quote_count__set, p.quote_count::DOUBLE) + coalesce(w.quote_count__inc, 0))::BIGINT END AS quote_count,
  CASE WHEN w.favorite_count__hit IS NULL THEN p.favorite_count ELSE trunc(coalesce(w.favorite_count__set, p.favorite_count::DOUBLE) + coalesce(w.favorite_count__inc, 0))::BIGINT END AS favorite_count,
  CASE WHEN w.visibility_value__hit IS NULL THEN p.visibility_value ELSE coalesce(w.visibility_value__set, p.visibility_value::DOUBLE) + coalesce(w.visibility_value__inc, 0) END AS visibility_value,
  CASE WHEN w.visibility_count_rt__hit IS NULL THEN p.visibility_count_rt ELSE trunc(coalesce(w.visibility_count_rt__set, p.visibility_count_rt::DOUBLE) + coalesce(w.visibility_count_rt__inc, 0))::BIGINT END AS visibility_count_rt,
  CASE WHEN w.visibility_count_quote__hit IS NULL THEN p.visibility_count_quote ELSE trunc(coalesce(w.visibility_count_quote__set, p.visibility_count_quote::DOUBLE) + coalesce(w.visibility_count_quote__inc, 0))::BIGINT END AS visibility_count_quote,
  CASE WHEN w.visibility_count_reply__hit IS NULL THEN p.visibility_count_reply ELSE trunc(coalesce(w.visibility_count_reply__set, p.visibility_count_reply::DOUBLE) + coalesce(w.visibility_count_reply__inc, 0))::BIGINT END AS visibility_count_reply
FROM stored_posts p LEFT JOIN w ON w.post_id = p.post_id
