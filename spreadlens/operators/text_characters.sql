-- Length without links (each costs one more) and, for replies, the leading mentions.
WITH b AS (
  SELECT post_id, text,
    CASE WHEN is_reply THEN regexp_replace(text, '(?s)^.[^ ]*(?: @[^ ]*)* ?', '') ELSE text END AS body
  FROM stored_posts
)
SELECT post_id,
  CASE WHEN text IS NULL THEN NULL
       ELSE greatest(length(regexp_replace(body, 'https?://[^ ]*', '', 'g')) - len(regexp_extract_all(body, 'https?://[^ ]*')), 0)::INT
  END AS characters
FROM b
