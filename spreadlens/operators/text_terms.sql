-- Words without links and, for replies, without the leading run of @-tokens.
WITH t AS (
  SELECT post_id, text, is_reply,
    regexp_extract_all(text, '[^\t\n\v\f\r\x1c-\x1f\x85\pZ]+') AS toks
  FROM stored_posts
), k AS (
  SELECT *, CASE WHEN is_reply
    THEN coalesce(list_position(list_transform(toks, lambda x: starts_with(x, '@')), false) - 1, len(toks))
    ELSE 0 END AS skip
  FROM t
)
SELECT post_id,
  CASE WHEN text IS NULL THEN NULL
       ELSE len(list_filter(list_slice(toks, skip + 1, len(toks)),
                            lambda x: NOT (starts_with(x, 'http://') OR starts_with(x, 'https://'))))::INT
  END AS terms
FROM k
