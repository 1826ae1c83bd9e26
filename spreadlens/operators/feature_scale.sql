-- Recounted characters and terms, and followers, min-max scaled over all stored posts.
WITH base AS (
  SELECT *, CASE WHEN is_reply THEN regexp_replace(text, '(?s)^.[^ ]*(?: @[^ ]*)* ?', '') ELSE text END AS body,
    regexp_extract_all(text, '[^\t\n\v\f\r\x1c-\x1f\x85\pZ]+') AS toks
  FROM stored_posts
), skips AS (
  SELECT *, CASE WHEN is_reply
    THEN coalesce(list_position(list_transform(toks, lambda x: starts_with(x, '@')), false) - 1, len(toks)) ELSE 0 END AS skip
  FROM base
), inputs AS (
  SELECT post_id,
    CASE WHEN text IS NULL THEN NULL ELSE greatest(length(regexp_replace(body, 'https?://[^ ]*', '', 'g'))
         - len(regexp_extract_all(body, 'https?://[^ ]*')), 0) END::DOUBLE AS characters,
    CASE WHEN text IS NULL THEN NULL ELSE len(list_filter(list_slice(toks, skip + 1, len(toks)),
         lambda x: NOT (starts_with(x, 'http://') OR starts_with(x, 'https://')))) END::DOUBLE AS terms,
    user.followers_count::DOUBLE AS followers,
    coalesce(user.verified::INT, 0)::DOUBLE AS verified,
    coalesce((len(urls) > 0)::INT, 0)::DOUBLE AS has_url,
    coalesce((len(hashtags) > 0)::INT, 0)::DOUBLE AS has_hashtags,
    coalesce((len(mentions) > 0)::INT, 0)::DOUBLE AS has_mentions,
    coalesce(is_reply::INT, 0)::DOUBLE AS rp,
    coalesce(is_quote::INT, 0)::DOUBLE AS qt,
    hour(created_at AT TIME ZONE 'UTC') AS hr
  FROM skips
), b AS (
  SELECT min(characters) AS c_lo, max(characters) AS c_hi, min(terms) AS t_lo, max(terms) AS t_hi,
    min(followers) AS f_lo, max(followers) AS f_hi FROM inputs
), scaled AS (
  SELECT i.*,
    CASE WHEN characters IS NULL THEN NULL WHEN c_hi = c_lo THEN 0.0 ELSE (characters - c_lo) / (c_hi - c_lo) END AS characters_scaled,
    CASE WHEN terms IS NULL THEN NULL WHEN t_hi = t_lo THEN 0.0 ELSE (terms - t_lo) / (t_hi - t_lo) END AS terms_scaled,
    CASE WHEN followers IS NULL THEN NULL WHEN f_hi = f_lo THEN 0.0 ELSE (followers - f_lo) / (f_hi - f_lo) END AS followers_scaled
  FROM inputs i CROSS JOIN b
)
SELECT post_id, characters_scaled, terms_scaled, followers_scaled FROM scaled
