-- libsvm lines (label, then 1-based index:value pairs) as dense columns f1..f13.
WITH t AS (SELECT string_split_regex(trim(line), '\s+') AS toks FROM feature_points)
SELECT CAST(toks[1] AS DOUBLE) AS label,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '1')[1], ':', 2) AS DOUBLE), 0.0) AS f1,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '2')[1], ':', 2) AS DOUBLE), 0.0) AS f2,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '3')[1], ':', 2) AS DOUBLE), 0.0) AS f3,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '4')[1], ':', 2) AS DOUBLE), 0.0) AS f4,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '5')[1], ':', 2) AS DOUBLE), 0.0) AS f5,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '6')[1], ':', 2) AS DOUBLE), 0.0) AS f6,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '7')[1], ':', 2) AS DOUBLE), 0.0) AS f7,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '8')[1], ':', 2) AS DOUBLE), 0.0) AS f8,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '9')[1], ':', 2) AS DOUBLE), 0.0) AS f9,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '10')[1], ':', 2) AS DOUBLE), 0.0) AS f10,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '11')[1], ':', 2) AS DOUBLE), 0.0) AS f11,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '12')[1], ':', 2) AS DOUBLE), 0.0) AS f12,
  coalesce(TRY_CAST(split_part(list_filter(toks[2:], lambda t: split_part(t, ':', 1) = '13')[1], ':', 2) AS DOUBLE), 0.0) AS f13
FROM t
