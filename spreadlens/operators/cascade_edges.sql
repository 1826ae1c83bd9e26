-- One edge per (child, parent) of the recorded interactions; RP beats QT beats RT.
SELECT
  post_id AS child_id,
  target_id AS parent_id,
  CASE max(CASE type WHEN 'RT' THEN 1 WHEN 'QT' THEN 2 WHEN 'RP' THEN 3 END)
    WHEN 1 THEN 'RT' WHEN 2 THEN 'QT' WHEN 3 THEN 'RP' END AS link_type
FROM stored_history
WHERE type IN ('RT', 'QT', 'RP')
GROUP BY post_id, target_id
