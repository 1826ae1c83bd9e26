-- Lines whose first character is '{', unchanged.
SELECT file_name, line_no, line
FROM capture_lines
WHERE substr(line, 1, 1) = '{'
