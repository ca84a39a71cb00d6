-- Station files offered, with their sizes in lines.
SELECT file_name, count(*)::BIGINT AS lines, max(line_no)::BIGINT AS last_line_no
FROM station_lines
WHERE lower(file_name) LIKE '%.csv'
GROUP BY file_name
