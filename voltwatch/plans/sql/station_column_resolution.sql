-- Header positions of the date, rain and gust values per station file.
WITH h AS (
    SELECT file_name,
        list_filter(
            list_transform(
                string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ';'),
                lambda x: regexp_replace(x, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
            ),
            lambda x: x <> ''
        ) AS e
    FROM station_lines
    WHERE line_no = 9 AND lower(file_name) LIKE '%.csv'
)
SELECT file_name,
    len(e)::INTEGER AS columns,
    nullif(list_position(e, 'Data'), 0)::INTEGER - 1 AS date_pos,
    nullif(list_position(list_transform(e, lambda x: contains(upper(x), 'PRECIPITA')), true), 0)::INTEGER - 1 AS rain_pos,
    nullif(list_position(list_transform(e, lambda x: contains(upper(x), 'RAJADA')), true), 0)::INTEGER - 1 AS gust_pos
FROM h
