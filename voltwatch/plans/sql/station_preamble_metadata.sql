-- Key-value metadata of each station file's first eight lines; a later line wins.
WITH l AS (
    SELECT file_name, line_no,
        regexp_replace(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM station_lines
    WHERE line_no <= 8 AND lower(file_name) LIKE '%.csv'
),
kv AS (
    SELECT file_name, line_no,
        upper(regexp_replace(split_part(t, ':;', 1), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS meta_key,
        regexp_replace(substr(t, strpos(t, ':;') + 2), '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS meta_value
    FROM l WHERE strpos(t, ':;') > 0
)
SELECT file_name, meta_key, arg_max(meta_value, line_no) AS meta_value, max(line_no)::BIGINT AS line_no
FROM kv GROUP BY file_name, meta_key
