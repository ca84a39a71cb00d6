-- Delivered indicator codes checked against the code list.
WITH r AS (SELECT indicator AS raw, count(*)::BIGINT AS rows FROM continuity_indicators GROUP BY indicator),
t AS (SELECT raw, regexp_replace(raw, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS trimmed, rows FROM r)
SELECT raw, trimmed,
    CASE
        WHEN trimmed IN (SELECT code FROM indicator_codes) AND raw = trimmed THEN 'known'
        WHEN trimmed IN (SELECT code FROM indicator_codes) THEN 'padded'
        WHEN upper(trimmed) IN (SELECT upper(code) FROM indicator_codes) THEN 'case_mismatch'
        ELSE 'unknown'
    END AS status,
    rows
FROM t
