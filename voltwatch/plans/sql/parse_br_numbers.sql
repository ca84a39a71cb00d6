-- Distinct indicator value texts parsed by the Brazilian number rule.
SELECT value_text, v AS value, v IS NOT NULL AS valid
FROM (
    SELECT value_text, CASE WHEN regexp_full_match(replace(replace(regexp_replace(value_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(replace(replace(regexp_replace(value_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.', ''), ',', '.') AS DOUBLE) END AS v
    FROM (SELECT DISTINCT value_text FROM continuity_indicators WHERE value_text IS NOT NULL)
)
