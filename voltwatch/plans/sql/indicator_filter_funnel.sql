-- Rows left and removed by each study filter, in load order.
WITH typed AS (
    SELECT
        generated_on,
        TRY_CAST(generated_on AS DATE) AS gen_date,
        regexp_replace(set_id, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS set_id,
        regexp_replace(set_name, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS set_name,
        regexp_replace(distributor, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS distributor,
        regexp_replace(indicator, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS indicator,
        CASE WHEN regexp_full_match(regexp_replace(year_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?0*|\.0+)') THEN CASE WHEN regexp_extract(regexp_replace(year_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(regexp_replace(year_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([+-]?)', 1) || regexp_extract(regexp_replace(year_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END END AS year,
        CASE WHEN regexp_full_match(regexp_replace(month_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+\.?0*|\.0+)') THEN CASE WHEN regexp_extract(regexp_replace(month_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]*)', 1) = '' THEN 0 ELSE TRY_CAST(regexp_extract(regexp_replace(month_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([+-]?)', 1) || regexp_extract(regexp_replace(month_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?([0-9]*)', 1) AS INTEGER) END END AS month,
        CASE WHEN regexp_full_match(replace(replace(regexp_replace(value_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.', ''), ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(replace(replace(regexp_replace(value_text, '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '.', ''), ',', '.') AS DOUBLE) END AS value
    FROM continuity_indicators
),
flags AS (
    SELECT
        coalesce(year = 2025, false) AS s1,
        coalesce(year = 2025, false) AND coalesce(indicator IN ('DEC', 'FEC', 'DECXN', 'FECXN', 'NumCon'), false) AS s2,
        coalesce(year = 2025, false) AND coalesce(indicator IN ('DEC', 'FEC', 'DECXN', 'FECXN', 'NumCon'), false) AND coalesce(month BETWEEN 1 AND 12, false) AS s3,
        coalesce(year = 2025, false) AND coalesce(indicator IN ('DEC', 'FEC', 'DECXN', 'FECXN', 'NumCon'), false) AND coalesce(month BETWEEN 1 AND 12, false) AND value IS NOT NULL AS s4
    FROM typed
),
c AS (
    SELECT count(*) AS n0, count(*) FILTER (WHERE s1) AS n1, count(*) FILTER (WHERE s2) AS n2,
        count(*) FILTER (WHERE s3) AS n3, count(*) FILTER (WHERE s4) AS n4
    FROM flags
)
SELECT 'read' AS stage, 0 AS step, n0::BIGINT AS rows, 0::BIGINT AS removed FROM c
UNION ALL SELECT 'year', 1, n1::BIGINT, (n0 - n1)::BIGINT FROM c
UNION ALL SELECT 'indicator', 2, n2::BIGINT, (n1 - n2)::BIGINT FROM c
UNION ALL SELECT 'month', 3, n3::BIGINT, (n2 - n3)::BIGINT FROM c
UNION ALL SELECT 'value', 4, n4::BIGINT, (n3 - n4)::BIGINT FROM c
