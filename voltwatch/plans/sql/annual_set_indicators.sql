-- Annual DEC and FEC per set and year as sums of monthly current values.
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
clean AS (
    SELECT gen_date AS generated_on, set_id, set_name, distributor, indicator, year, month, value
    FROM typed
    WHERE indicator IN ('DEC', 'FEC', 'DECXN', 'FECXN', 'NumCon') AND month BETWEEN 1 AND 12 AND value IS NOT NULL AND set_id IS NOT NULL
),
current_values AS (
    SELECT set_id, indicator, year, month,
        arg_max(value, (generated_on, value)) AS value,
        max(generated_on) AS generated_on,
        count(*)::BIGINT AS versions
    FROM clean
    GROUP BY set_id, indicator, year, month
)
SELECT set_id, year,
    sum(value) FILTER (WHERE indicator = 'DEC') AS annual_dec,
    sum(value) FILTER (WHERE indicator = 'FEC') AS annual_fec,
    count(value) FILTER (WHERE indicator = 'DEC')::BIGINT AS dec_months,
    count(value) FILTER (WHERE indicator = 'FEC')::BIGINT AS fec_months,
    avg(value) FILTER (WHERE indicator = 'NumCon') AS mean_consumers
FROM current_values
WHERE year IS NOT NULL
GROUP BY set_id, year
HAVING count(*) FILTER (WHERE indicator IN ('DEC', 'FEC')) > 0
