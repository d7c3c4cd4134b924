-- Codes listed more than once in the country or the product lookup.
SELECT 'country' AS lookup, NULL::VARCHAR AS revision, CAST(k AS VARCHAR) AS code,
       count(*) AS entries, count(DISTINCT country_name) AS labels
FROM (SELECT TRY_CAST(country_code AS INTEGER) AS k, country_name FROM country_codes
      WHERE regexp_full_match(country_code, '[+-]?[0-9]+'))
WHERE k IS NOT NULL
GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'product', revision, code, count(*), count(DISTINCT description)
FROM product_codes WHERE code IS NOT NULL
GROUP BY revision, code HAVING count(*) > 1
