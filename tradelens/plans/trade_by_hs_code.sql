-- Product summary with country names and product labels.
WITH f AS (SELECT * FROM trade_flows WHERE revision = 'HS17'),
e AS (SELECT year, exporter AS country, product, sum(value) AS x FROM f GROUP BY year, exporter, product),
i AS (SELECT year, importer AS country, product, sum(value) AS m FROM f GROUP BY year, importer, product),
j AS (
  SELECT coalesce(e.year, i.year) AS year, coalesce(e.country, i.country) AS country,
         coalesce(e.product, i.product) AS product, e.x, i.m
  FROM e FULL OUTER JOIN i
    ON e.year = i.year AND e.country = i.country AND e.product = i.product
),
t AS (
  SELECT CAST(coalesce(year, 0) AS INTEGER) AS year,
         CAST(coalesce(country, 0) AS INTEGER) AS country, product,
         CASE WHEN x IS NULL OR (CAST(x AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE x END AS total_exported_value,
         CASE WHEN m IS NULL OR (CAST(m AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE m END AS total_imported_value
  FROM j
),
names AS (
  SELECT CASE WHEN regexp_matches(country_code, '^[+-]?[0-9]+$')
              THEN TRY_CAST(country_code AS INTEGER) END AS code, country_name
  FROM country_codes
),
labels AS (
  SELECT code, CASE WHEN description IS NULL THEN code ELSE code || ': ' || description END AS HS_code
  FROM product_codes WHERE revision = 'HS17'
)
SELECT t.year, t.total_exported_value, t.total_imported_value,
       names.country_name AS country, labels.HS_code
FROM t LEFT JOIN names ON t.country = names.code
       LEFT JOIN labels ON t.product = labels.code
