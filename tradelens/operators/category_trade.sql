-- Exports and imports of the goods whose description has the word coffee.
WITH codes AS (
  SELECT DISTINCT code FROM product_codes
  WHERE revision = 'HS17' AND regexp_matches(description, '(?i)(^|[^\p{L}\p{Nd}])coffee($|[^\p{L}\p{Nd}])')
),
f AS (
  SELECT year, exporter, importer, value FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND product IN (SELECT code FROM codes)
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
),
side AS (
  SELECT year, exporter AS country, value AS x, 0.0 AS m FROM f
  UNION ALL SELECT year, importer, 0.0, value FROM f
)
SELECT year, country, sum(x) AS total_exported_value, sum(m) AS total_imported_value
FROM side WHERE country IS NOT NULL GROUP BY year, country
