-- Exports, imports and net exports per year, country and product.
WITH f AS (
  SELECT * FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND product IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
),
e AS (SELECT year, exporter AS country, product, sum(value) AS x FROM f WHERE exporter IS NOT NULL GROUP BY ALL),
i AS (SELECT year, importer AS country, product, sum(value) AS m FROM f WHERE importer IS NOT NULL GROUP BY ALL),
j AS (
  SELECT coalesce(e.year, i.year) AS year, coalesce(e.country, i.country) AS country,
         coalesce(e.product, i.product) AS product, coalesce(e.x, 0.0) AS x, coalesce(i.m, 0.0) AS m
  FROM e FULL OUTER JOIN i ON e.year = i.year AND e.country = i.country AND e.product = i.product
)
SELECT year, country, product, x AS total_exported_value, m AS total_imported_value, x - m AS net FROM j
