-- The ten largest importers of each product and year, totals above 0.
WITH g AS (
  SELECT year, product, importer AS country, sum(value) AS s
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND importer IS NOT NULL AND product IS NOT NULL
  GROUP BY year, product, importer
),
t AS (
  SELECT year, product, country,
         CASE WHEN s IS NULL OR (CAST(s AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE s END AS total_imported_value
  FROM g
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year, product ORDER BY total_imported_value DESC, country) AS rn
  FROM t WHERE total_imported_value > 0
)
SELECT year, product, CAST(rn AS INTEGER) AS rank, country, total_imported_value
FROM r WHERE rn <= 10
