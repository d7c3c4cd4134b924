-- The ten largest exporters of each product and year, totals above 0.
WITH g AS (
  SELECT year, product, exporter AS country, sum(value) AS s
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND product IS NOT NULL
  GROUP BY year, product, exporter
),
t AS (
  SELECT year, product, country,
         CASE WHEN s IS NULL OR (CAST(s AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE s END AS total_exported_value
  FROM g
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year, product ORDER BY total_exported_value DESC, country) AS rn
  FROM t WHERE total_exported_value > 0
)
SELECT year, product, CAST(rn AS INTEGER) AS rank, country, total_exported_value
FROM r WHERE rn <= 10
