-- Every country of each year ranked by balance, largest surplus first.
WITH f AS (
  SELECT * FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
),
c AS (
  SELECT year, exporter AS country FROM f WHERE exporter IS NOT NULL
  UNION SELECT year, importer FROM f WHERE importer IS NOT NULL
),
t AS (
  SELECT c.year, c.country,
         coalesce((SELECT sum(value) FROM f WHERE f.year = c.year AND f.exporter = c.country), 0.0) AS total_exported_value,
         coalesce((SELECT sum(value) FROM f WHERE f.year = c.year AND f.importer = c.country), 0.0) AS total_imported_value
  FROM c
),
r AS (
  SELECT *, total_exported_value - total_imported_value AS balance FROM t
)
SELECT year,
       CAST(row_number() OVER (PARTITION BY year ORDER BY balance DESC, country) AS INTEGER) AS rank,
       country, total_exported_value, total_imported_value, balance
FROM r
