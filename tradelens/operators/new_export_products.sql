-- Products exported in year y but not in y - 1 by countries active in y - 1.
WITH f AS (
  SELECT * FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND product IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan')) AND value > 0
),
t AS (SELECT year, exporter AS country, product, sum(value) AS total_exported_value FROM f GROUP BY ALL)
SELECT t.year, t.country, t.product, t.total_exported_value
FROM t
WHERE EXISTS (SELECT 1 FROM f WHERE f.exporter = t.country AND f.year = t.year - 1)
  AND NOT EXISTS (SELECT 1 FROM f WHERE f.exporter = t.country AND f.year = t.year - 1 AND f.product = t.product)
