-- Grubel-Lloyd index of trade within products, per country and year.
WITH f AS (
  SELECT year, exporter, importer, product, value FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND product IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
),
side AS (
  SELECT year, exporter AS country, product, value AS x, 0.0 AS m FROM f
  UNION ALL SELECT year, importer, product, 0.0, value FROM f
),
p AS (SELECT year, country, product, sum(x) AS x, sum(m) AS m FROM side WHERE country IS NOT NULL GROUP BY ALL)
SELECT year, country, sum(x + m) AS total_trade, sum(2 * least(x, m)) AS matched_trade,
       sum(2 * least(x, m)) / sum(x + m) AS gl_index
FROM p GROUP BY year, country HAVING sum(x + m) > 0
