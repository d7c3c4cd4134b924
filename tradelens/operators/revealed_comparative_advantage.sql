-- Balassa index per country, product and year.
WITH cp AS (
  SELECT year, exporter AS country, product, sum(value) AS x
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND product IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY ALL
),
c AS (SELECT year, country, sum(x) AS xc FROM cp GROUP BY ALL),
p AS (SELECT year, product, sum(x) AS xp FROM cp GROUP BY ALL),
y AS (SELECT year, sum(x) AS xw FROM cp GROUP BY ALL)
SELECT cp.year, cp.country, cp.product, cp.x AS total_exported_value,
       CASE WHEN c.xc <> 0 AND p.xp <> 0 AND y.xw <> 0 THEN (cp.x / c.xc) / (p.xp / y.xw) END AS rca
FROM cp JOIN c USING (year, country) JOIN p USING (year, product) JOIN y USING (year)
