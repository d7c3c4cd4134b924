-- The ten products each country is best placed to export next, per year.
WITH cp AS (
  SELECT year, exporter AS country, product, sum(value) AS x
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND product IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY ALL
),
c AS (SELECT year, country, sum(x) AS xc FROM cp GROUP BY ALL),
p AS (SELECT year, product, sum(x) AS xp FROM cp GROUP BY ALL),
y AS (SELECT year, sum(x) AS xw FROM cp GROUP BY ALL),
m AS (
  SELECT cp.year, cp.country, cp.product
  FROM cp JOIN c USING (year, country) JOIN p USING (year, product) JOIN y USING (year)
  WHERE c.xc <> 0 AND p.xp <> 0 AND y.xw <> 0 AND (cp.x / c.xc) / (p.xp / y.xw) >= 1
    AND NOT isnan((cp.x / c.xc) / (p.xp / y.xw))
),
k AS (SELECT year, product, count(*) AS k FROM m GROUP BY ALL),
near AS (
  SELECT a.year, a.product AS p, b.product AS q, count(*) / greatest(any_value(ka.k), any_value(kb.k)) AS proximity
  FROM m a JOIN m b ON a.year = b.year AND a.country = b.country AND a.product <> b.product
  JOIN k ka ON ka.year = a.year AND ka.product = a.product JOIN k kb ON kb.year = b.year AND kb.product = b.product
  GROUP BY ALL
),
reach AS (SELECT year, p, sum(proximity) AS total FROM near GROUP BY ALL),
held AS (
  SELECT near.year, m.country, near.p, sum(proximity) AS part
  FROM near JOIN m ON m.year = near.year AND m.product = near.q GROUP BY ALL
),
density AS (
  SELECT held.year, country, held.p AS product, round(part / total, 9) AS density
  FROM held JOIN reach ON reach.year = held.year AND reach.p = held.p
  ANTI JOIN m ON m.year = held.year AND m.country = held.country AND m.product = held.p
)
SELECT year, country, CAST(row_number() OVER (PARTITION BY year, country ORDER BY density DESC, product) AS INTEGER) AS rank,
       product, density
FROM density QUALIFY rank <= 10
