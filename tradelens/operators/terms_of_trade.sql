-- Fisher price indices of exports and imports on the year before, and their ratio.
WITH f AS (
  SELECT * FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND product IS NOT NULL
    AND isfinite(value) AND value > 0 AND isfinite(quantity) AND quantity > 0
),
s AS (
  SELECT 'out' AS way, exporter AS c, product AS p, year AS y, sum(value) AS v, sum(quantity) AS q FROM f GROUP BY ALL
  UNION ALL
  SELECT 'in', importer, product, year, sum(value), sum(quantity) FROM f GROUP BY ALL
),
i AS (
  SELECT b.way, b.c, b.y,
         sqrt(sum(b.v / b.q * a.q) / sum(a.v) * (sum(b.v) / sum(a.v / a.q * b.q))) AS price
  FROM s a JOIN s b ON a.way = b.way AND a.c = b.c AND a.p = b.p AND b.y = a.y + 1
  GROUP BY ALL
)
SELECT x.y AS year, x.c AS country, x.price AS export_price, m.price AS import_price,
       x.price / m.price AS terms_of_trade
FROM i x JOIN i m ON x.way = 'out' AND m.way = 'in' AND x.c = m.c AND x.y = m.y
