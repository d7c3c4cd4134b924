-- The hub that each country reaches by going from main market to main market.
WITH RECURSIVE f AS (
  SELECT year AS y, exporter AS a, importer AS b, sum(value) AS v FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND importer IS NOT NULL
    AND exporter <> importer AND isfinite(value) AND value > 0
  GROUP BY ALL
),
size AS (
  SELECT y, c, round(sum(v)) AS v FROM (SELECT y, b AS c, v FROM f UNION ALL SELECT y, a, 0 FROM f) GROUP BY ALL
),
market AS (
  SELECT y, a, b FROM f QUALIFY row_number() OVER (PARTITION BY y, a ORDER BY round(v) DESC, b) = 1
),
depends AS (
  SELECT m.y, m.a, m.b FROM market m
  JOIN size s ON s.y = m.y AND s.c = m.a JOIN size t ON t.y = m.y AND t.c = m.b
  WHERE t.v > s.v OR (t.v = s.v AND m.b < m.a)
),
way AS (
  SELECT y, c, c AS hub, 0 AS distance FROM size
  UNION ALL
  SELECT way.y, way.c, d.b, distance + 1 FROM way JOIN depends d ON d.y = way.y AND d.a = way.hub
)
SELECT way.y AS year, way.c AS country, any_value(market.b) AS main_market,
       arg_max(hub, distance) AS hub, max(distance) AS distance
FROM way LEFT JOIN market ON market.y = way.y AND market.a = way.c
GROUP BY way.y, way.c
