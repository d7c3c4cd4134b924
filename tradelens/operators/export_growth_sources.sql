-- Export growth on the year before: world demand, product mix, market share.
WITH x AS (
  SELECT exporter AS c, product AS p, year AS y, sum(value) AS v FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND product IS NOT NULL
    AND isfinite(value) AND value > 0
  GROUP BY ALL
),
w AS (SELECT y, sum(v) AS v FROM x GROUP BY ALL),
wp AS (SELECT p, y, sum(v) AS v FROM x GROUP BY ALL),
xc AS (SELECT c, y, sum(v) AS v FROM x GROUP BY ALL),
g AS (SELECT a.y + 1 AS y, b.v / a.v AS g FROM w a JOIN w b ON b.y = a.y + 1),
gp AS (SELECT a.p, a.y + 1 AS y, coalesce(b.v, 0) / a.v AS g FROM wp a LEFT JOIN wp b ON b.p = a.p AND b.y = a.y + 1),
mix AS (
  SELECT x.c, g.y, sum(x.v * (gp.g - g.g)) AS v
  FROM x JOIN g ON g.y = x.y + 1 JOIN gp ON gp.p = x.p AND gp.y = g.y GROUP BY ALL
),
r AS (
  SELECT a.c, g.y, coalesce(b.v, 0) / a.v - 1 AS growth, g.g - 1 AS world, mix.v / a.v AS mix
  FROM xc a JOIN g ON g.y = a.y + 1 JOIN mix ON mix.c = a.c AND mix.y = g.y
  LEFT JOIN xc b ON b.c = a.c AND b.y = g.y
)
SELECT c AS country, y AS year, round(growth, 9) AS growth, round(world, 9) AS world_effect,
       round(mix, 9) AS product_effect, round(growth - world - mix, 9) AS share_effect
FROM r
