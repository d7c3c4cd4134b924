-- Exports as one series, linked backwards through the newest revision with both years.
WITH RECURSIVE p AS (
  SELECT * FROM (VALUES ('HS17', 1), ('HS12', 2), ('HS07', 3), ('HS02', 4), ('HS96', 5), ('HS92', 6)) t(revision, place)
),
e AS (
  SELECT exporter AS c, year AS y, revision AS r, place, sum(value) AS v FROM trade_flows JOIN p USING (revision)
  WHERE year IS NOT NULL AND exporter IS NOT NULL AND isfinite(value) AND value > 0
  GROUP BY ALL
),
link AS (
  SELECT a.c, a.y, arg_min(a.r, a.place) AS r, arg_min(a.v / b.v, a.place) AS step
  FROM e a JOIN e b ON a.c = b.c AND a.r = b.r AND b.y = a.y + 1 GROUP BY ALL
),
series AS (
  SELECT c, max(y) AS y, arg_max(v, y) AS v, 'HS17' AS r FROM e WHERE r = 'HS17' GROUP BY c
  UNION ALL
  SELECT s.c, link.y, s.v * link.step, link.r FROM series s JOIN link ON link.c = s.c AND link.y = s.y - 1
)
SELECT c AS country, y AS year, v AS exports, r AS revision FROM series
