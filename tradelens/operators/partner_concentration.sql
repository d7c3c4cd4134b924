-- Herfindahl-Hirschman index of each country's exports over importers.
WITH f AS (
  SELECT * FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND importer IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
),
parts AS (SELECT year, exporter, importer, sum(value) AS v FROM f GROUP BY ALL),
tot AS (SELECT year, exporter, sum(v) AS total, count(*) AS n FROM parts GROUP BY ALL)
SELECT t.year, t.exporter AS country, t.total AS total_exported_value, t.n AS partners,
       sum((p.v / t.total) * (p.v / t.total)) AS hhi
FROM tot t JOIN parts p ON p.year = t.year AND p.exporter = t.exporter
WHERE t.total > 0
GROUP BY t.year, t.exporter, t.total, t.n
