-- Trade between each pair a < b per year, both directions and the balance.
WITH f AS (
  SELECT * FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND importer IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan')) AND exporter <> importer
),
pairs AS (SELECT DISTINCT year, least(exporter, importer) AS a, greatest(exporter, importer) AS b FROM f),
ab AS (SELECT year, exporter AS a, importer AS b, sum(value) AS v FROM f GROUP BY ALL)
SELECT p.year, p.a AS country_a, p.b AS country_b,
       coalesce(x.v, 0.0) AS a_to_b, coalesce(y.v, 0.0) AS b_to_a,
       coalesce(x.v, 0.0) - coalesce(y.v, 0.0) AS balance
FROM pairs p
LEFT JOIN ab x ON x.year = p.year AND x.a = p.a AND x.b = p.b
LEFT JOIN ab y ON y.year = p.year AND y.a = p.b AND y.b = p.a
