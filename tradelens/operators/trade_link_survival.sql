-- Kaplan-Meier survival of new (exporter, importer, product) links, by age in years.
WITH l AS (
  SELECT DISTINCT exporter AS c, importer AS i, product AS p, year AS y FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND importer IS NOT NULL
    AND product IS NOT NULL AND value > 0 AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan')
),
span AS (SELECT min(y) AS first_year, max(y) AS last_year FROM l),
starts AS (SELECT * FROM l ANTI JOIN (SELECT c, i, p, y + 1 AS y FROM l) b USING (c, i, p, y)),
-- Each year of a link with the start of its spell.
years AS (SELECT l.c, l.y, s.y AS start, l.i, l.p FROM l ASOF JOIN starts s ON l.c = s.c AND l.i = s.i AND l.p = s.p AND l.y >= s.y),
risk AS (
  SELECT years.c, years.y - start + 1 AS age, count(*) AS at_risk, count(*) FILTER (n.y IS NULL) AS ended
  FROM years CROSS JOIN span
  LEFT JOIN l n ON n.c = years.c AND n.i = years.i AND n.p = years.p AND n.y = years.y + 1
  WHERE start > first_year AND years.y < last_year
  GROUP BY ALL
)
SELECT c AS country, age, at_risk, ended,
       (SELECT product(1 - e.ended / e.at_risk) FROM risk e WHERE e.c = risk.c AND e.age <= risk.age) AS survival
FROM risk
