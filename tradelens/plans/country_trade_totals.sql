-- Coded country summary: two aggregates, a full outer join, NULL/NaN to 0.
WITH f AS (SELECT * FROM trade_flows WHERE revision = 'HS17'),
e AS (SELECT year, exporter AS country, sum(value) AS x FROM f GROUP BY year, exporter),
i AS (SELECT year, importer AS country, sum(value) AS m FROM f GROUP BY year, importer),
j AS (
  SELECT coalesce(e.year, i.year) AS year, coalesce(e.country, i.country) AS country, e.x, i.m
  FROM e FULL OUTER JOIN i ON e.year = i.year AND e.country = i.country
),
t AS (
  SELECT CAST(coalesce(year, 0) AS INTEGER) AS year,
         CAST(coalesce(country, 0) AS INTEGER) AS country,
         CASE WHEN x IS NULL OR (CAST(x AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE x END AS total_exported_value,
         CASE WHEN m IS NULL OR (CAST(m AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE m END AS total_imported_value
  FROM j
)
SELECT year, country, total_exported_value, total_imported_value,
       total_exported_value - total_imported_value AS trade_deficit
FROM t
