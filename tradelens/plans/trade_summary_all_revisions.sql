-- Country summary with names, computed separately per revision.
WITH e AS (SELECT revision, year, exporter AS country, sum(value) AS x FROM trade_flows GROUP BY revision, year, exporter),
i AS (SELECT revision, year, importer AS country, sum(value) AS m FROM trade_flows GROUP BY revision, year, importer),
j AS (
  SELECT coalesce(e.revision, i.revision) AS revision, coalesce(e.year, i.year) AS year,
         coalesce(e.country, i.country) AS country, e.x, i.m
  FROM e FULL OUTER JOIN i
    ON e.revision = i.revision AND e.year = i.year AND e.country = i.country
),
t AS (
  SELECT revision, CAST(coalesce(year, 0) AS INTEGER) AS year,
         CAST(coalesce(country, 0) AS INTEGER) AS country,
         CASE WHEN x IS NULL OR (CAST(x AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE x END AS total_exported_value,
         CASE WHEN m IS NULL OR (CAST(m AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE m END AS total_imported_value
  FROM j
),
names AS (
  SELECT CASE WHEN regexp_matches(country_code, '^[+-]?[0-9]+$')
              THEN TRY_CAST(country_code AS INTEGER) END AS code, country_name
  FROM country_codes
)
SELECT t.revision, t.year, t.total_exported_value, t.total_imported_value,
       t.total_exported_value - t.total_imported_value AS trade_deficit,
       names.country_name AS country
FROM t LEFT JOIN names ON t.country = names.code
