-- Each country's imports, the year before, and the growth between them.
WITH t AS (
  SELECT importer AS country, year, sum(value) AS total_imported_value
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND importer IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY ALL
)
SELECT t.country, t.year, t.total_imported_value, p.total_imported_value AS previous_value,
       CASE WHEN p.total_imported_value <> 0 THEN t.total_imported_value / p.total_imported_value - 1 END AS growth
FROM t LEFT JOIN t p ON p.country = t.country AND p.year = t.year - 1
