-- Flow keys on more than one row, with the number of exact copies.
WITH pairs AS (
  SELECT year, exporter, importer, product, value, quantity, count(*) AS n,
         sum(value) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))) AS s
  FROM trade_flows WHERE revision = 'HS17'
  GROUP BY year, exporter, importer, product, value, quantity
)
SELECT year, exporter, importer, product, sum(n) AS rows, sum(n) - count(*) AS copies,
       coalesce(sum(s), 0.0) AS total_value
FROM pairs GROUP BY year, exporter, importer, product HAVING sum(n) > 1
