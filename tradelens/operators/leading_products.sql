-- The ten most traded products of each year.
WITH t AS (
  SELECT year, product, sum(value) AS total_value
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND product IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY year, product
),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_value DESC, product) AS rn FROM t)
SELECT year, CAST(rn AS INTEGER) AS rank, product, total_value FROM r WHERE rn <= 10
