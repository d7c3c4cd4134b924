-- Every flow, with missing quantities taken from the product's unit value.
WITH f AS (
  SELECT *, quantity IS NULL OR CAST(quantity AS VARCHAR) IN ('nan', '-nan') AS missing,
         value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan')) AS valued
  FROM trade_flows WHERE revision = 'HS17'
),
u AS (
  SELECT year, product, sum(value) / sum(quantity) AS unit_value
  FROM f WHERE valued AND NOT missing AND quantity > 0 AND year IS NOT NULL AND product IS NOT NULL
  GROUP BY ALL
),
j AS (
  SELECT f.*, u.unit_value,
         missing AND valued AND NOT isinf(value) AND value >= 0
           AND coalesce(isfinite(u.unit_value) AND u.unit_value > 0, false) AS estimated
  FROM f LEFT JOIN u ON f.year = u.year AND f.product = u.product
)
SELECT exporter, importer, product, value, CASE WHEN estimated THEN value / unit_value ELSE quantity END AS quantity,
       year, estimated
FROM j
