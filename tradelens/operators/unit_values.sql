-- Value per unit of quantity per product and year.
SELECT year, product, count(*) AS flows, sum(value) AS total_value, sum(quantity) AS total_quantity,
       sum(value) / sum(quantity) AS unit_value
FROM trade_flows
WHERE revision = 'HS17' AND year IS NOT NULL AND product IS NOT NULL
  AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  AND quantity IS NOT NULL AND NOT (CAST(quantity AS VARCHAR) IN ('nan', '-nan')) AND quantity > 0
GROUP BY year, product
