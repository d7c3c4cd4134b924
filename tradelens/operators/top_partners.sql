-- Each exporter's five main destinations per year with their share.
WITH p AS (
  SELECT year, exporter, importer, sum(value) AS value
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND importer IS NOT NULL
    AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY year, exporter, importer
),
s AS (
  SELECT *, CASE WHEN sum(value) OVER (PARTITION BY year, exporter) <> 0
                 THEN value / sum(value) OVER (PARTITION BY year, exporter) END AS share
  FROM p
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year, exporter ORDER BY value DESC, importer) AS rn
  FROM s WHERE value > 0
)
SELECT year, exporter, CAST(rn AS INTEGER) AS rank, importer, value, share FROM r WHERE rn <= 5
