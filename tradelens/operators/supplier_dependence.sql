-- Each importer's largest supplier per product and year and its share.
WITH s AS (
  SELECT year, importer, product, exporter, sum(value) AS v
  FROM trade_flows
  WHERE revision = 'HS17' AND year IS NOT NULL AND exporter IS NOT NULL AND importer IS NOT NULL
    AND product IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY year, importer, product ORDER BY v DESC, exporter) AS rn FROM s),
t AS (SELECT year, importer, product, sum(v) AS total, count(*) AS n FROM s GROUP BY ALL)
SELECT t.year, t.importer AS country, t.product, t.total AS total_imported_value, t.n AS suppliers,
       r.exporter AS top_supplier, r.v / t.total AS top_share
FROM t JOIN r ON r.year = t.year AND r.importer = t.importer AND r.product = t.product AND r.rn = 1
WHERE t.total > 0
