-- Country-years whose per-product totals differ from their country total.
WITH f AS (SELECT * FROM trade_flows WHERE revision = 'HS17' AND year IS NOT NULL),
side AS (
  SELECT year, exporter AS country, product, value, true AS ex FROM f WHERE exporter IS NOT NULL
  UNION ALL SELECT year, importer, product, value, false FROM f WHERE importer IS NOT NULL
),
cg AS (SELECT year, country, ex, sum(value) AS s FROM side GROUP BY ALL),
pg AS (SELECT year, country, ex, product, sum(value) AS s FROM side GROUP BY ALL),
pz AS (
  SELECT year, country, ex, sum(CASE WHEN s IS NULL OR (CAST(s AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE s END) AS s
  FROM pg GROUP BY ALL
),
keys AS (SELECT DISTINCT year, country FROM side),
t AS (
  SELECT k.year, k.country,
    coalesce((SELECT CASE WHEN s IS NULL OR (CAST(s AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE s END FROM cg WHERE cg.year = k.year AND cg.country = k.country AND cg.ex), 0.0) AS country_exports,
    coalesce((SELECT s FROM pz WHERE pz.year = k.year AND pz.country = k.country AND pz.ex), 0.0) AS product_exports,
    coalesce((SELECT CASE WHEN s IS NULL OR (CAST(s AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE s END FROM cg WHERE cg.year = k.year AND cg.country = k.country AND NOT cg.ex), 0.0) AS country_imports,
    coalesce((SELECT s FROM pz WHERE pz.year = k.year AND pz.country = k.country AND NOT pz.ex), 0.0) AS product_imports
  FROM keys k
)
SELECT * FROM t
WHERE abs(country_exports - product_exports) > 1e-9 * greatest(abs(country_exports), abs(product_exports))
   OR abs(country_imports - product_imports) > 1e-9 * greatest(abs(country_imports), abs(product_imports))
