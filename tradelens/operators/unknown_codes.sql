-- Codes used by HS17 flows that the lookups cannot name.
WITH f AS (SELECT * FROM trade_flows WHERE revision = 'HS17'),
ck AS (
  SELECT DISTINCT TRY_CAST(country_code AS INTEGER) AS k FROM country_codes
  WHERE regexp_full_match(country_code, '[+-]?[0-9]+')
),
pk AS (SELECT DISTINCT code FROM product_codes WHERE revision = 'HS17' AND code IS NOT NULL),
used AS (
  SELECT 'exporter' AS kind, exporter AS ic, NULL::VARCHAR AS tc, value FROM f
  UNION ALL SELECT 'importer', importer, NULL, value FROM f
  UNION ALL SELECT 'product', NULL, product, value FROM f
),
unknown AS (
  SELECT * FROM used
  WHERE (kind <> 'product' AND (ic IS NULL OR ic NOT IN (SELECT k FROM ck)))
     OR (kind = 'product' AND (tc IS NULL OR tc NOT IN (SELECT code FROM pk)))
)
SELECT kind, coalesce(CAST(ic AS VARCHAR), tc) AS code, count(*) AS flows,
       coalesce(sum(value) FILTER (WHERE value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))), 0.0) AS total_value
FROM unknown GROUP BY kind, ic, tc
