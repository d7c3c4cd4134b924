-- Country summary with names of the HS17 table after the 2022-2023 reload.
WITH fl_lines AS (
  SELECT archive, member, line_no, arg_min(line, (landed_at, line)) AS line
  FROM landed_lines
  WHERE archive = 'raw/HS17/BACI_HS17_V202502.zip' AND member NOT LIKE '%/%'
    AND starts_with(member, 'BACI') AND suffix(member, '.csv')
  GROUP BY archive, member, line_no
),
fl_fields AS (
  SELECT archive, member, line_no, line, list_transform(
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN x = '' THEN NULL
                          WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                          THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                          ELSE x END) AS f
  FROM fl_lines WHERE line_no <> 1 AND line <> ''
),
fl AS (
  SELECT CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS exporter,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS importer,
         f[4] AS product,
         (CASE WHEN regexp_full_match(f[5], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[5]) AS DOUBLE) WHEN regexp_full_match(f[5], '\s*[+-]?NaN\s*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[5], '\s*-(Inf|Infinity)\s*') THEN '-inf'::DOUBLE WHEN regexp_full_match(f[5], '\s*\+?(Inf|Infinity)\s*') THEN 'inf'::DOUBLE END) * 1000 AS value,
         CASE WHEN regexp_full_match(f[6], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[6]) AS DOUBLE) WHEN regexp_full_match(f[6], '\s*[+-]?NaN\s*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[6], '\s*-(Inf|Infinity)\s*') THEN '-inf'::DOUBLE WHEN regexp_full_match(f[6], '\s*\+?(Inf|Infinity)\s*') THEN 'inf'::DOUBLE END AS quantity,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year
  FROM fl_fields
),
new AS (SELECT * FROM fl WHERE year IN (2022, 2023)),
stored AS (SELECT exporter, importer, product, value, quantity, year FROM trade_flows WHERE revision = 'HS17'),
f AS (
  SELECT exporter, importer, product, value, quantity, year FROM stored WHERE year IS NULL OR year NOT IN (SELECT DISTINCT year FROM new)
  UNION ALL SELECT exporter, importer, product, value, quantity, year FROM new
),
e AS (SELECT year, exporter AS country, sum(value) AS x FROM f GROUP BY year, exporter),
i AS (SELECT year, importer AS country, sum(value) AS m FROM f GROUP BY year, importer),
j AS (
  SELECT coalesce(e.year, i.year) AS year, coalesce(e.country, i.country) AS country, e.x, i.m
  FROM e FULL OUTER JOIN i ON e.year = i.year AND e.country = i.country
),
t AS (
  SELECT CAST(coalesce(year, 0) AS INTEGER) AS year, CAST(coalesce(country, 0) AS INTEGER) AS country,
         CASE WHEN x IS NULL OR (CAST(x AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE x END AS total_exported_value,
         CASE WHEN m IS NULL OR (CAST(m AS VARCHAR) IN ('nan', '-nan')) THEN 0.0 ELSE m END AS total_imported_value
  FROM j
),
names AS (
  SELECT CASE WHEN regexp_matches(country_code, '^[+-]?[0-9]+$')
              THEN TRY_CAST(country_code AS INTEGER) END AS code, country_name
  FROM country_codes
)
SELECT t.year, t.total_exported_value, t.total_imported_value,
       t.total_exported_value - t.total_imported_value AS trade_deficit, names.country_name AS country
FROM t LEFT JOIN names ON t.country = names.code
