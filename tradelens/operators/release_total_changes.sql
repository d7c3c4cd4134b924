-- Old and new exports and imports per year and country for two releases.
WITH l AS (
  SELECT archive, member, line_no, arg_min(line, (landed_at, line)) AS line
  FROM landed_lines
  WHERE archive IN ('raw/HS17/BACI_HS17_V202501.zip', 'raw/HS17/BACI_HS17_V202502.zip') AND member NOT LIKE '%/%'
    AND starts_with(member, 'BACI') AND suffix(member, '.csv')
  GROUP BY archive, member, line_no
),
p AS (
  SELECT archive, member, line_no, line, list_transform(
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN x = '' THEN NULL
                          WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                          THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                          ELSE x END) AS f
  FROM l WHERE line_no <> 1 AND line <> ''
),
fl AS (
  SELECT archive, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS exporter,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS importer,
         f[4] AS product,
         (CASE WHEN regexp_full_match(f[5], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[5]) AS DOUBLE) WHEN regexp_full_match(f[5], '\s*[+-]?NaN\s*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[5], '\s*-(Inf|Infinity)\s*') THEN '-inf'::DOUBLE WHEN regexp_full_match(f[5], '\s*\+?(Inf|Infinity)\s*') THEN 'inf'::DOUBLE END) * 1000 AS value,
         CASE WHEN regexp_full_match(f[6], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[6]) AS DOUBLE) WHEN regexp_full_match(f[6], '\s*[+-]?NaN\s*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[6], '\s*-(Inf|Infinity)\s*') THEN '-inf'::DOUBLE WHEN regexp_full_match(f[6], '\s*\+?(Inf|Infinity)\s*') THEN 'inf'::DOUBLE END AS quantity,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year
  FROM p
),
k AS (SELECT * FROM fl WHERE year IS NOT NULL AND value IS NOT NULL AND NOT (CAST(value AS VARCHAR) IN ('nan', '-nan'))),
side AS (
  SELECT archive, year, exporter AS country, value, true AS ex FROM k WHERE exporter IS NOT NULL
  UNION ALL SELECT archive, year, importer, value, false FROM k WHERE importer IS NOT NULL
)
SELECT year, country,
  coalesce(sum(value) FILTER (WHERE ex AND archive = 'raw/HS17/BACI_HS17_V202501.zip'), 0.0) AS old_exports,
  coalesce(sum(value) FILTER (WHERE ex AND archive = 'raw/HS17/BACI_HS17_V202502.zip'), 0.0) AS new_exports,
  coalesce(sum(value) FILTER (WHERE NOT ex AND archive = 'raw/HS17/BACI_HS17_V202501.zip'), 0.0) AS old_imports,
  coalesce(sum(value) FILTER (WHERE NOT ex AND archive = 'raw/HS17/BACI_HS17_V202502.zip'), 0.0) AS new_imports
FROM side GROUP BY year, country
