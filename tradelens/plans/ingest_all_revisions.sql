-- Flow lines of the release chosen for every allowed revision as of 2025
-- (first policy), skipping truncated archives, tagged by revision.
WITH revs AS (SELECT unnest(['HS92', 'HS96', 'HS02', 'HS07', 'HS12', 'HS17', 'HS22']) AS revision),
sfx AS (SELECT unnest(['01', '01b', '01c', '02', '02b', '02c', '03', '03b', '03c']) AS suffix,
               unnest(range(1, 10)) AS srank),
yrs AS (SELECT unnest([2025, 2024]) AS y, unnest([0, 1]) AS yrank),
cand AS (
  SELECT a.revision, a.release, a.path, a.landed_at, yrs.yrank, sfx.srank
  FROM release_archives a JOIN yrs ON true JOIN sfx ON a.release = CAST(yrs.y AS VARCHAR) || sfx.suffix
  WHERE a.revision IN (SELECT revision FROM revs)
),
firstp AS (
  SELECT revision, 'first' AS policy, release, path,
         row_number() OVER (PARTITION BY revision ORDER BY yrank, srank, landed_at DESC, path) AS rn
  FROM cand
),
latestp AS (
  SELECT revision, 'latest' AS policy, release, path,
         row_number() OVER (PARTITION BY revision ORDER BY yrank, srank DESC, landed_at DESC, path) AS rn
  FROM cand
),
best AS (SELECT * FROM firstp WHERE rn = 1 UNION ALL SELECT * FROM latestp WHERE rn = 1),
grid AS (SELECT revision, policy FROM revs, (SELECT unnest(['first', 'latest']) AS policy)),
chosen AS (
  SELECT b.revision, b.path FROM best b JOIN release_archives a ON a.path = b.path
  WHERE b.policy = 'first' AND a.status <> 'truncated'
),
fl_lines AS (
  SELECT archive, member, line_no, arg_min(line, (landed_at, line)) AS line
  FROM landed_lines
  WHERE archive IN (SELECT path FROM chosen) AND member NOT LIKE '%/%'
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
  SELECT archive, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS exporter,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS importer,
         f[4] AS product,
         (CASE WHEN regexp_full_match(f[5], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[5]) AS DOUBLE) WHEN regexp_full_match(f[5], '\s*[+-]?NaN\s*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[5], '\s*-(Inf|Infinity)\s*') THEN '-inf'::DOUBLE WHEN regexp_full_match(f[5], '\s*\+?(Inf|Infinity)\s*') THEN 'inf'::DOUBLE END) * 1000 AS value,
         CASE WHEN regexp_full_match(f[6], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(f[6]) AS DOUBLE) WHEN regexp_full_match(f[6], '\s*[+-]?NaN\s*') THEN 'NaN'::DOUBLE WHEN regexp_full_match(f[6], '\s*-(Inf|Infinity)\s*') THEN '-inf'::DOUBLE WHEN regexp_full_match(f[6], '\s*\+?(Inf|Infinity)\s*') THEN 'inf'::DOUBLE END AS quantity,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS year
  FROM fl_fields
)
SELECT c.revision, exporter, importer, product, value, quantity, year FROM fl JOIN chosen c ON c.path = fl.archive
