-- The release each allowed revision loads as of 2025, under both policies.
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
grid AS (SELECT revision, policy FROM revs, (SELECT unnest(['first', 'latest']) AS policy))
SELECT g.revision, g.policy, b.release, b.path
FROM grid g LEFT JOIN best b ON b.revision = g.revision AND b.policy = g.policy
