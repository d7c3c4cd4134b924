-- Each landed archive's revision checked against the seven allowed ones.
SELECT path, revision, revision IN ('HS92', 'HS96', 'HS02', 'HS07', 'HS12', 'HS17', 'HS22') AS valid
FROM release_archives
