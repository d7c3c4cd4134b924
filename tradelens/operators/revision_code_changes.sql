-- Product codes only in HS17 (added) or only in HS12 (dropped).
WITH o AS (SELECT DISTINCT code FROM product_codes WHERE revision = 'HS12' AND code IS NOT NULL),
n AS (SELECT DISTINCT code FROM product_codes WHERE revision = 'HS17' AND code IS NOT NULL)
SELECT code, 'added' AS change FROM n WHERE code NOT IN (SELECT code FROM o)
UNION ALL
SELECT code, 'dropped' FROM o WHERE code NOT IN (SELECT code FROM n)
