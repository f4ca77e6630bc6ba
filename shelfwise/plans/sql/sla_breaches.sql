-- Exceptions still open or reopened whose opening day plus eight days is on or before 2025-12-31.
WITH u AS (SELECT DISTINCT * FROM exception_updates),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exception_id ORDER BY seq DESC) AS rn FROM u) WHERE rn = 1)
SELECT exception_id, sku, warehouse, exc_type, opened_on, CAST(opened_on + INTERVAL 8 DAY AS DATE) AS breach_day, value
FROM cur WHERE state IN ('open', 'reopened') AND opened_on <= DATE '2025-12-23'
