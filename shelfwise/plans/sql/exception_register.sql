-- Current state of every exception from its change log (highest seq wins).
WITH u AS (SELECT DISTINCT * FROM exception_updates),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exception_id ORDER BY seq DESC) AS rn FROM u) WHERE rn = 1
), agg AS (
  SELECT exception_id,
         arg_max(value, seq) FILTER (WHERE value IS NOT NULL) AS last_value,
         arg_max(root_cause, seq) FILTER (WHERE root_cause IS NOT NULL) AS root_cause,
         arg_max(action, seq) FILTER (WHERE action IS NOT NULL) AS action,
         count(DISTINCT seq) AS updates,
         count(DISTINCT seq) FILTER (WHERE state = 'reopened') AS reopen_count
  FROM u GROUP BY exception_id
)
SELECT c.exception_id, c.sku, c.warehouse, c.exc_type, c.opened_on, c.state, c.closed_on,
       coalesce(c.value, a.last_value) AS value, a.root_cause, a.action,
       CAST(a.updates AS BIGINT) AS updates, CAST(a.reopen_count AS BIGINT) AS reopen_count
FROM cur c JOIN agg a USING (exception_id)
