-- Daily open and cumulative resolved exceptions and exceptions opened, 2024-01-01..2025-12-31.
WITH u AS (SELECT DISTINCT exception_id, seq, CAST(updated_at AS DATE) AS day, state, opened_on FROM exception_updates),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
st AS (
  SELECT d.day, u.exception_id, arg_max(u.state, u.seq) AS state
  FROM days d JOIN u ON u.day <= d.day GROUP BY 1, 2
), cur AS (SELECT exception_id, arg_max(opened_on, seq) AS opened_on FROM u GROUP BY 1)
SELECT d.day,
       CAST((SELECT count(*) FROM st WHERE st.day = d.day AND st.state IN ('open', 'reopened')) AS BIGINT) AS open,
       CAST((SELECT count(*) FROM st WHERE st.day = d.day AND st.state = 'resolved') AS BIGINT) AS resolved,
       CAST((SELECT count(*) FROM cur WHERE cur.opened_on = d.day) AS BIGINT) AS opened
FROM days d
