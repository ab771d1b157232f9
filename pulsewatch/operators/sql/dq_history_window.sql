WITH results AS (SELECT DISTINCT * FROM dq_history)
SELECT time_bucket(INTERVAL 1 HOUR, window_start) AS hour, source, check_name, count(*) AS results,
       CAST(sum(total_rows) AS BIGINT) AS total_rows, CAST(sum(failed_rows) AS BIGINT) AS failed_rows,
       CASE WHEN sum(total_rows) <> 0 THEN sum(failed_rows) / sum(total_rows) END AS failure_rate,
       count(*) FILTER (status = 'PASS') AS pass_results, count(*) FILTER (status = 'WARN') AS warn_results, count(*) FILTER (status = 'FAIL') AS fail_results
FROM results GROUP BY ALL
