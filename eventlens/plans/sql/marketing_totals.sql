WITH r AS (SELECT DISTINCT seq, epoch_ms FROM marketing_events WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
w AS (SELECT (epoch_ms // 5000 + i) * 5000 AS end_ms FROM r, range(1, 721) t(i))
SELECT make_timestamp(end_ms * 1000) AS window_end, 'total' AS channel, 'total' AS behavior, count(*) AS cnt
FROM w GROUP BY end_ms
