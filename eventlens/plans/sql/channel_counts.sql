WITH r AS (SELECT DISTINCT seq, channel, behavior, epoch_ms FROM marketing_events
           WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
w AS (SELECT (epoch_ms // 5000 + i) * 5000 AS end_ms, channel, behavior FROM r, range(1, 721) t(i))
SELECT make_timestamp(end_ms * 1000) AS window_end, channel, behavior, count(*) AS cnt
FROM w GROUP BY end_ms, channel, behavior
