WITH m AS (SELECT DISTINCT seq, channel, behavior, epoch_ms FROM marketing_events WHERE behavior IN ('CLICK', 'INSTALL')),
c AS (SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, channel,
             count(*) FILTER (WHERE behavior = 'CLICK') AS clicks, count(*) FILTER (WHERE behavior = 'INSTALL') AS installs
      FROM m GROUP BY 1, 2)
SELECT *, CASE WHEN clicks > 0 THEN installs / clicks END AS installs_per_click FROM c
