WITH c AS (SELECT DISTINCT seq, epoch_s FROM ad_clicks),
h AS (SELECT (epoch_s // 3600 + 1) * 3600 AS end_s, count(*) AS clicks FROM c GROUP BY 1)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') AS label,
       strftime(make_timestamp((end_s + 8 * 3600) * 1000000), '%Y-%m-%d %H:%M:%S') AS label_local,
       clicks
FROM h
