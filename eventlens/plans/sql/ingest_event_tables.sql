SELECT 'user_behavior' AS feed, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day,
       count(DISTINCT seq) AS rows, count(*) - count(DISTINCT seq) AS replays FROM user_behavior GROUP BY 2
UNION ALL
SELECT 'marketing_events', CAST(make_timestamp(epoch_ms * 1000) AS DATE), count(DISTINCT seq), count(*) - count(DISTINCT seq)
FROM marketing_events GROUP BY 2
UNION ALL
SELECT 'ad_clicks', CAST(make_timestamp(epoch_s * 1000000) AS DATE), count(DISTINCT seq), count(*) - count(DISTINCT seq)
FROM ad_clicks GROUP BY 2
UNION ALL
SELECT 'login_events', CAST(make_timestamp(epoch_s * 1000000) AS DATE), count(DISTINCT seq), count(*) - count(DISTINCT seq)
FROM login_events GROUP BY 2
UNION ALL
SELECT 'order_events', CAST(make_timestamp(epoch_s * 1000000) AS DATE), count(DISTINCT seq), count(*) - count(DISTINCT seq)
FROM order_events GROUP BY 2
UNION ALL
SELECT 'receipts', CAST(make_timestamp(epoch_s * 1000000) AS DATE), count(DISTINCT seq), count(*) - count(DISTINCT seq)
FROM receipts GROUP BY 2
