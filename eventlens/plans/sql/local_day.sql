WITH c AS (SELECT DISTINCT seq, epoch_s FROM ad_clicks),
n AS (SELECT *, CAST(to_timestamp(epoch_s + 8 * 3600) AT TIME ZONE 'UTC' AS DATE) AS local_day FROM c)
SELECT seq, make_timestamp(epoch_s * 1000000) AS ts, local_day,
       CAST(local_day AS TIMESTAMP) - INTERVAL 8 HOUR AS day_start
FROM n
