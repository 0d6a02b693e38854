WITH c AS (SELECT DISTINCT seq, user_id, ad_id, epoch_s FROM ad_clicks),
n AS (SELECT *, CAST(to_timestamp(epoch_s + 8 * 3600) AT TIME ZONE 'UTC' AS DATE) AS local_day FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, local_day ORDER BY epoch_s, seq) AS click_no FROM n)
SELECT user_id, ad_id, local_day, make_timestamp(epoch_s * 1000000) AS warn_ts, seq AS warn_seq,
       'click over100times.' AS message
FROM r WHERE click_no = 101
