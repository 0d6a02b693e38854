WITH c AS (SELECT DISTINCT seq, user_id, ad_id, province, city, epoch_s FROM ad_clicks),
n AS (SELECT *, CAST(to_timestamp(epoch_s + 8 * 3600) AT TIME ZONE 'UTC' AS DATE) AS local_day FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, local_day ORDER BY epoch_s, seq) AS click_no FROM n)
SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts, local_day,
       CAST(click_no AS INTEGER) AS click_no
FROM r WHERE click_no <= 100
