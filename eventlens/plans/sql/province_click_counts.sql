WITH c AS (SELECT DISTINCT seq, user_id, ad_id, province, epoch_s FROM ad_clicks),
n AS (SELECT *, CAST(to_timestamp(epoch_s + 8 * 3600) AT TIME ZONE 'UTC' AS DATE) AS local_day FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, local_day ORDER BY epoch_s, seq) AS click_no FROM n),
p AS (SELECT * FROM r WHERE click_no <= 100),
w AS (SELECT (epoch_s // 300 + i) * 300 AS end_s, province FROM p, range(1, 13) t(i))
SELECT make_timestamp(end_s * 1000000) AS window_end, province, count(*) AS cnt FROM w GROUP BY end_s, province
