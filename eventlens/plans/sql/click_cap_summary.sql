WITH c AS (SELECT DISTINCT seq, user_id, ad_id, epoch_s FROM ad_clicks),
n AS (SELECT *, CAST(to_timestamp(epoch_s + 8 * 3600) AT TIME ZONE 'UTC' AS DATE) AS local_day FROM c),
k AS (SELECT user_id, ad_id, local_day, count(*) AS total FROM n GROUP BY ALL)
SELECT local_day, sum(total)::BIGINT AS clicks, sum(least(total, 100))::BIGINT AS passed,
       sum(greatest(total - 100, 0))::BIGINT AS dropped, count(*) FILTER (WHERE total > 100) AS warned_pairs,
       count(DISTINCT user_id) AS users
FROM k GROUP BY local_day
