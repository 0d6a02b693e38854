WITH c AS (SELECT DISTINCT seq, epoch_s FROM ad_clicks)
SELECT seq, make_timestamp(((epoch_s // 300 + i) * 300 - 3600) * 1000000) AS window_start,
       make_timestamp((epoch_s // 300 + i) * 300 * 1000000) AS window_end
FROM c, range(1, 13) t(i)
