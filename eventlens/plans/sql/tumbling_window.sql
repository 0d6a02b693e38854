SELECT DISTINCT seq, make_timestamp(epoch_s * 1000000) AS ts,
       make_timestamp((epoch_s // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((epoch_s // 3600 + 1) * 3600 * 1000000) AS window_end
FROM user_behavior
