WITH pv AS (SELECT DISTINCT seq, user_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
offs AS (
  SELECT (epoch_s // 3600 + 1) * 3600 AS end_s, user_id,
         list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT))),
                     lambda h, c: (h * 61 + c) % 262144) AS o
  FROM pv)
SELECT make_timestamp(end_s * 1000000) AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(DISTINCT o) AS uv_bitmap
FROM offs GROUP BY end_s
