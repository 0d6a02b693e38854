WITH pairs AS (
  SELECT DISTINCT (epoch_s // 3600 + 1) * 3600 AS end_s, user_id FROM user_behavior WHERE behavior = 'pv'),
offs AS (
  SELECT end_s, list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT))),
                            lambda h, c: (h * 61 + c) % 262144) AS o
  FROM pairs)
SELECT make_timestamp(end_s * 1000000) AS window_end, count(DISTINCT o) AS uv FROM offs GROUP BY end_s
