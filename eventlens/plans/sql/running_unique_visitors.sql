WITH pv AS (SELECT DISTINCT seq, user_id, epoch_s FROM user_behavior WHERE behavior = 'pv'),
offs AS (
  SELECT seq, epoch_s, (epoch_s // 3600 + 1) * 3600 AS end_s,
         list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT))),
                     lambda h, c: (h * 61 + c) % 262144) AS o
  FROM pv),
firsts AS (
  SELECT * FROM (
    SELECT end_s, o, seq, epoch_s, row_number() OVER (PARTITION BY end_s, o ORDER BY epoch_s, seq) AS k FROM offs)
  WHERE k = 1)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       row_number() OVER (PARTITION BY end_s ORDER BY epoch_s, seq) AS uv_count, seq
FROM firsts
