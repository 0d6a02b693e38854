WITH b AS (SELECT DISTINCT seq, user_id, item_id, epoch_s FROM user_behavior WHERE behavior = 'buy'),
c AS (SELECT DISTINCT seq, user_id, ad_id, epoch_s FROM ad_clicks),
r AS (SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.epoch_s AS buy_s, c.seq AS click_seq, c.ad_id, c.epoch_s AS click_s,
             row_number() OVER (PARTITION BY b.seq ORDER BY c.epoch_s DESC, c.seq DESC) AS n
      FROM b LEFT JOIN c ON c.user_id = b.user_id AND c.epoch_s BETWEEN b.epoch_s - 86400 AND b.epoch_s)
SELECT buy_seq, user_id, item_id, make_timestamp(buy_s * 1000000) AS buy_ts, click_seq, ad_id,
       make_timestamp(click_s * 1000000) AS click_ts
FROM r WHERE n = 1
