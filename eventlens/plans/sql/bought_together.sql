WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS buyers
      FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank FROM p)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, buyers FROM r WHERE rank <= 5
