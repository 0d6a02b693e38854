WITH users AS (SELECT DISTINCT user_id FROM user_behavior WHERE behavior = 'pv')
SELECT user_id,
       CAST(list_reduce(list_prepend(0::BIGINT, list_transform(string_split(CAST(user_id AS VARCHAR), ''), lambda c: CAST(ascii(c) AS BIGINT))),
                        lambda h, c: (h * 61 + c) % 262144) AS INTEGER) AS "offset"
FROM users
