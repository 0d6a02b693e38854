WITH RECURSIVE u AS (SELECT DISTINCT user_id, ip FROM login_events WHERE login_state = 'success'),
links AS (SELECT DISTINCT a.user_id, b.user_id AS other FROM u a JOIN u b ON a.ip = b.ip),
reached AS (SELECT user_id, other FROM links UNION SELECT r.user_id, l.other FROM reached r JOIN links l ON r.other = l.user_id),
g AS (SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS accounts FROM reached GROUP BY user_id),
a AS (SELECT g.group_id, count(DISTINCT u.ip) AS addresses FROM g JOIN u ON u.user_id = g.user_id GROUP BY g.group_id)
SELECT g.user_id, g.group_id, g.accounts, a.addresses FROM g JOIN a ON a.group_id = g.group_id
