"""Visits, credited purchases, items bought together and linked accounts on small made-up feeds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from eventlens.operators import accounts, shoppers
from eventlens.sources.feeds import SCHEMAS

MIDNIGHT = 86_400


def behavior(spark, rows):
    return spark.createDataFrame([(seq, user, item, 1, kind, s) for seq, (user, item, kind, s) in enumerate(rows)], SCHEMAS["user_behavior"])


def test_visits_cross_midnight_and_end_after_30_idle_minutes(spark):
    times = [MIDNIGHT - 1000, MIDNIGHT + 800, MIDNIGHT + 2600, MIDNIGHT + 4401]
    rows = [(1, i % 2, "pv" if i else None, s) for i, s in enumerate(times)] + [(2, 5, "buy", MIDNIGHT)]
    found = shoppers.user_sessions(behavior(spark, rows)).selectExpr(
        "user_id", "unix_seconds(session_start)", "unix_seconds(session_end)", "events", "items", "views", "buys"
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, times[0], times[2], 3, 2, 2, 0), (1, times[3], times[3], 1, 1, 1, 0), (2, MIDNIGHT, MIDNIGHT, 1, 1, 0, 1)
    ]


def test_purchases_go_to_the_last_click_of_a_day(spark):
    rows = [(1, 7, "buy", 100_000), (1, 7, "buy", 100_000 + MIDNIGHT), (1, 7, "buy", 100_001 + MIDNIGHT), (2, 7, "buy", 5), (1, 7, "pv", 9)]
    clicks = [(1, 1, 10, "a", "b", 100_001 - MIDNIGHT), (2, 1, 11, "a", "b", 100_000), (3, 1, 12, "a", "b", 100_000), (4, 2, 13, "a", "b", 6)]
    found = shoppers.purchase_attribution(behavior(spark, rows), spark.createDataFrame(clicks, SCHEMAS["ad_clicks"]))
    assert {r.buy_seq: (r.click_seq, r.ad_id) for r in found.collect()} == {0: (3, 12), 1: (3, 12), 2: (None, None), 3: (None, None)}


def plain_together(bought: set[tuple[int, int]], n: int) -> set[tuple]:
    baskets, pairs = defaultdict(set), Counter()
    for user, item in bought:
        baskets[user].add(item)
    for basket in baskets.values():
        pairs.update((a, b) for a in basket for b in basket if a != b)
    ranked = defaultdict(list)
    for (a, b), buyers in sorted(pairs.items(), key=lambda p: (p[0][0], -p[1], p[0][1])):
        ranked[a].append((a, len(ranked[a]) + 1, b, buyers))
    return {row for rows in ranked.values() for row in rows[:n]}


def test_large_buyers_leave_counts_exact(spark):
    """Buyers of more than 6 items are large here; several of them overlap."""
    rnd = random.Random(8)
    for _ in range(3):
        bought = {(user, item) for user in range(30) for item in rnd.sample(range(40), rnd.choice([1, 2, 4, 6, 12, 30]))}
        table = behavior(spark, [(user, item, "buy", 1) for user, item in [*bought, *list(bought)[:20]]])
        assert {tuple(r) for r in shoppers.bought_together(table, 5, many=6).collect()} == plain_together(bought, 5)


def test_a_buyer_of_100_000_items(spark):
    ids = spark.range(100_000).selectExpr("1L AS user_id", "id AS item_id", "'buy' AS behavior")
    two = spark.createDataFrame([(2, 99_998, "buy"), (2, 99_999, "buy")], "user_id long, item_id long, behavior string")
    found = shoppers.bought_together(ids.unionByName(two)).persist()
    assert found.count() == 500_000
    rows = found.filter("item_id IN (2, 99999)").orderBy("item_id", "rank").collect()
    assert [(r.other_item_id, r.buyers) for r in rows] == [(i, 1) for i in (0, 1, 3, 4, 5)] + [(99_998, 2)] + [(i, 1) for i in range(4)]
    found.unpersist()


def test_chains_of_addresses_and_a_crowded_one(spark):
    """Accounts 0 to 19 form a chain; 100,000 others share one address; account 5 also failed there."""
    chain = spark.range(20).selectExpr("id AS user_id", "explode(array(concat('c', id), concat('c', id + 1))) AS ip", "'success' AS login_state")
    crowd = spark.range(1000, 101_000).selectExpr("id AS user_id", "'shared' AS ip", "'success' AS login_state")
    failed = spark.createDataFrame([(5, "shared", "fail"), (6, "shared", None)], "user_id long, ip string, login_state string")
    found = accounts.linked_accounts(chain.unionByName(crowd).unionByName(failed))
    groups = found.groupBy("group_id", "accounts", "addresses").count().collect()
    assert sorted(map(tuple, groups)) == [(0, 20, 21, 20), (1000, 100_000, 1, 100_000)]
