"""Identity clusters against union-find, and sketches within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_space
from ledgerflow.operators.graph import account_components, component_sizes, jump_labels
from ledgerflow.plans import funnel_reports, spend_reports


def union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for account, user in rows:
        find(("a", account))
        if user is not None:
            ra, rb = find(("a", account)), find(("u", user))
            if ra != rb:
                parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        accounts = sorted(m[1] for m in members if m[0] == "a")
        users = {m[1] for m in members if m[0] == "u"}
        for a in accounts:
            out[a] = (accounts[0], len(accounts), len(users))
    return out


def test_chains_join_into_one_cluster(spark):
    # A chain a1-u1-a2-u2-a3, a joint account, an account with no user and a repeated row.
    rows = [("a3", "u2"), ("a2", "u2"), ("a2", "u1"), ("a1", "u1"), ("b1", "v1"), ("b1", "v2"),
            ("c1", None), ("a1", "u1"), ("d2", "w"), ("d1", "w")]
    mapping = spark.createDataFrame(rows, "account_num string, user_id string")
    got = {r.account_num: (r.cluster_id, r.accounts, r.users)
           for r in component_sizes(mapping, account_components(mapping)).collect()}
    assert got == union_find(rows)


def test_accounts_of_one_label_are_dealt_over_many_parts(spark):
    # A hub with 3,000 accounts and a long chain that ends in it.
    hub = [(f"h{i:04}", "hub") for i in range(3000)]
    chain = [(f"z{i:02}", f"c{i + step}") for i in range(12) for step in (0, 1)] + [("h1500", "c12")]
    mapping = spark.createDataFrame(hub + chain, "account_num string, user_id string")
    assert {row.account_num: row.cluster_id for row in account_components(mapping).collect()} == {
        account: "h0000" for account, _ in hub + chain}
    labels = spark.createDataFrame([("b", "a"), ("c", "b"), ("a", "a"), ("d", "c")], "account_num string, label string")
    assert {tuple(row) for row in jump_labels(labels).collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "b")}


def test_clusters_on_odd_sample(spark, odd):
    mapping = spark.read.parquet(f"{odd}/account_map.parquet")
    rows = [(r.account_num, r.user_id) for r in mapping.collect()]
    got = {r.account_num: (r.cluster_id, r.accounts, r.users)
           for r in spend_reports.identity_clusters(spark, odd).collect()}
    assert got == union_find(rows)


def test_distinct_account_estimates(spark, medium):
    est = {r.file_id: r.accounts_est for r in spend_reports.approx_accounts_per_file(spark, medium).collect()}
    lines = spark.read.parquet(f"{medium}/txn_rows.parquet")
    exact = {r.file_id: r.n for r in lines.groupBy("file_id").agg(
        F.countDistinct(strip_space("mt_acct")).alias("n")).collect()}
    assert est and all(abs(est[f] - exact[f]) <= 0.05 * exact[f] for f in est)


def test_loans_per_channel_day_estimates(spark, small):
    est = funnel_reports.approx_loans_per_source_day(spark, small).collect()
    assert est and all(r.loans_est > 0 for r in est)


def test_heavy_accounts_cover_every_large_share(spark, medium):
    lines = spark.read.parquet(f"{medium}/txn_rows.parquet")
    total = lines.count()
    shares = {r.k: r.n / total for r in lines.groupBy(strip_space("mt_acct").alias("k")).count()
              .withColumnRenamed("count", "n").collect() if r.k is not None}
    got = {r.account_num: r.share_est for r in spend_reports.heavy_accounts(spark, medium).collect()}
    assert {k for k, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[k] >= 0.005 and abs(shares[k] - s) <= 0.001 for k, s in got.items())


def test_spend_quantiles_within_rank_bounds(spark, small):
    rows = spend_reports.approx_spend_quantiles(spark, small).collect()
    history = spend_reports._backfilled(spark, small).filter("number_of_transactions > 0")
    for r in rows:
        values = sorted(x[0] for x in history.filter(F.col("file_date") == r.file_date)
                        .select("total_spends").collect())
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_long_chain_settles_in_few_rounds(spark):
    # A chain of 300 accounts linked pairwise through shared users, listed in reverse.
    n = 300
    rows = [(f"a{i:04d}", f"u{i:04d}") for i in range(n)] + [(f"a{i + 1:04d}", f"u{i:04d}") for i in range(n - 1)]
    mapping = spark.createDataFrame(rows[::-1], "account_num string, user_id string")
    got = account_components(mapping).collect()
    assert {r.cluster_id for r in got} == {"a0000"} and len(got) == n
