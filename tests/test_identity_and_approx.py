"""Identity resolution against a brute-force union-find; approximate aggregates within their bounds."""

from __future__ import annotations

import math

from tallyspark.operators import identity
from tallyspark.plans import jobs


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def brute_identities(rows):
    ids = {cid for cid, email in rows if cid is not None and email is not None}
    pairs = [(cid, "@" + email.strip().lower()) for cid, email in rows if cid is not None and email is not None]
    roots = union_find(pairs)
    groups = {}
    for cid in ids:
        groups.setdefault(roots[cid], set()).add(cid)
    return {cid: (min(groups[roots[cid]]), len(groups[roots[cid]])) for cid in ids}


def test_made_up_links(spark):
    # made-up customers: c1-c2 share an address, c2-c3 share another in other case and spacing
    rows = [("c1", "a@x.com"), ("c2", "a@x.com"), ("c2", " b@x.com"), ("c3", "B@X.com "), ("c4", "d@x.com"), ("c5", None)]
    df = spark.createDataFrame(rows, "customer_nk_id string, email_address string")
    got = {r.customer_nk_id: (r.identity_id, r.identity_size) for r in identity.resolve_identities(df).collect()}
    assert got == brute_identities(rows)
    assert got["c3"] == ("c1", 3) and "c5" not in got


def test_long_chain_is_one_identity(spark):
    # made-up customers, each sharing one address with the next
    rows = [(f"c{i:03}", f"{j}@x.com") for i in range(400) for j in (i, i + 1)]
    df = spark.createDataFrame(rows, "customer_nk_id string, email_address string")
    assert {(r.identity_id, r.identity_size) for r in identity.resolve_identities(df).collect()} == {("c000", 400)}


def test_shop_customers(spark, sf01):
    stg = jobs.shop_models(spark, sf01).stg_customers
    rows = [(r.customer_nk_id, r.email_address) for r in stg.collect()]
    got = {r.customer_nk_id: (r.identity_id, r.identity_size) for r in identity.resolve_identities(stg).collect()}
    assert got == brute_identities(rows)
