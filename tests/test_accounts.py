"""Linked gamers against a plain search.  All events are made up for the tests."""

from collections import defaultdict

from logloom.operators.accounts import linked_accounts
from logloom.plans import reports


def groups_in_memory(events):
    homes = defaultdict(set)
    for gamer, address in events:
        homes[address].add(gamer)
    near = defaultdict(set)
    for gamers in homes.values():
        for gamer in gamers:
            near[gamer] |= gamers
    rows, seen = [], set()
    for start in sorted(near):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - group
            group |= new
            todo += new
        seen |= group
        rows += [(g, start, len(group), sum(len(found) > 1 and g in found for found in homes.values())) for g in group]
    return sorted(rows)


def linked(spark, events):
    return sorted(map(tuple, linked_accounts(spark.createDataFrame(events, "gamer_name string, ip_address string")).collect()))


def test_chains_hubs_and_loners(spark):
    chain = [(f"c{n:02}", f"1.0.0.{m}") for n in range(40) for m in (n, n + 1)]
    hub = [(f"h{n:03}", "9.9.9.9") for n in range(300)] + [("h007", "2.2.2.2"), ("É", "2.2.2.2")]
    alone = [("alone", "3.3.3.3"), ("Alone", "3.3.3.4"), ("alone ", "3.3.3.5")]
    valid = chain + hub + alone
    # Leading zeros are the same address; what is no address links nobody.
    odd = [("zero", "003.3.3.4"), (None, "3.3.3.3"), ("nowhere", None), ("nobody", "::1"), ("someone", "::1"), ("far", "1.0.0.256")]
    assert linked(spark, valid + valid[:50] + odd) == groups_in_memory(valid + [("zero", "3.3.3.4")])


def test_without_events(spark):
    assert linked(spark, []) == []


def test_over_the_enriched_table(spark, odd):
    events = spark.read.parquet(f"{odd}/enriched_logs.parquet").where("gamer_name is not null and ip_address is not null")
    rows = {(r.gamer_name, ".".join(str(int(p)) for p in r.ip_address.split("."))) for r in events.select("gamer_name", "ip_address").collect() if r.ip_address.replace(".", "").isdigit()}
    assert sorted(map(tuple, reports.linked_accounts(spark, odd).collect())) == groups_in_memory(rows)
