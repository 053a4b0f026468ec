"""Account matches: right for most linked accounts, and independent of an account's own link."""

from __future__ import annotations

from collections import Counter

import pytest

from meterwise.operators.matching import account_matches
from meterwise.plans import ledger
from meterwise.sources.tables import read_table


def live(spark, data_dir, table):
    return read_table(spark, data_dir, table).filter("is_deleted = false")


@pytest.mark.parametrize("which", ["sf0.01", "sf0.1"])
def test_linked_accounts_find_their_own(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    names = {r.crm_account_id: r.name and r.name.strip().lower() for r in live(spark, data_dir, "crm_accounts").collect()}
    often = Counter(names.values())
    own = {r.account_id: r.crm_account_id for r in live(spark, data_dir, "app_accounts").collect() if r.crm_account_id in names}
    rows = ledger.account_matches(spark, data_dir).collect()
    found = {r.account_id: r for r in rows}
    assert len(found) == len(rows) and all(r.is_known == (r.account_id in own) and 0 <= r.match_probability <= 1 for r in rows)
    clear = [a for a, c in own.items() if names[c] and often[names[c]] == 1]
    right = sum(a in found and found[a].crm_account_id == own[a] for a in clear)
    assert right >= 0.75 * len(clear), (right, len(clear))
    sure = [r for r in rows if r.is_known and r.match_probability >= 0.8]
    assert sum(r.crm_account_id == own[r.account_id] for r in sure) >= 0.85 * len(sure), len(sure)


def made_up(spark, own="c3"):
    # Made-up accounts of invented companies.
    crm = [(f"c{i}", f"{a}{b}", False) for i, (a, b) in enumerate((a, b) for a in ("Alba", "Brio", "Cedo", "Dumi") for b in ("rex", "tol", "vin"))]
    accounts = [(i, f" {name.upper()} Research", own if i == 3 else c, False) for i, (c, name, _) in enumerate(crm)]
    accounts += [(90, "albarex emea", None, False), (91, None, None, False), (92, "Nowhere", "c1", False), (93, "Albatol", "c1", True), (94, "  ", None, None)]
    return spark.createDataFrame(accounts, "account_id bigint, name string, crm_account_id string, is_deleted boolean"), spark.createDataFrame(
        [*crm, ("gone", "Nowhere", True), ("none", None, False)], "crm_account_id string, name string, is_deleted boolean")


def test_own_link_does_not_decide(spark):
    results = []
    for own in ("c3", "c7"):
        results.append({r.account_id: tuple(r) for r in account_matches(*made_up(spark, own)).collect()})
    assert results[0][3] == results[1][3] and results[0][3][2] == "c3"
    assert results[0][90][1:3] == (False, "c0") and results[0].keys() == {*range(12), 90}


def test_nothing_linked_and_empty(spark):
    accounts, crm = made_up(spark)
    assert account_matches(accounts.filter("crm_account_id is null"), crm).collect() == []
    assert account_matches(accounts.limit(0), crm.limit(0)).collect() == []
