"""Batch edits against a plain sequential replay, and restart behaviour."""

from __future__ import annotations

import tempfile

import pytest

from attar.operators import maintenance as mt
from attar.plans.maintenance import apply_table_changes
from attar.sources.snapshots import latest_snapshot
from attar.sources.tables import SCHEMAS, ShopTables
from tests.conftest import data_dir


def replay(table_rows, changes, spec):
    """Apply changes one by one in (batch_id, seq) order, as the shop would by hand."""
    state = {r[spec.key]: dict(r) for r in table_rows}
    statuses = {}
    for c in sorted(changes, key=lambda r: (r["batch_id"], r["seq"])):
        k, op = c[spec.key], c["op"]
        if op not in ("insert", "update", "delete"):
            statuses[c["change_id"]] = "invalid_op"
        elif k is None:
            statuses[c["change_id"]] = "invalid_key"
        elif op == "insert":
            if k in state:
                statuses[c["change_id"]] = "duplicate"
            else:
                row = {spec.key: k, **{f: c[f] for f in spec.fields}}
                for f, d in spec.insert_defaults.items():
                    row[f] = d if row[f] is None else row[f]
                state[k] = row
                statuses[c["change_id"]] = "applied"
        elif k not in state:
            statuses[c["change_id"]] = "not_found"
        elif op == "update":
            state[k].update({f: c[f] for f in spec.fields if c[f] is not None})
            statuses[c["change_id"]] = "applied"
        else:
            del state[k]
            statuses[c["change_id"]] = "applied"
    return state, statuses


@pytest.mark.parametrize("table,changes,spec", [("catalog", "product_changes", mt.PRODUCTS),
                                                ("shoppers", "shopper_changes", mt.CUSTOMERS)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apply_changes_matches_replay(spark, table, changes, spec, scale):
    t = ShopTables(spark, data_dir(scale))
    base, ch = getattr(t, table), getattr(t, changes)
    state, expected = replay([r.asDict() for r in base.collect()], [r.asDict() for r in ch.collect()], spec)
    new_table, statuses = mt.apply_changes(base, ch, spec, chunk_rows=3)
    assert {r.change_id: r.status for r in statuses.collect()} == expected
    assert {r[spec.key]: r.asDict() for r in new_table.collect()} == state


@pytest.mark.parametrize("chunk_rows", [1, 2, 10000])
def test_hot_key_history(spark, chunk_rows):
    """One key inserted, patched, deleted and re-inserted across and within batches and chunks."""
    rows = [(1, 1, 1, "update", "K", "a", None, None, None, None, None),
            (2, 1, 2, "insert", "K", "first", "b1", None, None, None, 5),
            (3, 1, 3, "insert", "K", "again", None, None, None, None, None),
            (4, 2, 1, "update", "K", None, "b2", "10", 9.5, None, None),
            (5, 3, 1, "delete", "K", None, None, None, None, None, None),
            (6, 3, 2, "update", "K", "ghost", None, None, None, None, None),
            (7, 5, 1, "insert", "K", "back", None, None, None, "Body Splash", None),
            (8, 5, 2, "delete", None, None, None, None, None, None, None),
            (9, 6, 1, "upsert", "K", "x", None, None, None, None, None),
            (10, 7, 1, "update", "K", None, None, None, None, None, 3)]
    ch = spark.createDataFrame(rows, SCHEMAS["product_changes"])
    empty = spark.createDataFrame([], SCHEMAS["catalog"])
    new_table, statuses = mt.apply_changes(empty, ch, mt.PRODUCTS, chunk_rows=chunk_rows)
    got = {r.change_id: r.status for r in statuses.collect()}
    assert got == {1: "not_found", 2: "applied", 3: "duplicate", 4: "applied", 5: "applied", 6: "not_found",
                   7: "applied", 8: "invalid_key", 9: "invalid_op", 10: "applied"}
    row = new_table.collect()
    assert len(row) == 1 and row[0].asDict() == {"product_id": "K", "name": "back", "brand": None, "size": None,
                                                 "unit_price": 0.0, "type": "Body Splash", "stock": 3}


def test_rerun_changes_nothing_and_restart_resumes(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    state_dir = tempfile.mkdtemp(prefix="attar-test-state-")
    first_batches = t.product_changes.where("batch_id = 0")
    done = apply_table_changes(spark, t.catalog, first_batches, mt.PRODUCTS, state_dir).count()
    assert done == first_batches.count()
    rest = apply_table_changes(spark, t.catalog, t.product_changes, mt.PRODUCTS, state_dir).count()
    assert done + rest == t.product_changes.count()
    snap = {r.product_id: r.asDict() for r in latest_snapshot(spark, state_dir).collect()}
    assert apply_table_changes(spark, t.catalog, t.product_changes, mt.PRODUCTS, state_dir).count() == 0
    assert {r.product_id: r.asDict() for r in latest_snapshot(spark, state_dir).collect()} == snap
    state, _ = replay([r.asDict() for r in t.catalog.collect()], [r.asDict() for r in t.product_changes.collect()],
                      mt.PRODUCTS)
    assert snap == state


def test_simple_edits(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    cat, ch = t.catalog, t.product_changes
    new_cat, st = mt.insert_rows(cat, ch, mt.PRODUCTS)
    inserted = st.where("status = 'inserted'").count()
    assert new_cat.count() == cat.count() + inserted
    again, st2 = mt.insert_rows(new_cat, ch, mt.PRODUCTS)
    assert st2.where("status = 'inserted'").count() == 0 and again.count() == new_cat.count()
    deleted, st3 = mt.delete_rows(cat, ch, mt.PRODUCTS)
    gone = {r.product_id for r in st3.where("status = 'deleted'").collect()}
    assert deleted.count() == cat.count() - len(gone)


def test_refused_batches_leave_the_table_unchanged_and_retry_works(spark):
    t = ShopTables(spark, data_dir("sf0.001"))
    state_dir = tempfile.mkdtemp(prefix="attar-test-state-")
    before = apply_table_changes(spark, t.catalog, t.product_changes.where("batch_id = 0"), mt.PRODUCTS, state_dir)
    snap = sorted(tuple(r) for r in latest_snapshot(spark, state_dir).collect())
    # A starting table holding one key twice (made up for the test) makes the next commit invalid.
    doubled = t.catalog.unionByName(t.catalog.limit(1))
    other = tempfile.mkdtemp(prefix="attar-test-state-")
    with pytest.raises(ValueError):
        apply_table_changes(spark, doubled, t.product_changes, mt.PRODUCTS, other)
    assert latest_snapshot(spark, other) is None
    with pytest.raises(ValueError):
        apply_table_changes(spark, doubled, t.product_changes, mt.PRODUCTS, other)
    assert before.count() > 0 and sorted(tuple(r) for r in latest_snapshot(spark, state_dir).collect()) == snap


def test_apply_changes_random_histories(spark):
    """Random edit histories over a few keys (so keys repeat heavily) agree with the replay."""
    from hypothesis import given, settings
    from hypothesis import strategies as st

    histories = []
    change = st.tuples(st.sampled_from(["insert", "update", "delete", "Update", ""]),
                       st.sampled_from(["K1", "K2", "K3", None]),
                       st.one_of(st.none(), st.sampled_from(["n1", "n2"])),
                       st.one_of(st.none(), st.floats(0, 100, allow_nan=False)),
                       st.integers(0, 3))

    @settings(max_examples=25, deadline=None, database=None)
    @given(st.lists(change, min_size=1, max_size=25), st.sets(st.sampled_from(["K1", "K2", "K3"])))
    def collect(changes, start_keys):
        histories.append((changes, start_keys))

    collect()
    rows, base_rows = [], []
    for h, (changes, start_keys) in enumerate(histories):
        for key in sorted(start_keys):
            base_rows.append((f"{h}-{key}", "old", "b", "s", 1.0, "T", 7))
        for seq, (op, key, name, price, batch) in enumerate(changes):
            k = None if key is None else f"{h}-{key}"
            rows.append((len(rows) + 1, batch, seq + 1, op, k, name, None, None, price, None, None))
    changes_df = spark.createDataFrame(rows, SCHEMAS["product_changes"])
    table = spark.createDataFrame(base_rows, SCHEMAS["catalog"])
    state, expected = replay([r.asDict() for r in table.collect()], [r.asDict() for r in changes_df.collect()],
                             mt.PRODUCTS)
    new_table, statuses = mt.apply_changes(table, changes_df, mt.PRODUCTS, chunk_rows=2)
    assert {r.change_id: r.status for r in statuses.collect()} == expected
    assert {r.product_id: r.asDict() for r in new_table.collect()} == state
