"""The stored history of orders, and hourly sales from files that arrive in any
order.  All values are made up."""

import datetime as dt
from decimal import Decimal as D

from emporium.plans.snapshots import take_in_orders
from emporium.sources.files import TableStore, read_raw
from emporium.streaming import sales
from emporium.streaming.sales import read_hourly_sales, run_hourly_sales
from tests.helpers import item, order, raw

STATES = [order("a", "created"), order("b", "created"), order("a", "created"), order(" ", "lost"), order("a", "shipped"),
          order("", "lost"), order(" ", "created"), order("a", "created"), order("b", "delivered", estimate="?"),
          order("b", "delivered", estimate="31/12/2017"), order("a", "canceled")]


def _history(spark, folder, cuts):
    store = TableStore(spark, f"{folder}/tables", "history_" + folder.rsplit("-", 1)[-1].lower() + "_" + "_".join(map(str, cuts)))
    for k, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(STATES)])):
        path = f"{folder}/export-{k}"
        raw(spark, "raw_orders", STATES[start:end]).coalesce(1).write.parquet(path)
        for _ in range(2):
            found = take_in_orders(store, read_raw(spark, path, "raw_orders", with_file_order=True))
    return sorted((r.order_id, r.version, r.is_current, r.order_status) for r in found.collect())


def test_history_is_the_same_however_exports_are_cut(spark, tmp_path):
    expected = [("", 1, False, "lost"), ("", 2, True, "created"),
                ("a", 1, False, "created"), ("a", 2, False, "shipped"), ("a", 3, True, "canceled"),
                ("b", 1, False, "created"), ("b", 2, False, "delivered"), ("b", 3, True, "delivered")]
    # A cell that is empty is missing, so the order without an id has no history.
    for cuts in ([], [4, 8], [1, 2, 9]):
        assert _history(spark, str(tmp_path / f"run-{len(cuts)}"), cuts) == expected


def test_hourly_sales_from_files_in_any_order(spark, tmp_path):
    bought = lambda oid, time: order(oid, bought=f"2018-05-01 {time}")
    arrivals = [("items", [item("o1", 1, price="5.00"), item("o1", 1, price="5.00"), item("gone", 1), item("o3", 1, price="x")]),
                ("orders", [bought("o1", "10:00:00"), bought("o2", "10:59:59"), bought("o3", "12:00:00")]),
                ("orders", [bought("o1", "10:30:00"), bought("o1", "11:00:00"), order("o2", bought=None)]),
                ("items", [item("o1", 1, price="5.00"), item("o1", 2, price="2.50"), item("o2", 1, price="1.00")])]
    store = TableStore(spark, str(tmp_path / "tables"), "hourly_sales_test")
    folders = {name: str(tmp_path / name) for name in ("orders", "items")}
    for name, path in folders.items():
        raw(spark, "raw_orders" if name == "orders" else "raw_order_items", []).write.parquet(path)
    hour = lambda h: dt.datetime(2018, 5, 1, h)
    for k, (name, rows) in enumerate(arrivals):
        table = "raw_orders" if name == "orders" else "raw_order_items"
        raw(spark, table, rows).write.mode("append").parquet(folders[name])
        run_hourly_sales(spark, folders["orders"], folders["items"], store, str(tmp_path / "progress"))
        found = sorted(tuple(r) for r in read_hourly_sales(store).collect())
        if k == 1:
            assert found == [(hour(10), 1, 1, D("5.00")), (hour(12), 1, 1, None)]
    assert found == [(hour(10), 2, 3, D("8.50")), (hour(11), 1, 2, D("7.50")), (hour(12), 1, 1, None)]


def test_digests_of_items_are_shuffled_as_32_bytes(spark, tmp_path, monkeypatch):
    sizes, changes = [], sales.hourly_changes

    def measured(arrivals, batch):
        sizes.extend(len(r.item) for r in arrivals.where("item IS NOT NULL").collect())
        return changes(arrivals, batch)

    monkeypatch.setattr(sales, "hourly_changes", measured)
    raw(spark, "raw_orders", [order("o1")]).coalesce(1).write.parquet(str(tmp_path / "orders"))
    raw(spark, "raw_order_items", [item("o1", 1), item("o1", 2)]).coalesce(1).write.parquet(str(tmp_path / "items"))
    store = TableStore(spark, str(tmp_path / "tables"), "hourly_digests_test")
    run_hourly_sales(spark, str(tmp_path / "orders"), str(tmp_path / "items"), store, str(tmp_path / "progress"))
    assert sizes == [32, 32]
