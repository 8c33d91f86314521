import datetime as dt

from pyspark.sql import functions as F

from emporium.operators.cleaning import FILE_ORDER, clean_raw, keep_first
from emporium.sources.files import read_raw
from tests.helpers import raw


def test_strip_then_dedup_then_parse(spark):
    rows = [
        {"order_id": "\to1", "order_status": "delivered", "order_purchase_timestamp": "2018-01-02"},
        {"order_id": "o1", "order_status": "delivered ", "order_purchase_timestamp": "2018-01-02"},
        {"order_id": "   ", "order_status": "NA"},
        {"order_id": "o2", "order_purchase_timestamp": "abc"},
        {"order_id": "o2", "order_purchase_timestamp": "xyz"},
    ]
    out = clean_raw(raw(spark, "raw_orders", rows), "raw_orders").collect()
    got = sorted((r.order_id, r.order_status, r.order_purchase_timestamp) for r in out)
    # rows differing only in text that does not parse both stay, with NULL times
    assert got == [("", None, None), ("o1", "delivered", dt.datetime(2018, 1, 2)),
                   ("o2", None, None), ("o2", None, None)]


def test_unparseable_money_rows_both_kept(spark):
    rows = [{"order_id": "o1", "order_item_id": 1, "product_id": "p", "price": "abc"},
            {"order_id": "o1", "order_item_id": 1, "product_id": "p", "price": "xyz"},
            {"order_id": "o1", "order_item_id": 1, "product_id": "p", "price": "1.0"},
            {"order_id": "o1", "order_item_id": 1, "product_id": "p", "price": "1.00"}]
    out = clean_raw(raw(spark, "raw_order_items", rows), "raw_order_items").collect()
    assert sorted((r.price is None, r.price) for r in out) == [(False, 1.0), (False, 1.0), (True, None), (True, None)]


def test_zip_read_as_number_before_dedup(spark):
    rows = [{"customer_id": "c1", "customer_zip_code_prefix": "01037", "customer_city": "sao paulo"},
            {"customer_id": "c1", "customer_zip_code_prefix": "1037", "customer_city": "sao paulo"},
            {"customer_id": "c1", "customer_zip_code_prefix": "1037", "customer_city": "São Paulo"},
            {"customer_id": "c2", "customer_zip_code_prefix": "x12"}]
    out = clean_raw(raw(spark, "raw_customers", rows), "raw_customers").collect()
    assert sorted((r.customer_id, r.customer_zip_code_prefix, r.customer_city) for r in out
                  if r.customer_id == "c1") == [("c1", 1037, "São Paulo"), ("c1", 1037, "sao paulo")]
    assert [r.customer_zip_code_prefix for r in out if r.customer_id == "c2"] == [None]


def test_keep_first_uses_file_order_not_arrival(spark):
    rows = [(5, "b", ("f1", 3)), (5, "a", ("f1", 1)), (None, "n2", ("f1", 7)), (None, "n1", ("f0", 9)),
            (6, "z", ("f2", 0))]
    df = spark.createDataFrame(rows, f"k long, v string, {FILE_ORDER} struct<file:string,row:long>")
    got = sorted(keep_first(df.repartition(4), ["k"]).collect(), key=lambda r: (r.k is None, r.k))
    assert [(r.k, r.v) for r in got] == [(5, "a"), (6, "z"), (None, "n1")]


def test_geolocation_keeps_first_row_of_each_prefix_across_splits(spark, scratch):
    # made-up coordinates; prefix 1037 repeats in three files and within a file
    parts = [[("01037", 1.0, 1.0, "a", "SP"), ("2000", 2.0, 2.0, "b", "RJ")],
             [("1037", 9.0, 9.0, "late", "SP"), (" 3000 ", 3.0, 3.0, "c", "MG")],
             [("01037", 8.0, 8.0, "later", "SP")]]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, "geolocation_zip_code_prefix string, geolocation_lat double, "
                                    "geolocation_lng double, geolocation_city string, geolocation_state string") \
            .coalesce(1).write.parquet(f"{scratch}/geo/part{i}")
    df = read_raw(spark, f"{scratch}/geo/*", "raw_geolocation")
    got = {r.geolocation_zip_code_prefix: r.geolocation_city for r in clean_raw(df, "raw_geolocation").collect()}
    assert got == {1037: "a", 2000: "b", 3000: "c"}


def test_csv_quoted_newlines_and_missing_tokens(spark, scratch):
    path = f"{scratch}/reviews.csv"
    with open(path, "w", encoding="utf-8") as fh:
        # made-up review text with an embedded line break, comma and doubled quotes
        fh.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                 "review_creation_date,review_answer_timestamp\n")
        fh.write('r1,o1,NA,,"bom, mas ""lento""\r\nchegou tarde",2018-01-01 00:00:00,2018-01-02 10:00:00\n')
        fh.write("r2,o2,4.0,,,2018-01-03,junk\n")
    df = clean_raw(read_raw(spark, path, "raw_order_reviews"), "raw_order_reviews")
    rows = sorted(df.collect(), key=lambda r: r.review_id)
    assert len(rows) == 2
    assert rows[0].review_score is None
    assert rows[0].review_comment_message == 'bom, mas "lento"\r\nchegou tarde'
    assert rows[1].review_score == 4.0 and rows[1].review_answer_timestamp is None
    assert rows[1].review_creation_date == dt.datetime(2018, 1, 3)


def test_csv_numbers_as_text_conform_to_declared_types(spark, scratch):
    path = f"{scratch}/items.csv"
    with open(path, "w") as fh:
        fh.write("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n")
        fh.write("o1, 2 ,p1,s1,2018-01-01 00:00:00,12.50,1\n")
    df = read_raw(spark, path, "raw_order_items")
    assert dict(df.dtypes)["order_item_id"] == "bigint"
    assert df.select(F.col("order_item_id")).first()[0] == 2
