"""Hand-built cases with known answers: reports, malformed input, stream waves.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import columns as C
from storelens.functions import json_lines as J
from storelens.operators import landing, model, reports
from storelens.schemas import PRODUCT, STORE, TRANSACTION_FILE, TRANSACTIONS
from storelens.streaming import landing as stream_landing
from storelens.streaming import topic

PRODUCTS = [("P100", "Item0", "Tools", 10, "S100"), ("P101", "Item1", "Books", 5, "S101")]
STORES = [
    ("W100", "Alder, CA", 10000, "M0"),
    ("W101", "Birch, CA", 15000, "M1"),
    ("W102", "Cedar, OR", 20000, "M2"),
    ("W103", "Alder, CA", 25000, "M3"),
]
SALES = [
    ("T101", "P100", "2023-12-31 23:59:59", 4, 10, "W100"),
    ("T102", "P101", "2024-01-01 00:00:00", 2, 5, "W100"),
    ("T103", "P101", "2024-01-01 12:00:00", 3, 5, "W103"),
    ("T104", "P100", "2024-01-03 09:00:00", 1, 10, "W100"),
    ("T105", "P100", "2024-03-02 10:00:00", 3, 10, "W100"),
    ("T106", "P100", "2024-01-15 08:00:00", 8, 10, "W101"),
    ("T107", "P100", "2024-02-29 08:00:00", 9, 10, "W101"),
    ("T108", "P101", "2024-01-10 08:00:00", 2, 5, "W102"),
    ("T109", "P101", "2024-02-10 08:00:00", 2, 5, "W102"),
    ("T110", "P999", "2024-01-05 08:00:00", 7, 10, "W100"),
    ("T111", "P100", "2024-01-05 08:00:00", 7, 10, "W999"),
]


@pytest.fixture(scope="module")
def golden(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    p = spark.createDataFrame(PRODUCTS, PRODUCT)
    s = spark.createDataFrame(STORES, STORE)
    t = spark.createDataFrame(SALES, TRANSACTION_FILE)
    return t, p, s, model.enriched_sales(t, p, s)


def test_joins_drop_orphans(golden):
    t, p, s, _ = golden
    assert model.join_product(landing.landed(t), p).count() == 10
    assert model.sales_view(t, p, s).count() == 9


def test_monthly_change_labels(golden):
    *_, e = golden
    got = {
        (r.location, r.year, r.month): (r.quantity, r.prev_quantity, r.pct_change)
        for r in reports.monthly_quantity_change(e).collect()
    }
    assert got == {
        ("Alder, CA", 2023, 12): (4, None, None),
        ("Alder, CA", 2024, 1): (6, 4, 0.5),
        ("Alder, CA", 2024, 3): (3, 6, -0.5),
        ("Birch, CA", 2024, 1): (8, None, None),
        ("Birch, CA", 2024, 2): (9, 8, 0.125),
        ("Cedar, OR", 2024, 1): (2, None, None),
        ("Cedar, OR", 2024, 2): (2, 2, 0.0),
    }
    labels = {
        (r.location, r.month): (r.label, r["class"])
        for y, m in ((2023, 12), (2024, 1), (2024, 2), (2024, 3))
        for r in reports.report_quantity_change(e, y, m).collect()
    }
    assert labels[("Alder, CA", 12)] == ("-", "white")
    assert labels[("Alder, CA", 1)] == ("↑ 0.50%", "green")
    assert labels[("Alder, CA", 3)] == ("↓ 0.50%", "red")
    assert labels[("Birch, CA", 2)] == ("↑ 0.12%", "green")
    assert labels[("Cedar, OR", 2)] == ("-", "white")


def test_top_categories_round_ties_to_even(golden):
    *_, e = golden
    rows = reports.report_top_categories(e, 2024, 1).orderBy("position").collect()
    assert [(r.location, r.category, r.revenue) for r in rows] == [
        ("Alder, CA", "Books", 12.0),
        ("Alder, CA", "Tools", 10.0),
        ("Birch, CA", "Tools", 80.0),
        ("Cedar, OR", "Books", 10.0),
    ]
    assert {r.max_revenue for r in rows} == {80.0}


def test_daily_change_skips_gaps(golden):
    *_, e = golden
    rows = (
        reports.daily_revenue_change(e).where(F.col("location") == "Alder, CA")
        .orderBy("txn_date").collect()
    )
    assert [(r.txn_date, r.revenue, r.pct_change) for r in rows] == [
        (dt.date(2023, 12, 31), 40, None),
        (dt.date(2024, 1, 1), 25, -0.375),
        (dt.date(2024, 1, 3), 10, -0.6),
        (dt.date(2024, 3, 2), 30, 2.0),
    ]


def test_heatmap_map_and_scale(golden):
    *_, e = golden
    heat = {
        (r.month_name, r.location): r.mean_revenue
        for r in reports.month_location_revenue(e, 2024).collect()
    }
    assert heat == pytest.approx(
        {
            ("January", "Alder, CA"): 35 / 3,
            ("January", "Birch, CA"): 80.0,
            ("January", "Cedar, OR"): 10.0,
            ("February", "Birch, CA"): 90.0,
            ("February", "Cedar, OR"): 10.0,
            ("March", "Alder, CA"): 30.0,
        }
    )
    states = reports.state_avg_revenue(e)
    got = {(r.state_code, r.month): r.revenue for r in states.collect()}
    assert got == {
        ("CA", 12): 40.0, ("CA", 1): 28.75, ("CA", 2): 90.0, ("CA", 3): 30.0,
        ("OR", 1): 10.0, ("OR", 2): 10.0,
    }
    r = reports.state_revenue_range(states).first()
    assert (r.min_revenue, r.median_revenue, r.max_revenue) == (10.0, 29.375, 90.0)


def test_sorted_positions(golden):
    *_, e = golden
    rows = reports.sort_sales(e).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 10))
    assert rows[0].transaction_id == "T101"
    domains = reports.filter_domains(e).collect()
    months = [r.value for r in sorted(domains, key=lambda r: r.position) if r.domain == "month_name"]
    assert months == ["January", "February", "March", "December"]


def test_scalar_edge_cases(spark):
    df = spark.createDataFrame(
        [("Alder", 0, 5, "12.9"), (" Alder ,  ca ,x", 4, 0, "-12.9"), (None, None, None, "1e2")],
        "loc string, prev int, cur int, txt string",
    )
    rows = df.select(
        C.state_code("loc").alias("st"),
        C.relative_change("cur", "prev").alias("chg"),
        C.lenient_int("txt").alias("n"),
        C.trend_label(F.lit(999.0)).alias("fill"),
    ).collect()
    assert [r.st for r in rows] == [None, "ca", None]
    assert [r.chg for r in rows] == [None, -1.0, None]
    assert [r.n for r in rows] == [12, -12, None]
    assert rows[0].fill == "-"


def test_malformed_json_lines(spark):
    # made-up raw lines: a fraction and a quoted number in INT fields, junk, an array
    lines = spark.createDataFrame(
        [
            (1, '{"transaction_id": "T1", "quantity": 12.5, "unit_price": 3}'),
            (2, '{"transaction_id": "T2", "quantity": "12", "extra": true}'),
            (3, "<html>gateway timeout</html>"),
            (4, "[1, 2, 3]"),
            (5, "   "),
            (6, '{"transaction_id": 7, "quantity": 99999999999}'),
        ],
        "line_no int, line string",
    )
    v = J.parse_line("line")
    got = {
        r.line_no: r
        for r in lines.where(~J.is_blank("line")).select(
            "line_no", *J.typed_fields(v, F.col("line"), TRANSACTION_FILE)
        ).collect()
    }
    assert (got[1].transaction_id, got[1].quantity, got[1].unit_price) == ("T1", None, 3)
    assert (got[2].transaction_id, got[2].quantity) == ("T2", None)
    assert got[3].transaction_id is None and got[4].transaction_id is None
    assert (got[6].transaction_id, got[6].quantity) == (None, None)
    assert 5 not in got


# -- the stream waves: ids at seconds of one minute, watermark one second ------

WAVES = [
    [("A", 10), ("A", 10), ("B", 20)],
    [("B", 20), ("C", 5), ("D", 19), ("A", 21), ("E", 30)],
    [("F", 6), ("G", 40), ("N", None)],
]


def _wave_rows(spark, wave, i):
    rows = [
        (k, "P1", None if s is None else f"2024-01-01 00:00:{s:02d}", 1, 1, "W1",
         f"transactions/2024-01-01/{i:02d}/w000-000.json")
        for k, s in wave
    ]
    schema = T.StructType([*TRANSACTION_FILE.fields, T.StructField("source_file", T.StringType())])
    return spark.createDataFrame(rows, schema)


def test_stream_waves_share_one_checkpoint(spark, tmp_path):
    src, table_dir = str(tmp_path / "src"), str(tmp_path / "landed")
    table = stream_landing.LandingTable(TRANSACTIONS, table_dir, str(tmp_path / "ck"))
    expected = [{"A@10", "B@20"}, {"A@21", "E@30"}, {"G@40", "N@None"}]
    seen: set[str] = set()
    for i, wave in enumerate(WAVES):
        _wave_rows(spark, wave, i).write.mode("append").parquet(src)
        stream = stream_landing.file_arrival(topic.fact_file_stream(spark, src, TRANSACTIONS))
        stream_landing.await_all([stream_landing.start_landing(stream, table)])
        now = {
            f"{r.transaction_id}@{None if r.timestamp is None else r.timestamp.second}"
            for r in stream_landing.landed_rows(spark, table).collect()
        }
        assert now - seen == expected[i]
        seen = now
    late = {r.transaction_id for r in stream_landing.late_rows(spark, table).collect()}
    # B@20 in the second wave is a copy, not late: it lies above the cutoff of 19
    assert late == {"C", "D", "F"}


def test_stream_refuses_another_checkpoint(spark, tmp_path):
    src = str(tmp_path / "src")
    _wave_rows(spark, WAVES[0], 0).write.parquet(src)
    first = stream_landing.LandingTable(TRANSACTIONS, str(tmp_path / "t"), str(tmp_path / "ck1"))
    stream = stream_landing.file_arrival(topic.fact_file_stream(spark, src, TRANSACTIONS))
    stream_landing.await_all([stream_landing.start_landing(stream, first)])
    other = stream_landing.LandingTable(TRANSACTIONS, str(tmp_path / "t"), str(tmp_path / "ck2"))
    with pytest.raises(RuntimeError):
        stream_landing.start_landing(stream, other)


def test_replayed_batch_adds_nothing(spark, tmp_path):
    src = str(tmp_path / "src")
    _wave_rows(spark, WAVES[0] + WAVES[1], 0).write.parquet(src)
    table = stream_landing.LandingTable(TRANSACTIONS, str(tmp_path / "t"), str(tmp_path / "ck"))
    batch = stream_landing.file_arrival(spark.read.parquet(src))
    stream_landing.bind_checkpoint(spark, table)
    stream_landing.land_batch(batch, 0, table)
    once = sorted(map(tuple, stream_landing.landed_rows(spark, table).collect()))
    stream_landing.land_batch(batch, 0, table)
    assert sorted(map(tuple, stream_landing.landed_rows(spark, table).collect())) == once


def test_native_watermark_dedup_in_one_batch(spark, tmp_path):
    from storelens.streaming.dedup import watermarked_dedup

    src = str(tmp_path / "src")
    rows = [r for wave in WAVES for r in wave]
    _wave_rows(spark, rows, 0).write.parquet(src)
    stream = topic.fact_file_stream(spark, src, TRANSACTIONS)
    q = (
        watermarked_dedup(stream).writeStream.format("parquet")
        .option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(availableNow=True).start()
    )
    stream_landing.await_all([q])
    # everything arrives in one batch, so nothing is late: nine distinct rows
    assert spark.read.parquet(str(tmp_path / "out")).count() == 9


def test_ties_spread_over_tasks_and_keep_positions_whole(spark):
    from storelens.operators.ordering import with_position

    # a third of the rows share one key
    rows = [(0,)] * 3000 + [(i,) for i in range(1, 6001)]
    df = spark.createDataFrame(rows, "k int")
    out = with_position(df, [F.col("k").asc()], partitions=6)
    got = out.collect()
    assert sorted(r.position for r in got) == list(range(1, 9001))
    assert all(r.k == 0 for r in got if r.position <= 3000)
    per_task = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_task) < 3000


def test_results_hold_with_ansi_off(spark, sf0001):
    from storelens.plans import quality
    from storelens.plans import reports as jobs

    names = [jobs.report_quantity_change, quality.decode_transactions, quality.quarantine_bad_lines]
    with_ansi = [sorted(map(str, job(spark, sf0001).collect())) for job in names]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        without = [sorted(map(str, job(spark, sf0001).collect())) for job in names]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert with_ansi == without


def test_view_refresh_stream_equals_a_full_build(spark, tmp_path, sf0001):
    from storelens.streaming.view_refresh import start_view_refresh
    from storelens.sources import views
    from storelens.tables import read_table

    txns = read_table(spark, sf0001, "txns")
    products, stores = read_table(spark, sf0001, "products"), read_table(spark, sf0001, "stores")
    folder = C.arrival_folder("source_file")
    src, view = str(tmp_path / "src"), str(tmp_path / "view")
    table = stream_landing.LandingTable(TRANSACTIONS, str(tmp_path / "landed"), str(tmp_path / "ck"))
    for wave in (folder <= "transactions/2024-02-14/23", folder > "transactions/2024-02-14/23"):
        txns.where(wave).write.mode("append").parquet(src)
        stream = stream_landing.file_arrival(topic.fact_file_stream(spark, src, TRANSACTIONS))
        stream_landing.await_all([stream_landing.start_landing(stream, table)])
        q = start_view_refresh(
            spark, table.path, view, products, stores, str(tmp_path / "view-ck")
        )
        stream_landing.await_all([q])
    got = views.read_view(spark, view, model.SALES_COLUMNS)
    landed = stream_landing.landed_rows(spark, table).drop("event_date")
    full = model.star_join(landed, products, stores)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert len(views.current_manifest(spark, view)["segments"]) == 2


def test_line_reasons(spark):
    from storelens.operators.quality import split_bad_lines

    # made-up feed lines, one per reason, plus an out-of-range integer (a JSON integer)
    lines = spark.createDataFrame(
        [
            ("f", 1, "transactions", "<html>oops</html>"),
            ("f", 2, "transactions", '{"transaction_id": "T1", "quantity": 1.5}'),
            ("f", 3, "transactions", '{"product_id": "P1", "timestamp": "2024-01-01 00:00:00"}'),
            ("f", 4, "transactions", '{"transaction_id": "T2", "timestamp": "yesterday"}'),
            ("f", 5, "transactions", '{"transaction_id": "T3", "timestamp": "2024-01-01 00:00:00", "quantity": 99999999999}'),
            ("f", 6, "inventories", '{"inventory_id": "IN1", "timestamp": "2024-01-01 00:00:00", "quantity_change": -3}'),
            ("f", 7, "inventories", ""),
        ],
        "source_file string, line_no int, feed string, line string",
    )
    bad, good = split_bad_lines(lines)
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {1: "not_json", 2: "bad_type", 3: "missing_id", 4: "bad_time", 7: "not_json"}
    assert sorted(r.line_no for r in good.collect()) == [5, 6]


def test_future_cutoff_by_units(spark):
    rows = [
        ("T1", "2024-03-14 00:00:00"), ("T2", "2024-03-14 00:00:01"),
        ("T3", "2024-03-15 00:00:00"), ("T4", "2024-03-15 00:00:01"), ("T5", "soon"),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, timestamp string")
    as_of = "2024-03-15 00:00:00"

    def kept(units):
        return sorted(r[0] for r in landing.drop_future_events(df, as_of, units).collect())

    assert kept("minutes") == ["T1", "T5"]
    assert kept("seconds") == ["T1", "T2", "T3", "T5"]


def test_reports_over_the_stored_view_prune_days(spark, sf0001):
    import contextlib
    import io

    from storelens.plans import reports as jobs
    from storelens.session import run_folder
    from storelens.sources import views

    txns, products, stores = jobs.sources(spark, sf0001)
    root = f"{run_folder(spark, 'view-reports')}/sales"
    sales = landing.landed(txns)
    views.build(
        spark, root, model.star_join(sales, products, stores),
        sales.select("transaction_id", "timestamp"), views.dimension_fingerprint(products, stores),
    )
    since, until = jobs.month_bounds(2024, 3)
    over_view = reports.report_top_categories(jobs.enriched_view(spark, root, since, until), 2024, 3)
    over_tables = jobs.report_top_categories(spark, sf0001)
    assert sorted(map(tuple, over_view.collect())) == sorted(map(tuple, over_tables.collect()))
    flagship = reports.report_quantity_change(jobs.enriched_view(spark, root, until=until), 2024, 3)
    assert sorted(map(tuple, flagship.collect())) == sorted(
        map(tuple, jobs.report_quantity_change(spark, sf0001).collect())
    )
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        over_view.explain("formatted")
    assert "PartitionFilters" in out.getvalue() and "event_date" in out.getvalue()


def test_restarted_publish_sends_each_file_once(spark, tmp_path):
    src, topic_dir, ck = str(tmp_path / "src"), str(tmp_path / "topic"), str(tmp_path / "ck")
    _wave_rows(spark, WAVES[0], 0).write.parquet(src)
    for _ in range(2):
        stream = topic.fact_file_stream(spark, src, TRANSACTIONS)
        stream_landing.await_all([topic.publish(stream, TRANSACTIONS, topic_dir, ck)])
    assert spark.read.parquet(topic_dir).count() == 3
    _wave_rows(spark, WAVES[1], 1).write.mode("append").parquet(src)
    stream = topic.fact_file_stream(spark, src, TRANSACTIONS)
    stream_landing.await_all([topic.publish(stream, TRANSACTIONS, topic_dir, ck)])
    assert spark.read.parquet(topic_dir).count() == 8


def test_time_shift_and_json_row(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:05", 1, None)], "t string, a int, b string")
    row = df.select(
        C.format_event_time(C.shift_seconds(C.parse_event_time("t"), 300)).alias("later"),
        C.format_event_time(C.future_cutoff("2024-01-02 00:00:00", "minutes")).alias("cut"),
        C.json_row(["a", "b"]).alias("j"),
    ).first()
    assert row.later == "2024-01-01 00:05:05"
    assert row.cut == "2024-01-01 00:00:00"
    assert row.j == '{"a":1,"b":null}'


def test_ndjson_file_stream_nulls_bad_values(spark, tmp_path):
    # made-up feed file: a fraction, a quoted number, junk and an extra field
    folder = tmp_path / "feed" / "2024-01-01" / "00"
    folder.mkdir(parents=True)
    (folder / "w000-000.json").write_text(
        '{"transaction_id": "T1", "quantity": 12.5, "unit_price": 3, "store_id": "W1"}\n'
        '{"transaction_id": "T2", "quantity": "12", "extra": 1}\n'
        "<html>gateway timeout</html>\n"
        '{"transaction_id": "T3", "quantity": 4, "timestamp": "2024-01-01 00:00:09"}\n',
        encoding="utf-8",
    )
    stream = topic.ndjson_stream(spark, str(tmp_path / "feed" / "*" / "*"), TRANSACTION_FILE)
    q = (
        stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
        .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    )
    stream_landing.await_all([q])
    rows = {r.transaction_id: r for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert (rows["T1"].quantity, rows["T1"].unit_price, rows["T1"].store_id) == (None, 3, "W1")
    assert rows["T2"].quantity is None
    assert rows["T3"].quantity == 4 and rows["T3"].timestamp == "2024-01-01 00:00:09"
    assert None in rows and all(r.source_file.endswith("w000-000.json") for r in rows.values())
