"""Streaming jobs: final state equals the reference SQL, survives restarts and replays."""

from __future__ import annotations

import os

import pytest
from conftest import assert_same_rows, duck_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.streaming import enrichment, feed, feed_sql

STREAM_CASES = [
    ("dedupe", feed.deduplicated_feed, feed_sql.STREAM_DEDUPE_TRANSACTIONS_SQL),
    ("fact", feed.fact_table, feed_sql.STREAM_FACT_SALES_SQL),
    ("category", feed.category_profit, feed_sql.STREAM_CATEGORY_PROFIT_SQL),
    ("daily_channel", feed.daily_channel_sales, feed_sql.STREAM_DAILY_CHANNEL_SALES_SQL),
    ("customers", feed.new_customer_versions, feed_sql.STREAM_NEW_CUSTOMERS_SQL),
    ("quarantine", feed.quarantined_rows, feed_sql.STREAM_QUARANTINE_SQL),
]


def _split_feed(spark, source_dir: str, target: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files cut by extraction time, oldest first."""
    rows = spark.read.parquet(f"{source_dir}/store_transactions.parquet")
    ranked = rows.withColumn("__part", F.ntile(parts).over(Window.orderBy("extracted_at")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{target}/part_{i:02d}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def one_shot(spark, sf_small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("stream_one_shot"))
    return feed.run_sales_stream(spark, f"{sf_small}/store_transactions.parquet", root)


@pytest.mark.parametrize("name,view,reference", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_final_state_matches_sql(spark, sf_small, one_shot, name, view, reference):
    cols, rows = duck_rows(sf_small, reference)
    assert_same_rows(view(spark, one_shot), cols, rows)


def test_restart_in_the_middle_gives_the_same_tables(spark, sf_small, one_shot, tmp_path):
    """Run over half the files, stop, add the rest, restart: the end state is unchanged."""
    parts = _split_feed(spark, sf_small, str(tmp_path / "parts"), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "stream")
    for p in parts[:2]:
        os.rename(p, landing / os.path.basename(p))
    feed.run_sales_stream(spark, f"{landing}/*", root, max_files_per_trigger=1)
    for p in parts[2:]:
        os.rename(p, landing / os.path.basename(p))
    paths = feed.run_sales_stream(spark, f"{landing}/*", root, max_files_per_trigger=1)
    for _, view, _ in STREAM_CASES:
        expected = view(spark, one_shot)
        assert_same_rows(view(spark, paths), expected.columns, expected.collect())


def test_compaction_between_runs_changes_no_table(spark, sf_small, one_shot, tmp_path):
    """Compact after half the files, replay the newest batch, restart and compact again."""
    parts = _split_feed(spark, sf_small, str(tmp_path / "parts"), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    paths = feed.SalesStreamPaths(str(tmp_path / "stream"))
    for p in parts[:3]:
        os.rename(p, landing / os.path.basename(p))
    feed.run_sales_stream(spark, f"{landing}/*", paths.root, max_files_per_trigger=1)
    feed.compact_sales_stream(spark, paths)
    newest = spark.read.parquet(str(landing / os.path.basename(parts[2])))
    feed.SalesStreamWriter(paths)(newest, 2)
    os.rename(parts[3], landing / os.path.basename(parts[3]))
    feed.run_sales_stream(spark, f"{landing}/*", paths.root, max_files_per_trigger=1)
    feed.compact_sales_stream(spark, paths)
    for _, view, _ in STREAM_CASES:
        expected = view(spark, one_shot)
        assert_same_rows(view(spark, paths), expected.columns, expected.collect())
    ids = feed.stored_keys(spark, paths.first_arrivals, feed.SALES_FEED, ["transaction_id"], before=4)
    assert ids.count() == feed.read_batches(spark, paths.first_arrivals, feed.SALES_FEED).count()


def test_replayed_batch_is_idempotent(spark, sf_small, tmp_path):
    """A batch run twice (as after a crash before its commit) writes the same rows once."""
    paths = feed.SalesStreamPaths(str(tmp_path / "stream"))
    writer = feed.SalesStreamWriter(paths)
    batch = spark.read.parquet(f"{sf_small}/store_transactions.parquet")
    writer(batch, 0)
    writer(batch, 0)
    cols, rows = duck_rows(sf_small, feed_sql.STREAM_FACT_SALES_SQL)
    assert_same_rows(feed.fact_table(spark, paths), cols, rows)


def test_odd_feed_keeps_one_row_per_id(spark, odd_dir, tmp_path):
    """Tied, differing earliest rows are settled by the whole row, so even the odd feed's
    results are fully determined; one row per id remains."""
    paths = feed.run_sales_stream(spark, f"{odd_dir}/store_transactions.parquet", str(tmp_path / "s"))
    for _, view, reference in STREAM_CASES:
        cols, rows = duck_rows(odd_dir, reference)
        assert_same_rows(view(spark, paths), cols, rows)
    dedup = feed.deduplicated_feed(spark, paths)
    ids = dedup.where(F.col("transaction_id").isNotNull())
    assert ids.count() == ids.select("transaction_id").distinct().count()
    raw = spark.read.parquet(f"{odd_dir}/store_transactions.parquet")
    assert ids.count() == raw.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct().count()
    earliest = raw.groupBy("transaction_id").agg(F.min("extracted_at").alias("extracted_at"))
    assert ids.join(earliest, ["transaction_id", "extracted_at"], "left_anti").count() == 0


def test_enrichment_stream_ends_like_the_batch_update(spark, sf_small, tmp_path):
    cols, rows = duck_rows(sf_small, feed_sql.STREAM_PRODUCT_ENRICHMENT_SQL)
    assert_same_rows(enrichment.stream_product_enrichment(spark, sf_small), cols, rows)


def test_a_stream_can_keep_only_some_outputs(spark, sf_small, tmp_path):
    paths = feed.run_sales_stream(
        spark, f"{sf_small}/store_transactions.parquet", str(tmp_path / "s"), outputs={"category"}
    )
    cols, rows = duck_rows(sf_small, feed_sql.STREAM_CATEGORY_PROFIT_SQL)
    assert_same_rows(feed.category_profit(spark, paths), cols, rows)
    assert not os.path.exists(paths.fact)
    with pytest.raises(ValueError):
        feed.SalesStreamWriter(paths, {"everything"})


def test_enrichment_does_not_depend_on_arrival_order(spark, sf_small, tmp_path):
    from starloom.plans.star import build_dim_product
    from starloom.sources.warehouse import Warehouse

    sheet = spark.read.parquet(f"{sf_small}/maker_sheet.parquet")
    landing = tmp_path / "sheet"
    for i, part in enumerate(reversed(range(3))):
        sheet.where(F.col("row_no") % 3 == part).coalesce(1).write.parquet(str(landing / f"part_{i}"))
    root = enrichment.run_enrichment_stream(spark, f"{landing}/*", str(tmp_path / "s"), max_files_per_trigger=1)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    feed = spark.read.parquet(f"{sf_small}/store_transactions.parquet")
    warehouse.overwrite("dim_product", build_dim_product(feed))
    once = enrichment.apply_streamed_updates(spark, warehouse, root).collect()
    twice = enrichment.apply_streamed_updates(spark, warehouse, root).collect()
    cols, rows = duck_rows(sf_small, feed_sql.STREAM_PRODUCT_ENRICHMENT_SQL)
    assert sorted(map(tuple, once)) == sorted(map(tuple, twice))
    assert_same_rows(warehouse.read("dim_product"), cols, rows)


def test_views_are_empty_before_the_first_batch(spark, tmp_path):
    paths = feed.SalesStreamPaths(str(tmp_path / "nothing"))
    for view in (feed.category_profit, feed.daily_channel_sales, feed.new_customer_versions, feed.fact_table):
        assert view(spark, paths).count() == 0


def test_rows_with_an_id_of_their_own_are_not_shuffled(spark, scratch):
    rows = [(i % 95, i, f"text {i}") for i in range(100)] + [(None, 1, "b"), (None, 0, "a")]
    spark.createDataFrame(rows, "id long, extracted_at long, text string").write.parquet(scratch + "/batch")
    batch = spark.read.parquet(scratch + "/batch")
    for seen, known in ((spark.range(0), set()), (spark.range(3, 9), set(range(3, 9)))):
        first = feed.new_first_arrivals(batch, seen.toDF("id"), ["id"])
        plan = first._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1  # only to choose among rows that share an id
        want = {(i, i, f"text {i}") for i in range(95) if i not in known} | {(None, 0, "a")}
        assert sorted(map(str, first.collect())) == sorted(str(r) for r in spark.createDataFrame(list(want), batch.schema).collect())
