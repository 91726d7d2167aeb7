import pytest
from pyspark.sql import functions as F

from tidemark import session
from tidemark.plans import queries as q
from tidemark.plans import tables as tb
from tidemark.sources import panel, sinks


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_wide_files_hold_every_clean_bar(spark, data_root, scratch_dir):
    bars = tb.clean_bars(spark, f"{data_root}/sf0.001")
    sinks.write_wide_files(panel.wide_lines(bars, symbols_per_file=4), scratch_dir)
    lines = sinks.read_wide_files(spark, scratch_dir)
    fields = ["symbol", "bar_date", "open", "high", "low", "close", "adj_close", "volume"]
    assert rows(panel.panel_ingest(lines).select(*fields)) == rows(bars.select(*fields))
    assert lines.filter("line_no = 1").agg(F.max(F.size(F.split("line", ",")))).first()[0] == 1 + 4 * 6


def test_csv_sinks_leave_nothing_of_earlier_output(spark, data_root, scratch_dir):
    table = q.backtest(spark, f"{data_root}/sf0.001")
    symbols = [r.symbol for r in table.select("symbol").distinct().orderBy("symbol").limit(2).collect()]
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for wanted in (symbols, symbols[:1]):
            sinks.write_backtest_csv(table.filter(F.col("symbol").isin(wanted)), scratch_dir)
            got = sinks.read_backtest_csv(spark, scratch_dir).select("symbol").distinct()
            assert rows(got) == [(s,) for s in wanted]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_reruns_replace_or_continue_their_table(spark, data_root, scratch_dir):
    for name in ("bar_fetches", "alert_outbox"):
        source = f"{data_root}/sf0.001/{name}.parquet"
        spark.read.parquet(source).write.parquet(f"{scratch_dir}/{name}.parquet")
    first, second = q.bar_ingest(spark, scratch_dir).inputFiles(), q.bar_ingest(spark, scratch_dir)
    folders = {f.rsplit("/", 1)[0] for f in [*first, *second.inputFiles()]}
    assert len(folders) == 1
    merged = rows(q.bar_upsert_merge(spark, scratch_dir))
    assert merged == rows(second) == rows(q.bar_upsert_merge(spark, scratch_dir))
    assert q.alert_dispatch(spark, scratch_dir).count() > 0
    assert q.alert_dispatch(spark, scratch_dir).count() == 0


def test_package_ships_through_any_file_system(spark, monkeypatch):
    written, added = [], []
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(session, "checkpoint_root", lambda _: "s3://bucket/shared")
    monkeypatch.setattr(session, "write_shared_file", lambda _, path, data: written.append(path) or path)
    monkeypatch.setattr(type(spark.sparkContext), "addPyFile", lambda _, path: added.append(path))
    session.ship_package(spark)
    session.ship_package(spark)
    assert written == added and len(added) == 1 and added[0].startswith("s3://bucket/shared/")


def test_cluster_needs_a_shared_folder(spark, monkeypatch):
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Cluster:
        sparkContext = Context
        conf = {}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Cluster)
