import time
from collections import Counter

import numpy as np

from tidemark.llm import sharding
from tidemark.llm.common import pick
from tidemark.llm.url_filter import Index, Rule, build_index, filter_urls, split_url


def test_jump_hash_moves_rows_only_into_a_new_shard():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    before = sharding.jump_hash(keys, 1)
    assert not before.any()
    for shards in range(2, 50):
        after = sharding.jump_hash(keys, shards)
        assert set(after[after != before]) <= {shards - 1}
        before = after
    sizes = np.bincount(before)
    assert len(sizes) == 49 and sizes.min() > 0.7 * sizes.mean()


def test_slots_have_no_gaps(texts):
    rows = [(i, "same" if i % 3 else f"t{i}") for i in range(400)] + [(7, "again"), (7, "again"), (None, None)]
    docs = pick(texts(rows), "doc_id", "text")
    placed = sharding.assign_shards(sharding.document_sizes(docs), "doc_id", 5).collect()
    assert len(placed) == len(rows)
    for shard in range(5):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 5) for r in placed)
    assert len({r.shard for r in placed if r.doc_id == 7}) == 1
    assert {(r.size, r.text_crc32) for r in placed if r.doc_id is None} == {(16, 0)}
    assert sharding.assign_shards(sharding.document_sizes(docs.limit(0)), "doc_id", 5).count() == 0


def test_rows_with_one_key_are_numbered_in_many_parts(spark):
    rows = spark.range(5000).selectExpr("7 AS key", "id")
    placed = sharding.assign_shards(rows, "key", 3)
    assert sorted(r.slot for r in placed.collect()) == list(range(5000))
    assert rows.select(sharding.slot_part(rows).alias("part")).distinct().count() == sharding.PARTS_PER_SHARD


def test_rules_against_plain_loops(spark):
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "a.org", "/x"),
             Rule("allow", "a.org", "/x/y")]
    urls = [None, "", "no scheme", "http://NET/", "http://example.net", "http://example.net/",
            "HTTPS://www.Example.Net/en/1?q=/de/", "http://myexample.net/en/", "http://a.org/x/yz#f",
            "http://b.a.org/x", "ftp://a.org?x=/x", "http://a.org.evil.com/x", "http://net:80/", "http://.net/"]
    rows = [(i, u, "h") for i, u in enumerate(urls * 2)]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), rules)
    for row in got.collect():
        host, path = split_url(urls[row.page_id % len(urls)])
        fit = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fit, key=lambda r: len(r.text), default=None)
        assert (row.host, row.path, row.rule, row.verdict) == (
            host, path, best and best.text, best.verdict if best else "allow")
    assert Counter(r.page_id for r in got.collect()) == Counter(range(len(rows)))


def test_hosts_with_very_many_dots(tmp_path):
    (tmp_path / "rules").write_bytes(build_index([Rule("block", "a.org"), Rule("allow", "x.a.org", "/en/")]))
    index = Index(str(tmp_path / "rules"))
    start = time.perf_counter()
    found = index.judge(["a." * 100_000 + "org", "." * 100_000 + "x.a.org", "." * 100_000], ["/", "/en/1", "/"])
    assert found == [("a.org/", "block"), ("x.a.org/en/", "allow"), None]
    assert time.perf_counter() - start < 1


def test_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string")
    assert filter_urls(pages, [], default="block").collect()[0].verdict == "block"
