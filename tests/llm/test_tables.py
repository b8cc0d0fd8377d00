"""Shards, URL verdicts, archives and nearest vectors on small built rows."""

from __future__ import annotations

import hashlib

import numpy as np

from pricescope.llm import archives, nearest, sharding, url_filter


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [None, "", *["same text"] * 50, *[f"text {i}" * (i % 30) for i in range(2000)]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = sharding.shard_documents(documents, shards=8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(texts) and len(sizes) == 8
    assert sizes.max() - sizes.mean() < 50 * 17 + 300
    assert placed[placed.doc_id.between(2, 51)].shard.nunique() == 1
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_documents(documents.limit(0)).count() == 0
    assert sharding.smallest_cuts([5, 1, 1, 1, 5], 3) == [1, 4, 5]
    assert len(sharding.smallest_cuts([3, 3, 3, 3], 3)) == 3


def test_a_common_text_leaves_the_other_shards_even(spark):
    texts = [*["common text " * 4] * 1000, *[f"text {i} " * 5 for i in range(2000)]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    placed = sharding.shard_documents(documents, shards=8).toPandas()
    common = placed[placed.doc_id < 1000].shard.unique()
    sizes = placed.groupby("shard")["size"].sum()
    assert sorted(sizes.index) == list(range(8)) and len(common) == 1
    others = sizes.drop(common)
    assert others.max() - others.min() < 0.05 * others.mean()


def test_url_rules(spark):
    bad = [("http://shop.test/pills/cheap-" + str(i), True) for i in range(20)]
    good = [("http://shop.test/books/" + str(i), False) for i in range(80)] + [(None, True)]
    rules = url_filter.mine_rules(spark.createDataFrame(bad + good, "url string, bad boolean"), support=0.1)
    assert ["pills"] in [r.tokens for r in rules.collect()]
    fixed = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = {"http://A.Example.com/en/x?y": ("a.example.com", "/en/x", "example.com/en/", "block"),
            "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "http://notcom/en#a": ("notcom", "/en", None, "allow"), "http://x.com?q": ("x.com", "", None, "allow"),
            "https://other.test/cheap/pills": ("other.test", "/cheap/pills", None, "block"),
            "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, fixed, rules).collect()}
    assert found == dict(enumerate(urls.values()))


def test_pages_are_labelled_by_shared_lines(spark):
    # Made-up lines; the last document is toxic.
    clean, bad, both = ("a clean line about fish & chips, long enough", "a nasty line of insults that is long enough too", "a footer line that every single document has")
    documents = spark.createDataFrame([(1, f"{clean}\n{both}"), (2, f"{bad}\n{both}"), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, "u"), (2, 1, "u"), (3, 1, "u")], "doc_id long, toxic int, url string")
    html = [f"<p>{clean.replace('&', '&amp;')}</p><p>{both}</p>", f"<b>x</b><p>{bad}<br>", f"<p>{both}</p>", None]
    pages = spark.createDataFrame([(i, f"http://a.test/{i}", h, "t") for i, h in enumerate(html)], "page_id long, url string, html string, toxic string")
    found = {r.url: r.bad for r in url_filter.label_pages(pages, documents, labels).collect()}
    assert found == {"http://a.test/0": False, "http://a.test/1": True}


def test_archives_round_trip(spark, tmp_path):
    long, tricky = "<p>é</p>" * 30, "a\r\n\r\nWARC/1.1\r\n" * 20
    html = [long, None, "", "short", "short", tricky, long, tricky, long]
    rows = [(i, f"http://site.test/{i}", h) for i, h in enumerate(html)]
    folder = str(tmp_path / "warc")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {int(r.metadata.fields["page-id"]): r for r in archives.assemble_captures(archives.read_records(spark, folder)).collect()}
    first = {long: 0, tricky: 5}
    for i, text in enumerate(html):
        row, payload = found[i], (text or "").encode()
        again = first.get(text, i) < i
        assert row.response.record_type == ("revisit" if again else "response")
        assert row.response.payload_digest == hashlib.sha256(payload).hexdigest()
        assert int(row.metadata.fields["payload-bytes"]) == len(payload)
        assert row.metadata.fields.get("refers-to-page") == (str(first[text]) if again else None)
        assert again or bytes(row.response.payload) == payload
        assert row.target_uri == f"http://site.test/{i}" and row.request is not None
    requests = "".join(r.value for r in spark.read.text(folder, wholetext=True).collect())
    assert all(f"GET /{i} HTTP/1.1\r\n" in requests for i in range(len(html)))


def test_nearest_vectors_of_uneven_length(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    data = (centres[draw.integers(0, 12, 3000)] + 0.4 * draw.normal(size=(3000, 16))) * draw.uniform(0.5, 2, (3000, 1))
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    rows = [(i, v) for i, v in enumerate(data.tolist())] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=10).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        score = data @ data[query]
        score[query] = -np.inf
        hits += len(set(own.vec_id) & set(np.argsort(-score)[:10].tolist()))
        assert sorted(own["rank"]) == list(range(1, 11))
        np.testing.assert_allclose(own.score, data[own.vec_id] @ data[query])
    assert hits >= 0.9 * 10 * 60
    assert nearest.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_every_query_finds_its_neighbours_among_equal_vectors_and_small_lists(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LIST_ROWS", 4)
    draw = np.random.default_rng(5)
    data = draw.normal(size=(2000, 8))
    data[::40] = data[0]
    data /= np.linalg.norm(data, axis=1)[:, None]
    vectors = spark.createDataFrame(list(enumerate(data.tolist())), "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=10, recall=0.3).toPandas()
    assert found.groupby("query_id").size().to_dict() == {i: 10 for i in range(0, 2000, 20)}
    equal = found[found.query_id % 40 == 0]
    np.testing.assert_allclose(equal.score, 1)
