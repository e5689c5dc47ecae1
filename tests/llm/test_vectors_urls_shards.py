"""Nearest neighbours, URL verdicts and shard placement."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dispersa.llm import nearest, sharding, url_filter


def brute_nearest(vectors, queries, k):
    out = {}
    for q in queries:
        found = sorted((float(np.sqrt(((v - vectors[q]) ** 2).sum())), i) for i, v in vectors.items() if i != q)[:k]
        out[q] = [(rank + 1, i, score) for rank, (score, i) in enumerate(found)]
    return out


@pytest.mark.parametrize("n", [6, 400])
def test_neighbours_equal_all_distances(spark, n):
    rng = np.random.default_rng(2)
    vectors = {i: rng.standard_normal(12) for i in range(n)} | {1000 + i: np.ones(12) for i in range(n // 4)}
    odd = [(5000, None), (5100, [0.0] * 12), (5200, [float("nan")] * 12), (5300, [None] * 12), (None, [1.0] * 12), (5400, [float("inf")] * 12)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>")
    rows = nearest.nearest(table, F.col("vec_id") % 100 == 0, window=20, query_block=3, row_block=50).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    want = brute_nearest(vectors, [i for i in vectors if i % 100 == 0], 10)
    assert {q: [x[:2] for x in f] for q, f in got.items()} == {q: [x[:2] for x in f] for q, f in want.items()}
    assert all(np.allclose([x[2] for x in got[q]], [x[2] for x in want[q]], rtol=1e-14) for q in want)
    assert nearest.nearest(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_curve_visits_every_cell_in_unit_steps():
    side = np.arange(4)
    cells = np.array(np.meshgrid(side, side, side)).reshape(3, -1).T
    keys = nearest.hilbert_keys(cells, bits=2)
    assert sorted(keys) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_windows_find_clustered_neighbours(spark):
    """Made-up clusters: there the curves alone find most neighbours."""
    rng = np.random.default_rng(4)
    centers = rng.standard_normal((60, 32))
    vectors = {i: centers[i % 60] + 0.05 * rng.standard_normal(32) for i in range(1500)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in nearest.nearest(table, F.col("vec_id") % 100 == 0, window=40, check=False).collect()}
    want = {(q, i) for q, found in brute_nearest(vectors, range(0, 1500, 100), 10).items() for _, i, _ in found}
    assert len(got & want) >= 0.9 * len(want)


#: Made-up addresses of ordinary pages, many about things that unwanted sites are about too.
ORDINARY = """mail.org/anti-spam-policy lab.org/malware-analysis cars.org/ford-escort-1995 farm.org/free-range-eggs
music.org/bonus-track news.org/phishing-attacks-rise shop.org/free-shipping shop.org/discount-shoes health.org/drug-safety
bank.org/home-loan-rates bank.org/student-loans school.org/adult-education library.org/adult-fiction health.org/sexual-health
essex.org/visit middlesex.edu/courses sussex.org/cheap-flights travel.org/cheap-hotels games.org/slot-machines-history
wiki.org/pokerface wiki.org/cracked-heels recipes.org/cocktails zoo.org/blue-tits club.org/cricket-odds phone.org/time-slots
museum.org/banner-art linux.org/torrent-download ads.org/about parcel.org/tracking garden.org/weed-control farm.org/track-and-field
pharmacy.org/opening-hours airport.org/webcam charity.org/lottery-grants tech.org/popup-blocker drugstore.org/free-samples
spa.org/massage wordpress.org/free-themes kids.org/naked-mole-rat art.org/nude-painting city.org/bingo-night law.org/cannabis-law
climbing.org/grade-crack-climbs surf.org/analysis dickens.org/life scunthorpe.org/news gamblers.org/help""".split()


def test_ordinary_addresses_pass_and_unwanted_ones_do_not(spark):
    unwanted = ["spam-mails.org/x", "a.org/free-porn", "best-casino.org/", "cheap-pills.org/", "free-bets.org/", "city-escorts.org/", "a.org/nude-webcam", "a.org/poker-bonus"]
    pages = spark.createDataFrame([(i, "https://" + u) for i, u in enumerate(ORDINARY + unwanted)], "page_id long, url string")
    blocked = {r.page_id for r in url_filter.filter_urls(pages).where("verdict = 'block'").collect()}
    assert {(ORDINARY + unwanted)[i] for i in blocked} == set(unwanted)


def test_urls(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    cases = {
        "HTTPS://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/porn": ("m.example.com", "/en/porn", "example.com/en/", "block"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://a.org/free-porn.html": ("a.org", "/free-porn.html", None, "block"),
        "http://a.org/pornography": ("a.org", "/pornography", None, "allow"),
        "http://cheap-pills.org/": ("cheap-pills.org", "/", None, "block"),
        "http://cheap-cheap.org/": ("cheap-cheap.org", "/", None, "allow"),
        "http://Sussex.org/a://b": ("sussex.org", "/a://b", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://a.org?q=/b": ("a.org", "", None, "allow"), "http://a.org/\nb": ("a.org", "/\nb", None, "allow"),
        "http://a.org/" + "x" * 50_000: ("a.org", "/" + "x" * 50_000, None, "allow"),
    }
    urls = [*cases, "http://a.net/es/"]
    pages = spark.createDataFrame([(i, u, "clash", "clash") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert got == {i: cases[u] for i, u in enumerate(urls)}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_terms_count_in_all_their_forms_but_once():
    terms = url_filter.automaton(url_filter.VOCABULARY)
    for url, host, weighs in (
            ("http://a.org/bets-betting-bet", "a.org", {"bet": 1.0}), ("http://a.org/Free-Bets", "a.org", {"free": 0.5, "bet": 1.0}),
            ("http://spam.org/spammers", "spam.org", {"spam": 2.0}), ("http://a.org/spam.org", "a.org", {"spam": 0.5}), ("alphabet", "", {})):
        assert url_filter.weigh_terms(url, host, terms) == weighs


def test_shards(make_docs, odd_texts):
    docs = make_docs(*((i, f"text {i}") for i in range(3000)), *((5000 + i, t) for i, t in enumerate(odd_texts)), (None, "x"), (5, "text 5"))
    rows = sharding.assign_shards(docs.repartition(7), sharding.regular_tree(24), sharding.add_shards(sharding.regular_tree(24))).collect()
    assert len(rows) == docs.count()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert set(slots) == set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(60 < len(s) < 190 for s in slots.values())
    assert 60 < sum(r.grown_shard == 24 for r in rows) < 190
    texts = {5000 + i: t for i, t in enumerate(odd_texts)}
    for r in rows:
        if r.doc_id in texts:
            data = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert len({r.shard for r in rows if r.doc_id == 5}) == 1
    assert sharding.assign_shards(docs.limit(0), sharding.regular_tree(24)).count() == 0


@pytest.mark.parametrize("shards, more", [(10, 1), (1, 2), (24, 3), (37, 1)])
def test_new_shards_take_documents_only_into_themselves(spark, shards, more):
    tree = sharding.regular_tree(shards)
    rows = spark.range(6000).select(sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), sharding.add_shards(tree, more)).alias("new")).collect()
    assert all(r.new == r.old or r.new >= shards for r in rows)
    moved = sum(r.new >= shards for r in rows) / len(rows)
    assert 0.7 < moved / (more / (shards + more)) < 1.3


def test_a_heavier_shard_draws_documents_only_into_its_region(spark):
    tree = sharding.regular_tree(24)
    heavier = [[{s: 3.0 if s == 13 else w for s, w in rack.items()} for rack in region] for region in tree]
    keys = spark.range(5000).select(sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), heavier).alias("b"))
    moved = keys.where("a <> b").collect()
    assert moved and all(r.b >= 12 for r in moved)
