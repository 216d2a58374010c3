"""Corpus operators on small invented rows: odd values, ties and brute-force comparisons."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmeans.llm import (
    bpe,
    exact_dedup,
    hilbert_shards,
    html_text,
    jaccard_join,
    multi_index,
    source_mixing,
    toxicity,
    url_rules,
)
from lexmeans.llm.components import connected_components

DOCS = "doc_id long, text string, source string, _key string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
ODD_TEXTS = [None, "", "  \n", "one", "one", "ONE two", "x" * 30_000, "a\x85b c,d's 12", "Σίγμας İx"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, then groups of copies with a few changed words."""
    pick = random.Random(3)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.randrange(3, 120))]
        for _ in range(pick.randrange(1, 9)):
            copy = list(base)
            for _ in range(pick.randrange(0, 4)):
                copy[pick.randrange(len(copy))] = f"v{pick.randrange(900)}"
            texts.append(" ".join(copy))
    rows = [(i, t, [None, "a", "b", "c"][i % 4 if i % 3 else 1], "clash") for i, t in enumerate(texts)]
    rows += [rows[12], rows[12], (None, "no id", "a", None)]
    return rows, spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_equal_texts_keep_the_largest_id_even_when_hashes_collide(docs, none):
    rows, df = docs
    members: dict = {}
    for i, text, *_ in rows:
        members.setdefault(text or "", []).append(i)
    # One hash for many texts: the chain must tell them apart.
    for key in (F.xxhash64, lambda text: F.length(text) % 3):
        index = exact_dedup.build_index(df, bucket_entries=10, key=key)
        found = exact_dedup.duplicate_groups(df, index, key).collect()
        assert len(found) == len(rows)
        by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in members.items()}
        for r in found:
            ids = by_hash[r.text_sha256]
            keep = max((i for i in ids if i is not None), default=None)
            assert (r.keep_id, r.group_size, r.kept) == (keep, len(ids), r.doc_id == keep)
    left = exact_dedup.drop_duplicates(df, exact_dedup.build_index(df))
    assert left.columns == df.columns and left.count() == len(members)
    assert exact_dedup.duplicate_groups(none, exact_dedup.build_index(none)).count() == 0


def test_overfull_buckets_split_until_they_fit():
    buckets = exact_dedup.split_buckets([5, 5, 0, 0, 1, 1, 1, 1], 5)
    assert buckets == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_dedup.split_buckets([9, 0], 5) == [0, 1]


def test_the_directory_doubles_for_different_texts_but_not_for_copies(spark):
    """3,000 texts and one that fills half of all rows."""
    rows = [(i, f"text {i}" if i % 2 else "copy") for i in range(6000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    index = exact_dedup.build_index(df, bucket_entries=50)
    assert index.depth > exact_dedup.FIRST_DEPTH and index.directory.count() == 1 << index.depth
    sizes = [r["count"] for r in index.entries.groupBy("bucket").count().collect()]
    # The directory goes by estimated counts.
    assert sum(sizes) == 3001 and max(sizes) <= 60
    slices = [r.slices for r in index.directory.select("bucket", "slices").distinct().collect()]
    assert sorted(slices)[-2:] == [1, max(slices)] and max(slices) >= 15
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.duplicate_groups(df, index).collect()}
    assert found == {i: (i, 1) if i % 2 else (5998, 3000) for i in range(6000)}
    copies = exact_dedup.build_index(df.where("text = 'copy'"), bucket_entries=50)
    assert copies.depth == exact_dedup.FIRST_DEPTH


def test_similar_documents_match_brute_force(docs, none):
    rows, df = docs
    sets = [_shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {}
    for (i, *_), g in zip(rows, group):
        if i is not None:
            ids[g] = min(ids.get(g, i), i)
    expected = sorted(((r[0], len(s), ids.get(g)) for r, s, g in zip(rows, sets, group)), key=str)
    assert sorted(map(tuple, jaccard_join.similar_documents(df).collect()), key=str) == expected
    assert jaccard_join.similar_documents(none).count() == 0


def test_texts_that_are_not_compared_stay_where_they_are(spark):
    texts = spark.createDataFrame([(i, f"a b c d e f {i // 2}") for i in range(40)] + [(None, None)], "class_id long, text string")
    links = jaccard_join.verified_links(spark.createDataFrame([(2, 3), (4, 7)], "a long, b long"), texts, 80)
    assert [tuple(r) for r in links.collect()] == [(2, 3)]
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftSemi") == 2


def test_repeated_entries_meet_once(spark):
    """Copies of a document that different tasks read give equal entries."""
    rows = [(1, 5), (1, 5), (1, 6), (1, 6), (2, 5), (2, 5), (3, 7)]
    entries = spark.createDataFrame([(*r, 9, 0) for r in rows], "gram long, class_id long, size int, place int")
    found = jaccard_join._meetings(entries).select("gram", "class_id", "hub.class_id").collect()
    assert sorted(map(tuple, found)) == [(1, 5, 5), (1, 6, 5)]


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)}


def test_a_mix_meets_its_targets(spark, docs, none):
    rows, df = docs
    mixed = source_mixing.mix_sources(df).collect()
    assert len(mixed) == len(rows)
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size <= 3 * r.size for r in mixed)
    assert sorted(map(str, mixed)) == sorted(map(str, source_mixing.mix_sources(df.repartition(3)).collect()))
    taken = source_mixing.take_mix(df, source_mixing.mix_sources(df))
    assert taken.columns == df.columns and taken.count() == sum(r.copies for r in mixed)
    assert source_mixing.mix_sources(none).count() == 0
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 190), ("c", 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_mixing.source_targets(sources).collect()}
    # In turn a 1, b 2, c 3, null 1: a stops at 30, c at 0, and b and null share the rest 2 to 1.
    assert targets == pytest.approx({"a": 30, "b": 780, "c": 0, None: 390})


def test_hilbert_neighbours_touch_and_shards_are_even(spark, docs):
    cells = spark.range(512).select(*((F.shiftright("id", 3 * i) % 8).alias(f"x{i}") for i in range(3)))
    path = cells.select("*", hilbert_shards.hilbert_index([F.col(c) for c in cells.columns], 3).alias("k")).orderBy("k").collect()
    assert [r.k for r in path] == list(range(512))
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:]))
    rows, df = docs
    sized = df.select("doc_id", "source", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("size"))
    shards: dict = {}
    for r in hilbert_shards.shard_rows(sized, ["source", "size"], 4, ["doc_id"]).collect():
        shards.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, shards.values())) == len(rows)
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())


def test_equal_texts_share_a_shard(spark):
    rows = [(i, i * 37 % 101, ["a", "b", None][i % 3], f"t{i % 30}" if i % 2 else f"own{i}", "clash") for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, size long, source string, text string, weight string")
    found = hilbert_shards.shard_rows(df, ["source", "size"], 5, ["doc_id"], group="text").collect()
    assert sorted(tuple(r)[:5] for r in found) == sorted(rows, key=lambda r: r[0])
    shards: dict = {}
    for r in found:
        shards.setdefault(r.text, set()).add(r.shard)
    # Four borders part four groups at most.
    assert sum(len(s) > 1 for s in shards.values()) <= 4
    assert {sum(r.shard == s for r in found) for s in range(5)} == {80}


def test_columns_with_clashing_names_keep_their_values(spark):
    """Columns named like those that the operators work with."""
    names = ["_key", "key", "sha", "_id", "id", "_hash", "hash", "copies", "_copies", "row", "class_id", "group", "rank"]
    rows = [(i, f"text {i // 2} of five words", "a", *(f"{n}{i}" for n in names)) for i in range(8)]
    df = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(n + ' string' for n in names)}")
    left = exact_dedup.drop_duplicates(df, exact_dedup.build_index(df))
    assert sorted(tuple(r) for r in left.collect()) == [r for r in rows if r[0] % 2]
    taken = source_mixing.take_mix(df, source_mixing.mix_sources(df))
    assert taken.columns == df.columns and {tuple(r) for r in taken.collect()} == set(rows)
    groups = {r.doc_id: r.component_id for r in jaccard_join.similar_documents(df).collect()}
    assert groups == {i: i - i % 2 for i in range(8)}


def test_blocked_pages_take_their_aliases_with_them(spark):
    urls = ["http://bad.org/x", "https://www.mirror.com/x#top", "http://good.com/", "http://far.com", None, "no url", "http://BAD.org/ok/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = [("https://www.mirror.com/x", "http://hop.com/1"), ("http://hop.com/1", "http://bad.org/x"),
             ("http://far.com", "http://bad.org/ok/1"), ("http://far.com", "http://bad.org/x2"), (None, "http://bad.org/x")]
    rules = [("block", "bad.org", "/"), ("allow", "bad.org", "/ok/")]
    found = {r.page_id: r for r in url_rules.judge_urls(pages, spark.createDataFrame(links, "from_url string, to_url string"), rules).collect()}
    assert [found[i].verdict for i in range(7)] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert (found[6].host, found[6].path, found[6].rule) == ("bad.org", "/ok/1", "bad.org/ok/")
    assert (found[5].host, found[5].path, found[1].inherited) == ("", "", True)
    # Addresses that only look alike are different pages.
    alike = spark.createDataFrame([(1, "http://bad.org"), (2, "http://www.hop.com/1"), (3, "http://hop.com/1/"), (4, "http://HOP.com/1#a")], "page_id long, url string")
    found = url_rules.judge_urls(alike, spark.createDataFrame(links, "from_url string, to_url string"), rules).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "allow", 2: "allow", 3: "allow", 4: "block"}
    html = "<link href='http://a.com/1' rel=canonical><META http-equiv=refresh content='0; url=http://b.com/'>"
    page = spark.createDataFrame([("http://c.com", html), ("http://d.com", None)], "url string, html string")
    assert {r.to_url for r in url_rules.declared_links(page).collect()} == {"http://a.com/1", "http://b.com/"}


def test_declared_targets_are_resolved_like_a_browser_does(spark):
    link, refresh = "<link rel=canonical href={}>", "<meta http-equiv=refresh content={}>"
    cases = [
        (link.format("/de/x"), "https://a.com/de/x"),
        (link.format("'//b.com/de/x'"), "https://b.com/de/x"),
        (link.format("x?u=http://c.com"), "https://a.com/en/x?u=http://c.com"),
        (link.format("../de/./x"), "https://a.com/de/x"),
        (link.format("'?p=2'"), "https://a.com/en/page?p=2"),
        (link.format('"http://b.com/it\'s?a=1&amp;b=&#50;&#x33;&copy=4&eacute;"'), "http://b.com/it's?a=1&b=23&copy=4é"),
        (refresh.format("\"0; url='http://b.com/new'\""), "http://b.com/new"),
        (refresh.format("'5;URL=/new'"), "https://a.com/new"),
        ("<base href=//b.com/de/>" + link.format("x"), "https://b.com/de/x"),
        (link.format("mailto:me"), None),
        (refresh.format("30"), None),
    ]
    rows = [(f"https://a.com/en/page?q={i}#top", html) for i, (html, _) in enumerate(cases)]
    links = dict(url_rules.declared_links(spark.createDataFrame(rows, "url string, html string")).collect())
    assert [links.get(url) for url, _ in rows] == [target for _, target in cases]
    pages = spark.createDataFrame([(1, "https://a.com/en/1", link.format("/de/1")), (2, "https://a.com/en/2", None)], "page_id int, url string, html string")
    found = url_rules.judge_urls(pages, url_rules.declared_links(pages), [("block", "a.com", "/de/")]).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "allow"}


def test_article_text_without_what_surrounds_it():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <div class="content-with-sidebar"><h1>Head &amp; line</h1><p>First <b>bold</b>,<br> second, and more text here.<p>Unclosed
    paragraph, too<div class="ad">Buy</div><form>Name<input></form><script>var a="</p>"</script></div>
    <section id="comments"><p>I, as a reader, have a very long opinion, and, well, many commas, too.</p></section><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Head & line\nFirst bold, second, and more text here.\nUnclosed paragraph, too"
    assert [html_text.main_text(h) for h in ("", "<p>", "plain  text", "<nav>only</nav>")] == ["", "", "plain text", ""]


def test_short_parts_and_references_stay_in_the_article():
    body = "".join(f"<p>Paragraph {i}, with commas, and enough words to count for something.</p>" for i in range(10))
    lines = [f"Paragraph {i}, with commas, and enough words to count for something." for i in range(10)]
    links = "".join(f"<li><a href=/{i}>Source {i}</a></li>" for i in range(4))
    sources = [f"Source {i}" for i in range(4)]
    page = f"<body><article><h1>Headline</h1><p>Lead</p><div>{body}</div><section><p>Short</p></section><ul>{links}</ul></article></body>"
    assert html_text.main_text(page).split("\n") == ["Headline", "Lead", *lines, "Short", *sources]
    # Without an article element, lists of links outside the text's own element are menus.
    page = f"<body><ul>{links}</ul><h1>Headline</h1>Loose<div><div>{body}</div><section><p>Short</p></section></div></body>"
    assert html_text.main_text(page).split("\n") == ["Headline", "Loose", *lines, "Short"]


LONG = "One long sentence, with a few words, stands for a paragraph of the article."


@pytest.mark.parametrize(
    "page",
    [
        # Parts named as something else inside the article.
        "<main><h1>T</h1><p>{0}</p><div class=sidebar>no</div><div class='site-footer'>no</div><div class=widget>no</div><div class=ad-banner>no</div><p>{0}</p></main>",
        "<main><header>Site name</header><h1>T</h1><p>{0}</p><p>{0}</p></main>",
        "<article><header><h1>T</h1></header><p>{0}</p><p>{0}</p></article>",
        # Containers whose names or tags speak of other things.
        "<div class='post comments-open'><h1>T</h1><p>{0}</p><p>{0}</p></div><div class=comments><p>no</p></div>",
        "<div class='entry share-enabled'><h1>T</h1><p>{0}</p><p>{0}</p></div>",
        "<div class='modal-page'><h1>T</h1><p>{0}</p><p>{0}</p></div>",
        "<form action=/><div><h1>T</h1><p>{0}</p><p>{0}</p><input value=no><button>no</button></div></form>",
        # A list of other articles beside the one that counts.
        "<main><article><h1>T</h1><p>{0}</p><p>{0}</p></article><article><h2>no</h2><p>no, no</p></article><article><p>no</p></article></main>",
        # Advertising and comments that are longer than the article.
        "<div class=ad>{0}{0}{0}</div><article><h1>T</h1><p>{0}</p><p>{0}</p></article><div class=comments><p>{0}{0}{0}</p><p>{0}{0}{0}</p></div>",
    ],
)
def test_names_alone_do_not_decide_about_the_article(page):
    assert html_text.main_text(page.format(LONG)) == f"T\n{LONG}\n{LONG}"


def test_deeply_nested_pages_take_little_time():
    start = time.monotonic()
    for tag in ("div", "b", "li", "p", "td"):
        assert html_text.main_text(f"<{tag}>x" * 20_000).count("x") == 20_000
    assert time.monotonic() - start < 60


def test_token_ids_equal_those_of_the_public_library(docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(TOKENIZER)
    rows, df = docs
    extra = df.sparkSession.createDataFrame([(999, "a<|endoftext|>b", None, None)], DOCS)
    for r in bpe.encode_documents(df.union(extra), TOKENIZER, keep=("text",), decode=True).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_neighbours_equal_brute_force_when_all_cells_are_visited(spark):
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(300, 6)).round(2)
    vectors[50:90] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (301, [0.0] * 6), (302, [float("nan")] * 6), (303, [None] * 6), (304, [1.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = multi_index.nearest_neighbours(df).collect()
    for query in range(0, 300, 20):
        scores = [(-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in enumerate(vectors) if i != query]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert own == [(n, i) for n, (_, i) in enumerate(sorted(scores)[:20], 1)]
    assert multi_index.nearest_neighbours(df.where("vec_id > 299")).count() == 0


def test_vectors_with_one_score_come_by_id(spark):
    # The first component decides the score with row 0; the others make all vectors different.
    rows = [(0, [1.0, 0.0, 0.0])] + [(i, [1.0, i / 7, 0.0]) for i in range(300, 0, -1)]
    found = multi_index.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=1000)
    assert [r.vec_id for r in found.orderBy("rank").collect()] == list(range(1, 21))


def test_most_neighbours_are_found_in_the_visited_cells(spark):
    vectors = np.random.default_rng(7).normal(size=(4000, 32))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in multi_index.nearest_neighbours(df, every=50, least=0).collect()}
    true = set()
    for i in range(0, 4000, 50):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        true |= {(i, int(j)) for j in np.argsort(-scores)[:20]}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


def test_toxic_words_are_learnt_and_clean_texts_left_alone(spark):
    pick = random.Random(1)
    # Invented words stand for insults.
    rows = [
        (i, " ".join([f"word{pick.randrange(50)}"] * 20 + ["grobbish", "snarfling"][: 2 * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(200)
    ]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.col("doc_id") < 150)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert scores[900] == scores[901] < 0.5
    silent = toxicity.train(docs, labels, F.lit(False))
    assert toxicity.score_texts(docs, silent).where("score < 0.5").count() == docs.count()


def test_a_bounded_sample_scores_like_the_whole_table(spark):
    # Invented words stand for insults: "snarfling" is always one, "grobbish" in less than half of its texts.
    rows = []
    for i in range(4000):
        toxic = i % 20 == 0
        words = [f"word{i * 7 % 50}"] * 5 + ["snarfling"] * (i % 40 == 0) + ["grobbish"] * (i % 40 == 20 or i % 32 == 1)
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(0, "word1 snarfling"), (1, "word1 grobbish"), (2, "word1")], "doc_id long, text string")
    scores = []
    for most in (4000, 200):
        model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"), F.lit(True), most_texts=most)
        scores.append([r.score for r in toxicity.score_texts(asked, model).orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], abs=0.15)
    assert all(s[0] > 0.5 > max(s[1:]) for s in scores)
