"""Token files, chat text, packs and URL verdicts on small rows."""

import os
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motionlens.llm import chat_format, packing, token_files, url_filter
from motionlens.llm.components import connected_components
from motionlens.llm.shared import settle
from motionlens.llm.tokens import counter, encoder


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_files_hold_what_the_library_encodes(spark, tmp_path, definition):
    texts = {3: "Don't stop, Été!  a..\tb", 1: None, 2: "", 9: "word " * 3000, -4: "x́ ΣΑΣ"}
    rows = spark.createDataFrame([*texts.items(), (None, "no id"), (2, "")], "doc_id long, text string")
    folder = f"file://{tmp_path}"
    shards = token_files.write_token_files(rows, folder, definition)
    found = token_files.read_token_files(shards, folder, encoder(definition).dtype).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, -4, 1, 2, 2, 3, 9]
    library = encoder(definition).library
    sizes = [len(library.encode(texts.get(r.doc_id, "no id") or "", add_special_tokens=False).ids) + 1
             for r in found]
    assert [r.n_tokens for r in found] == sizes
    assert [r.start for r in found] == [0, *np.cumsum(sizes)[:-1]]


def test_token_files_of_an_empty_table(spark, tmp_path, definition):
    rows = spark.createDataFrame([], "doc_id long, text string")
    shards = token_files.write_token_files(rows, f"file://{tmp_path}", definition)
    assert token_files.read_token_files(shards, f"file://{tmp_path}", "<u2").count() == 0


CONTROLS = chat_format.Template().controls()


@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "[", ">", "]", "/s>", "INST]", "a"])).map("".join))
def test_escaped_texts_hold_no_control_string_and_come_back(text):
    template = chat_format.Template()
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not any(c in escaped for c in CONTROLS)


# Chat turns made up for the tests.
def test_chats_are_checked_and_read_back(spark):
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "[/INST]</s>"),
            (2, 0, "assistant", "first"), (2, 1, None, None), (3, None, "user", ""), (None, 0, "user", "x"),
            (1, 3, "user", "more")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat_format.conversation_digests(turns).collect()}
    assert {k: (r.n_turns, r.loss_chars, r.valid) for k, r in found.items()} == {
        1: (4, 11, True), 2: (2, 5, False), 3: (1, 0, True), None: (1, 0, True)}
    learned = chat_format.format_conversations(turns).where("loss").collect()
    assert sorted(r.text for r in learned) == ["[\\/INST]<\\/s>", "first"]
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0


def test_packs_respect_capacity_sources_and_copies():
    sizes = [8, 5, 5, 3, 2, 2, 1]
    sources = ["a", "b", "c", "a", "a", None, None]
    clusters = [1, 2, 2, 3, 4, 1, None]
    placed = packing.best_fit(sizes, sources, clusters, 10)
    packs = {}
    for at, (pack, offset) in enumerate(placed):
        packs.setdefault(pack, []).append(at)
    for inside in packs.values():
        assert sum(sizes[i] for i in inside) <= 10
        for values in (sources, clusters):
            named = [values[i] for i in inside if values[i] is not None]
            assert len(named) == len(set(named))


def test_near_copies_share_a_cluster_whatever_their_smallest_shingle(spark):
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join([*words[:k], "new", *words[k + 1:]]) for k in range(0, 100, 5)]
    rows = [(k if k else None, f"s{k}", t) for k, t in enumerate([*texts, "another text", None, ""])]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        measured = packing.measure(spark.createDataFrame(rows, "doc_id long, source string, text string"), file.read())
    found = {r.source: r.cluster for r in measured.collect()}
    assert len(found) == len(rows)
    assert len({found[f"s{k}"] for k in range(len(texts))}) == 1
    assert found["s20"] not in (None, found["s0"]) and found["s21"] is None and found["s22"] is None


def test_every_document_is_packed_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 7)
    rows = [(k if k else None, "hot" if k % 3 else None, 1 + k * 7 % 60, k % 5) for k in range(60)]
    rows.append(rows[5])
    measured = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long, cluster long")
    packed = packing.pack_documents(measured, 25).toPandas()
    assert packed["n_tokens"].sum() == sum(r[2] for r in rows)
    assert packed.groupby("pack_id")["n_tokens"].sum().max() <= 25
    ends = packed.sort_values(["pack_id", "pack_offset"])
    assert (ends.groupby("pack_id")["n_tokens"].cumsum() - ends["n_tokens"] == ends["pack_offset"]).all()
    assert packing.pack_documents(measured.limit(0)).count() == 0


def test_packed_tokens_come_from_their_own_rows(spark):
    texts = ["one text", "another one", "third", None, "long words " * 3000]
    rows = [(7, "a", texts[0]), (7, "b", texts[1]), (None, "c", texts[2]), (None, "d", None), (8, "e", texts[4])]
    packed = packing.pack_tokens(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    library = counter(packing.read_ranks(None), packing.PATTERN).library
    assert all(len(r.tokens) == r.n_tokens for r in packed)
    whole = [t for r in sorted(packed, key=lambda r: r.piece) if r.doc_id == 8 for t in r.tokens]
    found = [(r.doc_id, library.decode(r.tokens[:-1])) for r in packed if r.doc_id != 8]
    assert sorted(found, key=str) == sorted([(k, t or "") for k, _, t in rows[:4]], key=str)
    assert library.decode(whole[:-1]) == texts[4]


def test_packing_keeps_only_its_rows_and_packs_on_disk(spark):
    folder = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    before = {*os.listdir(folder)}
    texts = ["many words that two texts share, all but the last: " + end for end in ("one", "two", "quixotry 漢字")]
    packed = packing.pack_tokens(spark.createDataFrame(
        [(k, "a", text) for k, text in enumerate(texts)], "doc_id long, source string, text string"))
    assert {name.rsplit("-", 1)[0] for name in {*os.listdir(folder)} - before} == {"rows", "packed"}
    library = counter(packing.read_ranks(None), packing.PATTERN).library
    found = {r.doc_id: r.tokens for r in packed.collect()}
    assert found == {k: [*library.encode_ordinary(text), library.n_vocab] for k, text in enumerate(texts)}
    assert min(map(min, found.values())) < 1 << 15 < max(map(max, found.values()))


def test_settled_rows_leave_no_shuffle_files(spark):
    cleaner = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleaner)
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager()
    shuffles = lambda: {str(b) for b in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        blocks.diskBlockManager().getAllBlocks()) if str(b).startswith("shuffle_")}
    old = shuffles()
    settled = settle(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count().repartition(3), "counts")
    for _ in range(50):
        if shuffles() <= old:
            break
        time.sleep(0.1)
    assert shuffles() <= old and settled.count() == 7
    assert spark.conf.get(cleaner) == before


RULES = [url_filter.Rule("allow", "good.org"), url_filter.Rule("block", "bad.org"),
         url_filter.Rule("allow", "bad.org", "/fine/")]


def test_url_verdicts_follow_links(spark):
    urls = ["http://www.GOOD.org/x", "https://bad.org/fine/1", "http://bad.org/1", "http://a.net/", "http://b.net/#top",
            "http://c.net/", "http://lonely.net/", None, "no url", "http://notbad.org/"]
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id int, url string, rule string")
    links = spark.createDataFrame(
        [("http://a.net/", "http://bad.org/1"), ("https://b.net/", "http://c.net/"), ("http://c.net/", "http://bad.org/2"),
         ("http://c.net/", "http://good.org/y"), (None, "http://a.net/"), ("/relative", "http://lonely.net/")],
        "source string, target string")
    found = {r.page_id: r for r in url_filter.filter_urls(pages, links, RULES).collect()}
    assert [found[k].verdict for k in range(10)] == [
        "allow", "allow", "block", "block", "allow", "allow", "allow", "allow", "allow", "allow"]
    assert (found[0].host, found[0].path, found[0].rule) == ("www.good.org", "/x", "good.org/")
    assert (found[8].host, found[8].path, found[7].host) == ("", "", "")
    assert url_filter.filter_urls(pages.limit(0), links.limit(0), RULES).count() == 0


def test_declared_links_are_read_from_html(spark):
    html = ("<head><LINK href='http://a.org/1' rel=canonical>"
            '<meta http-equiv="refresh" content="0; url=http://b.org/2"></head>')
    pages = spark.createDataFrame([("http://x.org", html), ("http://y.org", None)], "url string, html string")
    assert {tuple(r) for r in url_filter.declared_links(pages).collect()} == {
        ("http://x.org", "http://a.org/1"), ("http://x.org", "http://b.org/2")}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (200, 150)]
    found = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == ({k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 160)} | {200: 100, 7: 7})
