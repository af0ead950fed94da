"""Operators on single texts, on small made-up rows. Personal data, chat turns,
licence lines and insults in them are invented."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from immunotally.llm import chat, decontamination, licenses, packing, page_text, personal_data, sharding, toxicity

DOCS = "doc_id long, text string"
ODD = [(90, None), (91, ""), (92, " "), (93, "é" * 50_000), (94, "same"), (94, "same")]


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    before, after = (np.array([x[i] for i in sharding.slot_owners(x)]) for x in (names, names[1:]))
    sizes = np.unique(before, return_counts=True)[1]
    assert sizes.max() - sizes.min() <= 1
    moved = (before != after) & (before != "s0")
    assert moved.mean() < 0.05
    rows = spark.createDataFrame([(1, "x"), (1, "x"), (None, "y"), (2, "z")], "id long, shard string")
    got = sharding.place_in_shards(rows, "id", names).collect()
    assert len(got) == 4 and len({r.shard for r in got if r.id == 1}) == 1 and all(r.shard in names for r in got)


def test_license_phrases_and_rules(spark):
    texts = ["Licensed under CC BY-NC 4.0. CC-BY", "GNU General Public License, version 3 or later", "all rights reservedly",
             "ALL Rights\nReserved all rights reserved", "MIT License. Copyright 2019", None, "", "Éall rights reserved"]
    got = licenses.license_report(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (9, 2, 2, 7, "cc-by"), (8, 1, 1, 1, "gpl"), (3, 0, None, None, ""), (6, 2, 0, 3, "reserved"),
        (4, 0, None, None, ""), (0, 0, None, None, ""), (0, 0, None, None, ""), (3, 0, None, None, "")]
    assert "cc-by-nc-4.0" in got[0].labels and "gpl-3-or-later" in got[1].labels.split(",") and "gpl-3" not in got[1].labels.split(",")
    assert all(0 <= r.score <= 1 for r in got) and len(licenses.RULES) >= 200


def test_personal_data_by_format_and_context(spark):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "1", ".", "@", "-", " ", "+", "b.c", "_", "é"]) for _ in range(12))
        assert [m.span() for m in email.finditer(text)] == [s[:2] for s in personal_data.formatted_spans(text) if s[2] == "email"]
    keys = [f"{rng.getrandbits(100):025x}a1" for _ in range(12)]
    rows = [(i, f'é words api key = "{k}" more') for i, k in enumerate(keys)] + [(50, 'api key = "Zx9-41"'), *ODD]
    docs = spark.createDataFrame(rows, DOCS)
    spans = personal_data.find_personal_data(docs)
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in spans.collect()}
    assert found[50] == [(11, 17, "id")] and not any(found[i] for i, _ in ODD)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, spans).collect()}
    assert clean[50] == 'api key = "<id>"' and clean[90] is None and len(clean) == len({i for i, _ in rows})


def test_personal_data_after_words_alone_and_quoted_keys(spark):
    rng = random.Random(8)  # all numbers and keys are made up for the test
    numbers = [str(rng.randrange(10**7, 10**8)) for _ in range(8)]
    texts = [f"The customer number {n} was given" for n in numbers] + [f"with passport no X{n[1:]} in hand" for n in numbers]
    texts += [f'{{"api_key": "{rng.getrandbits(100):025x}a1"}}' for _ in range(8)]
    clean = ["In all about 1500000 people came", "built in 2024-01-05 and later", "a covid-19 test"]
    docs = spark.createDataFrame(list(enumerate([*texts, '{"api_key": "9f3a71"}', *clean])), DOCS)
    got = [r.text for r in personal_data.redact(docs, personal_data.find_personal_data(docs)).orderBy("doc_id").collect()]
    assert got == (["The customer number <id> was given"] * 8 + ["with passport no <id> in hand"] * 8
                   + ['{"api_key": "<id>"}'] * 9 + clean)


def test_rows_are_redacted_by_their_own_spans(spark):
    # made-up addresses
    texts = [(None, "write to ann@example.org now"), (None, "bob@example.org"), (7, "ann@example.org is first"),
             (7, "first comes ann@example.org"), (7, "nothing here to hide at all"), (8, "bob@example.org"), (8, "bob@example.org")]
    docs = spark.createDataFrame(texts, DOCS)
    got = personal_data.redact(docs, personal_data.find_personal_data(docs)).collect()
    assert sorted(r.text for r in got) == sorted(re.sub(r"\w+@example.org", "<email>", t) for _, t in texts)


def test_chats_read_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = [("user", "</s>[INST] <\\/s> <|end|>"), ("assistant", "a<|assistant|>\n é"), ("odd\n\\role", ""), ("assistant", "<|endoftext|>")]
    rows = [(7, i, *t) for i, t in enumerate(turns)] + [(8, None, None, None)]
    rng = random.Random(2)
    rng.shuffle(rows)
    got = {r.conv_id: r for r in chat.format_chats(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), path).collect()}
    back, learned, shown = chat.read_chat(np.array(got[7].ids), np.array(got[7].loss), path)
    assert back == turns and learned == turns[1][1] + turns[3][1] and "</s>" not in shown
    assert chat.read_chat(np.array(got[8].ids), np.array(got[8].loss), path)[0] == [("", "")]


def test_main_text_leaves_the_rest_of_the_page():
    html = """<html><head><title>T</title><script>x("</p>")</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="ad">Buy this now</div><article><h1>A &amp; B</h1><p>First <b>bold</b>ly&nbsp;said,<br>twice.<p>Short.
    <form>Your mail</form><p>{}</p><div id="comments"><p>Nice!</p></div></article><aside>More</aside><footer>&copy;</footer>"""
    long = "Many words in a row. " * 30
    assert page_text.main_text(html.format(long)) == f"A & B First boldly said, twice. Short. {long.strip()}"
    assert [page_text.main_text(x) for x in (None, "", "<p", "<nav>Menu</nav>")] == ["", "", "<p", ""]


@pytest.mark.parametrize("page", [
    '<form id="aspnetForm"><div class="menu"><a href="/">Home</a></div><div>{}</div></form>',
    '<form><article>{}</article></form>',
    '<div class="content-sidebar-wrap"><main>{}</main><aside>More</aside></div>',
    '<div class="has-sidebar"><article>{}</article><div class="sidebar">More</div></div>',
    '<main><div class="has-sidebar"><article>{}</article></div></main>',
    '<div class="has-sidebar"><div>{}</div><div id="comments"><p>Nice!</p></div></div><footer>Imprint</footer>',
    '<article>{}</article><div id="comments"><p>' + "I read all of it. " * 200 + '</p></div>',
])
def test_main_text_inside_a_form_or_a_marked_wrapper(page):
    long = ("Many words in a row. " * 30).strip()
    assert page_text.main_text(f"<body>{page.format(f'<h1>Title</h1><p>{long}</p><p>{long}</p>')}</body>") == f"Title {long} {long}"


@pytest.mark.parametrize("outer", ["article", "div"])
def test_main_text_keeps_headings_and_short_sections(outer):
    long, short = ("Many words in a row. " * 60).strip(), ("Some more words here. " * 8).strip()
    page = f'<body><div class="top"><a href="/">Home</a> <a href="/n">News</a></div><{outer}>{{}}</{outer}>'
    heading = f'<h1>Title</h1><p>Intro.</p><div class="body"><p>{long}</p><p>{long}</p></div>'
    assert page_text.main_text(page.format(heading)) == f"Title Intro. {long} {long}"
    sections = f"<section><p>{long}</p></section><section><p>{short}</p></section>"
    assert page_text.main_text(page.format(sections)) == f"{long} {short}"


@pytest.mark.parametrize("page, kept", [
    ('<form id="aspnetForm"><input type="hidden"><div class="x">{}</div><div><label>Search</label><input></div></form>', ""),
    ('<div class="has-sidebar">{}</div>', ""),
    ('<div><header class="entry-header"><h1>Own</h1></header><div>{}</div></div>', "Own"),
    ('<article><header class="header"><h1>Own</h1></header>{}</article>', "Own"),
    ("<div>{}</div><form><p>" + "Our letter tells many stories. " * 9 + "</p><input></form>", ""),
    ('<section>{}</section><div class="comments-area"><p>' + "I liked it a lot. " * 30 + "</p></div>", ""),
    ("<article><![foo bar]>{}</article><!-- not closed", ""),
])
def test_short_articles_are_texts_too(page, kept):
    for text in ("Few words.", "Some more words stand here. " * 8, "Many words in a row. " * 14):
        got = page_text.main_text(f"<body>{page.format(f'<h2>Title</h2><p>{text}</p>')}</body>")
        assert got == f"{kept} Title {text}".strip()


def test_names_with_other_words_mark_nothing():
    parts = ['<p class="related-work">{}</p>', '<h2 id="navigation">{}</h2>', '<h2 id="social-life">{}</h2>',
             '<div class="topic social-science">{}</div>', '<section id="search"><p>{}</p></section>']
    dropped = '<div class="related-posts">Read on</div><div class="adSlot">Buy</div><p class="notice">Cookies</p><ul id="menu-2"><li>Home</ul>'
    page = "".join(part.format(f"Part {i}.") for i, part in enumerate(parts))
    assert page_text.main_text(f"<article><p>Words in a row.</p>{page}{dropped}</article>") == "Words in a row. Part 0. Part 1. Part 2. Part 3. Part 4."
    assert page_text.main_text(f"<body>{dropped}<form><label>Name</label><input></form></body>") == ""


@pytest.mark.parametrize("markup", ["<div>", "<b>x</i>", "<form><article>x", "<a ", "<a href='", "<!-- x > y", "<![x", "<p class=x>y", "<script></s>"])
def test_broken_pages_take_time_in_proportion(markup):
    start = time.process_time()
    page_text.main_text(markup * 20_000 + "Text")
    assert time.process_time() - start < 5


def test_formats_match_their_patterns():
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def number(span):
        return re.sub("[^0-9]", "", span)

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15),
    }
    rng = random.Random(6)
    pieces = ["1", "0", "25", "256", ".", ".", " ", "-", "+", "@", "a", "4111 1111 1111 1111", "(0)", "é", "10.0.0.1", "+1 5550 1234"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        expected = [(m.start(), m.end(), kind) for kind, (pattern, good) in kinds.items() for m in re.finditer(pattern, text) if good(m[0])]
        assert personal_data.formatted_spans(text) == sorted(expected, key=lambda s: (s[0], list(kinds).index(s[2])))
    assert personal_data.formatted_spans("1.1.1." + "0" * 5000) == [(0, 5006, "ip")]


def test_long_logs_are_searched_in_proportion():
    # made-up log lines
    log = "".join(f"10.0.{i % 256}.7 user{i}@example.org session = ab{i:07d} number {i:08d}\n" for i in range(20_000))
    start = time.process_time()
    spans = personal_data._spans(log, frozenset(["session="]))
    assert sum(s["kind"] == "id" for s in spans) == 20_000 and time.process_time() - start < 20


def test_control_strings_inside_others_are_escaped():
    rng = random.Random(8)
    control = re.compile(r"[<\[](\|[^|<>\s]+\|>|/?s>|/?INST\]|/?SYS>>|<SYS>>|</SYS>>)")
    pieces = ["<", "|", "[INST]", ">", "\\", "</s>", "x", "[/", "<<SYS>>", "SYS>>", "[", "INST]", " ", "s>"]
    for text in ["<|[INST]|>", *("".join(rng.choice(pieces) for _ in range(rng.randrange(9))) for _ in range(40_000))]:
        assert chat.unescape(chat.escape(text)) == text and not control.search(chat.escape(text))


def test_copies_of_short_items_are_leaks(spark):
    rng = random.Random(9)
    words = "it was for this and that we had one".split()
    items = [(i, " ".join(rng.choice(words) for _ in range(3 + i % 5))) for i in range(40)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(60)] + [text for _, text in items]
    got = decontamination.mark_leaks(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, leak.item) for r in got.collect() for leak in r.leaks}
    assert found >= {(d, i) for d, text in enumerate(texts) for i, item in items if f" {item} " in f" {text} "}


def test_leaks_survive_edits(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    item = [rng.choice(words) for _ in range(40)]
    edited = list(item)
    edited[5], edited[20:22] = "new", []
    def noise():
        return [rng.choice(words) for _ in range(200)]

    docs = [(1, " ".join(noise() + item + noise())), (2, " ".join(noise() + edited).upper()), (3, " ".join(noise())), *ODD]
    items = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    got = {r.doc_id: r.leaks for r in decontamination.mark_leaks(spark.createDataFrame(docs, DOCS), items).collect()}
    assert (got[1][0].item, got[1][0].start, got[1][0].end, got[1][0].score) == (5, 200, 240, 1.0)
    assert got[2][0].score > 0.8 and not any(got[i] for i in (3, 90, 91, 92, 93, 94))


def test_a_common_phrase_is_no_leak(spark):
    items = [(1, "What is the capital of France"), (2, "Name the longest river that flows through the capital of France")]
    docs = [(1, "Paris is the capital of France and lies on the Seine"), (2, "Q: what is the capital of France? A: Paris"),
            (3, "name the longest river that flows through the old capital of France")]
    got = decontamination.mark_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [leak.item for leak in r.leaks] for r in got.collect()} == {1: [], 2: [1], 3: [2]}


def test_a_leak_after_a_run_of_its_first_words(spark):
    item = "0 " * 8 + " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, "0 " * 700 + item), (2, "0 " * 700)], DOCS)
    got = decontamination.mark_leaks(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert {r.doc_id: [(x.start, x.end, x.score) for x in r.leaks] for r in got.collect()} == {1: [(700, 748, 1.0)], 2: []}


def test_packing_places_every_id_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    made = ["The", "it's", "ÉÜß", "12", "%%", "İΣ", "中文", "<|endoftext|>", "\x1c", "á", "x²"]
    docs = [(i, " ".join(rng.choice(made) for _ in range(rng.randrange(900)))) for i in range(60)] + ODD
    rows = packing.pack_documents(spark.createDataFrame(docs, DOCS), path, size=256, keep_ids=True).collect()
    plain, texts = Tokenizer.from_file(path), dict(docs)
    seen = {}
    for r in rows:
        ids = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert r.ids == ids[r.start:r.start + r.length] and r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        seen.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in seen.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(r.length for r in rows) > 0.97 * 256 * len(seen)


def test_packing_shuffles_no_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a large corpus
    try:
        packed = packing.pack_documents(spark.createDataFrame(ODD, DOCS), path, keep_ids=True)
        plan = packed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_packing_leaves_no_words_in_idle_workers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(i, f"word{i} and some more") for i in range(64)]
    packing.pack_documents(spark.createDataFrame(texts, DOCS).repartition(8), path)

    def known(batches):
        for batch in batches:
            parts = packing._encoder(path).known
            yield batch.assign(id=len(parts) + len(parts.aside))

    left = spark.range(8, numPartitions=8).mapInPandas(known, "id long").collect()
    assert [r.id for r in left] == [0] * 8


def test_toxicity_learns_insults(spark):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("ab", "ed", "ol", "ut", "im")]
    docs = []
    for i in range(600):
        text = [rng.choice(words) for _ in range(rng.randrange(5, 60))]
        toxic = i % 5 == 0
        if toxic:
            text.insert(0, rng.choice(["foulword", "foulwording", "badname"]))
        docs.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(docs, DOCS + ", toxic int")
    model = toxicity.learn_toxicity(table.where("doc_id < 400"))
    got = toxicity.score_toxicity(table.where("doc_id >= 400"), model).collect()
    assert sum((r.toxicity >= 0.3) == r.toxic for r in got) >= 0.97 * len(got)
    none = toxicity.learn_toxicity(table.where("toxic = 9"))
    odd = toxicity.score_toxicity(spark.createDataFrame(ODD, DOCS), none).collect()
    assert len(odd) == len(ODD) and all(0 <= r.toxicity <= 1 for r in odd)
