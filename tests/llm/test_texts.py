"""Texts here are made up for the tests, personal data and markup included."""

import itertools
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brickyard.llm.jobs import vocabulary_file
from brickyard.llm.main_text import extract_main_text, kept_text, page_subtrees, parse_page, text_blocks
from brickyard.llm.mixing import copies_to_take, mix_sources
from brickyard.llm.packing import pack_documents, token_ids
from brickyard.llm.personal_data import (announced_spans, base_spans, find_mentions, find_personal_data,
                                         hide_personal_data, learn_patterns, learn_spans)
from brickyard.llm.quality import judge_quality, learn_quality
from brickyard.llm.simhash import fingerprint_links, keep_one_of_each, near_duplicates, tree_links
from brickyard.llm.site_trust import Rule, judge_urls
from brickyard.llm.token_counts import PieceTrie, count_tokens

SCHEMA = "doc_id bigint, text string, source string, lang string, component_id string, kept int"
ODD = [None, "", " \n\t", "one", "two words", "word " * 30_000, "<|endoftext|> é 漢字 \x1f"]


def documents(spark, texts, source=lambda i: "ab"[i % 2]):
    return spark.createDataFrame([(i, t, source(i), None, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def test_tree_links_connect_all_close_fingerprints(spark):
    rng = random.Random(5)
    points = [rng.getrandbits(64) for _ in range(60)]
    points += [p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in points for _ in range(4)]
    points = sorted(set(points))

    def groups(links):
        head = list(range(len(points)))
        for a, b in links:
            old, new = head[b], head[a]
            head = [new if h == old else h for h in head]
        return {frozenset(i for i, h in enumerate(head) if h == x) for x in head}

    close = [(a, b) for a, b in itertools.combinations(range(len(points)), 2)
             if (points[a] ^ points[b]).bit_count() <= 2]
    assert groups(tree_links(points, 2)) == groups(close)
    rows = spark.createDataFrame([(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(points)],
                                 "id bigint, fingerprint bigint")
    dealt = [(r["a"], r["b"]) for r in fingerprint_links(rows, 2, tree_size=2).collect()]
    assert groups(dealt) == groups(close)


def test_near_duplicates_of_odd_texts(spark):
    docs = documents(spark, [*ODD, "ONE", None])
    found = {r["id"]: r for r in near_duplicates(docs).collect()}
    assert found[0]["fingerprint"] == found[1]["fingerprint"] == found[2]["fingerprint"] == 0
    assert found[8]["component_id"] == 0 and found[7]["component_id"] == 3
    assert {r["doc_id"] for r in keep_one_of_each(docs).collect()} == {0, 3, 4, 5, 6}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_packing_is_a_round_trip(spark):
    texts = [*ODD, *["some more words " * n for n in range(1, 200, 7)]]
    pieces = pack_documents(documents(spark, texts).coalesce(1), vocabulary_file("byte_bpe_50k.tiktoken"), 64).collect()
    reference = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            at += p["length"]
            assert zlib.crc32(ids[p["start"]:at].tobytes()) == p["ids_crc32"]
        assert at == len(ids)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(ends.values()) == 64 and sum(end < 64 for end in ends.values()) <= 1


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    docs = documents(spark, [*ODD[:5], *["w " * rng.randrange(1, 60) for _ in range(600)]],
                     lambda i: [None, "a", "b", "c"][i % 4])
    plan = copies_to_take(docs, [5.0, 2.0, 1.0], block_rows=32)
    rows = plan.collect()
    assert len(rows) == 605 and max(r["copies"] for r in rows) <= 2
    for source in (None, "a", "b", "c"):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 60
    assert sorted(rows) == sorted(copies_to_take(docs.repartition(5), [5.0, 2.0, 1.0], block_rows=32).collect())
    assert mix_sources(docs, [5.0, 2.0, 1.0]).columns == docs.columns
    assert copies_to_take(docs.limit(0), [1.0]).count() == 0


def test_mix_makes_up_for_a_very_long_document(spark):
    docs = documents(spark, ["w " * (100 if i else 100_000) for i in range(5000)], lambda i: "a")
    rows = copies_to_take(docs, [1.0], share=0.5).collect()
    assert len(rows) == 5000 and rows[0]["target"] == 299_950
    assert abs(sum(r["copies"] * r["size"] for r in rows) - 299_950) <= 100


def test_personal_data_of_known_and_learned_form(spark):
    texts = [f"my badge: {n}{n}12{n}67{n} and mail a{n}@b{n}.org" for n in range(1, 9)]
    texts += [f"write to contact: user{n}@mail.org today" for n in range(20)]
    texts += ["write to contact: user(at)12345 today", "ip 1.2.3.4 and 1.2.3.999, +1 (411) 555-1507", None, ""]
    docs = documents(spark, texts)
    mentions = find_mentions(docs)
    patterns = learn_patterns(docs, mentions)
    assert {r["pattern"]: r["kind"] for r in patterns.collect()} == {
        "contact:": 0, "to contact:": 0, "write to contact:": 0, "mail": 0, "and mail": 0}
    announced = announced_spans(mentions, patterns)
    found = {r["id"]: r for r in find_personal_data(docs, announced).collect()}
    assert found[28]["spans"] == "email:18:31" and found[28]["n_email"] == 0
    assert found[29]["spans"] == "ip:3:10,phone:26:43"
    assert found[30]["spans"] == found[31]["spans"] == ""
    hidden = {r["doc_id"]: r["text"] for r in hide_personal_data(docs, announced).collect()}
    assert hidden[28] == "write to contact: <email> today" and hidden[30] is None


def test_learned_words_reveal_numbers_in_groups(spark):
    texts = [f"item {n} Phone: +49 30 {1234560 + n} or my number is +1 411 555 {1000 + n}, Tel: +44 20 {7654320 + n}"
             for n in range(9)]
    texts += ["Phone: (555) 123-4567, or ask", "see Tel: 030 1234 567.", "my number is 555 123 4567", "this is 12345678",
              "Tel: " + "1234 " * 9 + "end", "w" * 500 + " 12345 is what it is " + "and is " * 9] * 2
    docs = documents(spark, texts)
    announced = learn_spans(docs)
    found = [r["spans"] for r in find_personal_data(docs, announced).orderBy("id").collect()]
    assert found[9:15] == found[15:] == ["phone:7:21", "phone:9:21", "phone:13:25", "", "", ""]
    hidden = hide_personal_data(docs.withColumnRenamed("source", "_text_key"), announced).orderBy("doc_id").collect()
    assert hidden[9]["text"] == "Phone: <phone>, or ask" and hidden[10]["text"] == "see Tel: <phone>."
    empty = docs.limit(0)
    assert find_personal_data(empty, learn_spans(empty)).count() == hide_personal_data(empty, announced).count() == 0


def test_fixed_forms_equal_plain_expressions():
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    digits = lambda text: re.sub("[^0-9]", "", text)
    plain = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) < 256 for x in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choices("0123456789+-. ()@ab", weights=[3] * 10 + [1, 1, 3, 1, 1, 1, 1, 1, 1], k=rng.randrange(40)))
        expected = sorted((m.start(), kind, m.end()) for kind, (form, holds) in enumerate(plain)
                          for m in re.finditer(form, text) if holds(m[0]))
        assert [tuple(s) for s in base_spans(text)] == expected, text


def test_quality_separates_held_out_documents(spark):
    rng = random.Random(2)
    say = lambda: " ".join("".join(rng.choices("aeioumnrst", k=rng.randrange(2, 9))) for _ in range(60))
    texts = [say() + "." if i % 3 else say().upper().replace(" ", "!! ") for i in range(300)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(999, 1), (3, None)],
                                   "doc_id bigint, quality int")
    judged = judge_quality(docs, learn_quality(docs, labels), F.col("source"), F.col("lang"))
    rows = {r["doc_id"]: r["kept_"] for r in judged.collect()}
    assert len(rows) == 302 and all(rows[i] == (i % 3 > 0) for i in range(150, 300))
    unlabelled = judge_quality(docs, learn_quality(docs, labels.limit(0)), F.col("source"), F.col("lang"))
    assert unlabelled.filter("kept_").count() == 302


def test_trie_counts_match_plain_forward_scores(spark):
    rng = random.Random(4)
    scores = {"".join(rng.choices("ab▁", k=rng.randrange(1, 4))): -rng.random() * 9 for _ in range(12)}
    trie, shallow = PieceTrie(scores, max_nodes=50, max_words=40), PieceTrie(scores, max_depth=3)
    for _ in range(300):
        word = "".join(rng.choices("abc", k=rng.randrange(1, 9)))
        text, best = "▁" + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            ways = [(best[end - 1][0] + size * trie.unknown, -best[end - 1][1] - size)]
            ways += [(best[a][0] + scores[text[a:end]], -best[a][1] - 1) for a in range(end) if text[a:end] in scores]
            best.append((max(ways)[0], -max(ways)[1]))
        assert trie.count(word.encode()) == shallow.count(word.encode()) == best[-1][1]
    rows = {r["id"]: r for r in count_tokens(documents(spark, ODD), vocabulary_file("piece_bpe_32k.model")).collect()}
    assert rows[0]["n_tokens"] == rows[2]["n_tokens"] == 0 and rows[5]["n_words"] == 30_000


def test_very_long_words_take_little_memory():
    scores = {"a": -1.0, "ab": -1.5, "▁ab": -1.2}
    trie = PieceTrie(scores)
    tracemalloc.start()
    assert trie.count(b"ab" * 200_000) == 200_000
    assert tracemalloc.get_traced_memory()[1] < 5_000_000
    tracemalloc.stop()


def test_main_text_leaves_out_what_repeats_on_a_site(spark):
    page = ("<html><head><title>t</title></head><body><div>Our shop, open daily</div><article><h1>A &amp; b</h1>"
            "<p>Line\n one<br>two <b>bold<p>Next {0}<div class='comments'><p>I liked it</p></div></article>"
            "<form>Search</form><footer>End</footer>")
    rows = [(i, "http://a.org/x", page.format(i), "x") for i in range(8)]
    rows += [(8, "http://b.org/x", page.format(8), "x"), (9, None, None, "x"), (10, "b", "</p>< a <div", "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    found = {r["page_id"]: r["text_"] for r in extract_main_text(pages).collect()}
    assert found[3] == "A & b\n\nLine one two bold\n\nNext 3"
    assert found[8] == "Our shop, open daily\n\nA & b\n\nLine one two bold\n\nNext 8"
    assert found[9] == "" and len(found) == 11


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div>Our shop, open daily</div><div><p>Story {0}</p><div>told twice {0}</div></div>"
    rows = [(i, "http://a.org/x", page.format(max(i, 6))) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found == {i: "Story {0}\n\ntold twice {0}".format(max(i, 6)) for i in range(12)}


def test_a_section_of_a_large_site_has_templates(spark):
    rows = [(i, "http://a.org/x", f"<div>{'Members only' if i < 6 else f'Note {i}'}</div><p>Story {i}</p>")
            for i in range(2000)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found[0] == "Story 0" and found[1999] == "Note 1999\n\nStory 1999" and len(found) == 2000


def test_wrappers_do_not_remove_the_article():
    def text(html):
        return [text for _, text in parse_page(html)[0]]

    side = "<div class='sidebar'><p>Side</p></div><form>Search</form>"
    assert text(f"<div class='content-sidebar-wrap'><main><p>Story</p></main>{side}</div>") == ["Story"]
    assert text(f"<div class='page has-sidebar'><article><p>Story</p></article>{side}</div>") == ["Story"]
    assert text(f"<main><div class='has-sidebar'><article>Story</article>{side}</div></main>") == ["Story"]
    assert text("<body><form id='all'><div class='menu'>Menu</div><p>Story, told at length</p></form>") == [
        "Story, told at length"]
    comments = "<div class='comments'><article><p>I liked it</p></article></div>"
    assert text(f"<div class='no-sidebar'><main><p>A longer story</p>{comments}</main></div>") == ["A longer story"]
    assert text(f"<article>Story</article>{comments}<aside><article>More</article></aside>") == ["Story"]


def test_distrust_goes_against_links(spark):
    rows = [(1, "http://good.org/a", '<a href="http://b.net/x">'), (2, "http://b.net/?q", "<a href=//c.net>"),
            (3, "http://X.net", '<a href="https://bad.com/de/">'), (4, "http://w.bad.com/de/1", None),
            (5, None, None), (6, "http://y.net/q", '<a href="http://x.net">'), (7, "https://bad.com/de/2", "")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    rules = [Rule("org", "/", "allow"), Rule("com", "/de/", "block"), Rule("bad.com", "/de/1", "allow")]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert found[1] == ("good.org", "/a", "org/", "allow") and found[2] == ("b.net", "/", None, "allow")
    assert found[3] == ("x.net", "", None, "block") and found[6][3] == "block"
    assert found[4][2:] == ("bad.com/de/1", "allow") and found[5] == ("", "", None, "allow")
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_a_small_blocked_section_seeds_distrust(spark):
    rows = [(i, f"http://mixed.com/{'de' if i < 2 else 'en'}/{i}", None) for i in range(9)]
    rows += [(9, "http://mixed.com/fr/1", None), (10, "http://fan.net/", '<a href="http://mixed.com/de/0">'),
             (11, "http://even.com/de/1", None), (12, "http://even.com/fr/1", None), (13, "http://even.com/", None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    rules = [Rule("com", "/de/", "block"), Rule("com", "/fr/", "allow")]
    found = {r["page_id"]: r["verdict"] for r in judge_urls(pages, rules).collect()}
    assert found[10] == found[5] == "block" and found[9] == found[13] == "allow"


def test_very_long_white_space_has_the_ids_of_the_plain_tokenizer():
    plain = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    for space in (" ", "\n", "\t ", "\u3000\n"):
        run = space * (1_000_000 // len(space))
        for text in (run, "a" + run + "b" + run, run + "<|endoftext|>" + run + "\n1", "x" + run + "\x1f."):
            ids = token_ids(text, vocabulary_file("byte_bpe_50k.tiktoken"))
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids


def test_names_alone_remove_no_running_text_of_an_article():
    cases = {
        '<article><h1>Big sale</h1><p class="share">The share price fell.</p><p>More.</p></article>':
            ["Big sale", "The share price fell.", "More."],
        '<article><p>One.</p><section class="related-work"><h2>Others</h2><p>Two.</p></section></article>':
            ["One.", "Others", "Two."],
        '<article><p>One.</p><div class="notice"><p>Mind the <a href="#">step</a> here.</p></div></article>':
            ["One.", "Mind the step here."],
        '<article><p>One.</p><p class="share">Share: <a>by mail</a> <a>as a link</a></p></article>': ["One."],
        '<article><p>One.</p><div class="comments"><p>First!</p></div></article>': ["One."],
        '<body><div class="notice"><p>We use cookies.</p></div><article><p>One.</p></article>': ["One."]}
    for html, want in cases.items():
        assert kept_text(text_blocks(html), None).split("\n\n") == want


def test_unclosed_elements_take_linear_time():
    start = time.process_time()
    for html in ("<div>x" * 20_000, "<b>x" * 20_000, "<b>" * 20_000 + "<div>x</div>" * 20_000,
                 "<div>" * 20_000 + "</p>" * 20_000 + "y"):
        page = text_blocks(html)
        assert len(kept_text(page, [])) >= 1 and page_subtrees(html) is not None
    assert time.process_time() - start < 30
