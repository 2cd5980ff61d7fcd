"""The text operators against brute-force versions on small made-up rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import common, page_text
from marketlake.llm.components import connected_components
from marketlake.llm.decontamination import find_contamination
from marketlake.llm.language_id import count_phrases, identify_languages, suffix_automaton
from marketlake.llm.line_templates import _lines, drop_recurring_lines
from marketlake.llm.packing import pack_documents, token_pieces
from marketlake.llm.page_text import extract_text, page_blocks, suffix_ranks
from marketlake.llm.quality_rules import ablation, learn_toxic_forms, passes, quality_ledger
from marketlake.llm.secrets import scan_secrets
from marketlake.llm.similar_texts import group_similar
from marketlake.llm.token_counts import count_tokens
from marketlake.llm.url_rules import judge_urls

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SYLLABLES = ["ka", "lo", "mi", "ter", "un", "sha", "vel", "or", "pi", "dan"]
SCHEMA = "doc_id long, text string, id string, n int"


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.choice([3, 12, 60, 200])) for _ in range(30)]
    near = [re.sub(r"^(\S+)", "changed", base[i]) for i in range(8)]
    odd = [None, "", " \n\t ", "one", "Two Words", "a  b\n\n c", "<|endoftext|> x's", "É é ß 12,5 ...", "word " * 30000, "UPPER\nUPPER\nUPPER"]
    return dict(enumerate([*base, *near, *base[:4], *odd]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns clash with names used inside the operators.
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, pattern=r"[^\x20\x09-\x0D]+", lower=True):
    text = text or ""
    return re.findall(pattern, "".join(c.lower() if "A" <= c <= "Z" else c for c in text) if lower else text)


def test_token_counts_and_pieces_match_the_tokenizer(docs, texts, no_docs):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(TOKENIZER)
    ids = {i: model.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counted = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, TOKENIZER).collect()}
    assert counted == {i: (len((t or "").encode()), len(ids[i])) for i, t in texts.items()}
    whole = {}
    for r in sorted(token_pieces(docs, TOKENIZER, capacity=64).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.length == 64 or r.piece == 0
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
    assert {i: zlib.crc32(b) for i, b in whole.items()} == {i: zlib.crc32(b"".join(x.to_bytes(4, "little") for x in [*v, 0])) for i, v in ids.items()}
    assert count_tokens(no_docs, TOKENIZER).count() == 0


def test_sequences_are_full_and_gapless(docs, no_docs):
    rows = pack_documents(docs, TOKENIZER, capacity=256).collect()
    by = {}
    for r in rows:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(by) <= 1.02 * sum(r.length for r in rows) / 256 + 1
    assert pack_documents(no_docs, TOKENIZER).count() == 0


def test_url_rules_match_a_direct_search(spark):
    rules = [("block", "net/"), ("allow", "a.net/x/"), ("block", "a.net/x/y"), ("block", "b.org/"), (None, "c.org/"), ("allow", None)]
    urls = [None, "", "no scheme", "http://A.net/x/1?q=/", "https://z.a.net/x/y#f", "http://net/", "http://net", "ftp://anet/x/", "http://b.org/x", "http://b.org/x", "http://xb.org/", "http://é.net/x?://"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")

    def expected(url):
        rest = re.split(r"[?#]", url.split("://", 1)[1])[0] if url and "://" in url else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(r), v) for v, r in rules if v and r and (f".{host}").endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        return host, path, max(fits)[1] if fits else "allow"

    found = {r.page_id: (r.host, r.path, r.verdict) for r in judge_urls(pages, spark.createDataFrame(rules, "verdict string, rule string")).collect()}
    assert found == {i: expected(u) for i, u in enumerate(urls)}


def test_quality_measures_match_a_count_by_hand(docs, texts):
    ledger = quality_ledger(docs)
    for r in ledger.collect():
        text = texts[r.doc_id] or ""
        own = words(text, lower=False)
        windows = list(zip(own, own[1:], own[2:]))
        count, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if count[w] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [line for line in text.split("\n") if words(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(own), sum(map(len, own)), len(covered), len(lines) - len(set(lines)))
    removed = {r.rule: r.failing for r in ablation(ledger, "base-1").collect()}
    assert removed["too_few_words"] == sum(len(words(t)) < 50 for t in texts.values())


def test_toxic_words_are_learned_in_every_language(spark):
    rng = random.Random(4)
    # Made-up words stand for the insults of two languages; each has endings.
    rude = {"aa": "grobnik", "bb": "zälfur"}
    rows = []
    for i in range(160):
        lang, toxic = ["aa", "bb"][i % 2], i % 4 < 2
        own = prose(rng, 60).split()
        if toxic:
            own[7], own[30] = f"'{rude[lang]}{rng.choice(SYLLABLES)}!'", f"({rude[lang].capitalize()})"
        rows.append((i, " ".join(own), lang, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    forms = learn_toxic_forms(docs, docs.where("doc_id < 100").select("doc_id", "toxic"))
    found = {r.doc_id: r.kept for r in quality_ledger(docs, toxic_forms=forms).select("doc_id", passes("web-3").alias("kept")).collect()}
    assert found == {i: not toxic for i, _, _, toxic in rows}


def test_insults_count_next_to_any_punctuation(spark):
    rows = [(1, "You idiot! \"Moron\" (scum) STUPID; idiotic")]
    assert quality_ledger(spark.createDataFrame(rows, "doc_id long, text string")).first().n_insults == 4


def test_contamination_finds_every_shared_window(spark, docs, texts):
    items = {1: " ".join(texts[2].split()[:11]), 2: "Two words", 3: None, 4: "", 5: texts[5], 5000: texts[5]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    pattern, windows = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    for item, text in items.items():
        own = words(text, pattern)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    for r in find_contamination(docs, benchmark).collect():
        own, hit, found = words(texts[r.doc_id], pattern), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(own[i : i + size])]
        assert (r.n_words, r["items"]) == (len(own), sorted(found))
        assert {p for s in r.spans for p in range(s.start, s.start + s.length)} == hit


def test_similar_texts_match_all_pairs(docs, texts, no_docs):
    sets = {}
    for i, t in texts.items():
        own = words(t)
        sets[i] = set(zip(own, own[1:], own[2:])) if len(own) > 2 else {tuple(own)} if own else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(docs, width=3, percent=80).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}
    assert group_similar(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, x) for x in range(101, 120)] + [(7, 7), (50, 51), (51, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 120)}, 50: 50, 51: 50}


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(3)
    copy = "\n".join(prose(rng, 9) for _ in range(4))
    rows = [(i, f"{prose(rng, 12)}\nPosted on {i} March by the editors\n{prose(rng, 12)}") for i in range(20)] + [(i, copy) for i in range(20, 40)] + [(40, None), (41, "")]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: t and "\n".join(line for line in t.split("\n") if "Posted" not in line) for i, t in rows}


def test_lines_recur_beside_copies_and_beside_each_other(spark):
    rng = random.Random(6)
    head, foot = "Welcome to the daily herald", "Printed by the herald press"
    body = [prose(rng, 15) for _ in range(4)]
    # Most documents that hold the two lines are near copies of one text.
    rows = [(i, "\n".join([head, *body, prose(rng, 9), foot])) for i in range(30)]
    rows += [(i, "\n".join([head, prose(rng, 20), prose(rng, 20), foot])) for i in range(30, 38)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: "\n".join(t.split("\n")[1:-1]) for i, t in rows}


def test_parsing_lines_frees_what_an_earlier_job_left():
    common.worker_value("earlier job", lambda: bytearray(10))
    assert list(_lines(iter([]))) == []
    assert not common._held


def test_short_lines_recur_in_more_documents(spark):
    rng = random.Random(8)
    # A menu entry and a line without spaces recur; "Yes." stands in few documents.
    lines = {"Read more": 24, "版权所有未经许可不得转载": 6, "Yes.": 6, "1999": 6}
    rows = [(i, "\n".join([prose(rng, 12), *(line for line, n in lines.items() if i < n), prose(rng, 12)])) for i in range(24)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {line: sum(line in r.text.split("\n") for r in found) for line in lines} == {"Read more": 0, "版权所有未经许可不得转载": 0, "Yes.": 6, "1999": 6}
    assert all(r.text.split("\n")[0] == dict(rows)[r.doc_id].split("\n")[0] for r in found)


def test_language_of_held_out_texts(spark):
    assert count_phrases(suffix_automaton("banana"), "nanab") == 2
    rng = random.Random(1)
    parts = {"aa": ["kra", "tof", "grim"], "bb": ["lui", "oea", "mio"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(20)), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(100, None, "aa"), (101, "12 !", None)]
    found = {r.doc_id: r.lang_pred for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") < 30).collect()}
    assert found == {i: lang if i < 100 else "und" for i, _, lang in rows}


def test_page_text_keeps_the_article(spark):
    page = "<html><title>T</title><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><script>'</p>'</script><p>one\n <b>t</b>wo<br>x<p>end<div class=comments>me</div></article><footer>f</footer>"
    assert page_blocks(page) == (["A & B", "one two x", "end"], True)
    shared = "this line stands on every page of the host today"
    rows = [(i, f"http://h.org/{i}", f"<p>{shared}</p><p>number{i} is my own</p>") for i in range(3)] + [(3, None, None), (4, "http://h.org/4", page)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"number{i} is my own" for i in range(3)}, 3: "", 4: "A & B\n\none two x\n\nend"}


def test_markup_only_rules_out_what_it_names():
    def text(body):
        return page_blocks(f"<article>{body}</article>")[0]

    assert text("<div class='content no-sidebar'>all <p id=social-history>of it") == ["all", "of it"]
    assert text("<math><mi>x</mi><mo>=</mo><mn>2</mn></math>") == ["x=2"]
    assert text("<header><h1>Title</h1><p>by me</p></header><p>text") == ["Title", "text"]
    assert text("<div class='cookie-notice'>a</div><ul class='nav2 main-menu'><li>b</ul><div class='x sidebar_left'>c<h2>d</h2></div>e") == ["e"]
    assert page_blocks("<header><h1>Site</h1></header><p>text") == (["text"], False)


def test_runs_shared_by_few_pages_of_a_host_stay(spark):
    rng = random.Random(7)
    menu, quote, own = prose(rng, 12), prose(rng, 20), [prose(rng, 30) for _ in range(12)]
    pages = {i: [menu, own[i], *[quote] * (i < 2)] for i in range(12)}
    pages[12] = pages[3]  # a copy
    rows = [(i, f"http://h.org/{i}", "".join(f"<p>{block}</p>" for block in blocks)) for i, blocks in pages.items()]
    rows += [(i, url, f"<p>{own[0]}</p>") for i, url in enumerate(["http://two.org/a", "http://two.org/b", None, "odd"], 20)]

    # Every window of eight words, against those of all other pages of the host.
    streams = {i: " ".join(blocks).split() for i, blocks in pages.items()}
    windows = {i: [tuple(words[at : at + 8]) for at in range(len(words) - 7)] for i, words in streams.items()}
    counts = Counter(window for i in range(12) for window in set(windows[i]))
    expected = {20: own[0], 21: own[0], 22: own[0], 23: own[0]}
    for i, words in streams.items():
        covered = {at + n for at, window in enumerate(windows[i]) if counts[window] >= max(2, 0.2 * 12) for n in range(8)}
        expected[i] = [word for at, word in enumerate(words) if at not in covered]
        assert len(expected[i]) == len(words) - 12
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: text.split() if i < 20 else text for i, text in found.items()} == expected
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


@pytest.mark.parametrize("part_bytes", [page_text.PART_BYTES, 4000])
def test_notices_that_articles_of_a_host_repeat(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(page_text, "PART_BYTES", part_bytes)
    rng = random.Random(8)
    notice, quote = prose(rng, 12), prose(rng, 20)
    own = {i: prose(rng, 60) for i in range(12)}
    rows = [(i, f"http://h.org/{i}", f"<article><p>{own[i]}</p><p>{notice}</p>{f'<p>{quote}</p>' * (i < 5)}</article>") for i in own]
    # Versions of one article that differ in a word keep their text.
    versions = {i: f"{prose(rng, 1)}{i} {own[0]}" for i in range(20, 28)}
    rows += [(i, f"http://one.org/{i}", f"<main>{text}</main>") for i, text in versions.items()]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"{text}\n\n{quote}" if i < 5 else text for i, text in (own | versions).items()}


def test_suffixes_are_ranked_by_their_first_words():
    rng = random.Random(9)
    words = [rng.randrange(3) for _ in range(300)]
    ranks = suffix_ranks(np.array(words, np.uint64), 8)
    first = [words[at : at + 8] for at in range(300)]
    assert ranks.tolist() == [sorted({tuple(f) for f in first}).index(tuple(f)) + 1 for f in first]
    assert suffix_ranks(np.zeros(0, np.uint64), 8).tolist() == []


def test_secrets_among_long_strings(spark):
    rng = random.Random(2)
    # Made-up credentials and long words.
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    rows = [(i, f"some prose then token = \"{k}\" and more") for i, k in enumerate(keys)] + [(50 + i, "kalomiterunshavelorpidan " + prose(rng, 5)) for i in range(40)] + [(200, None)]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"), path=None).where("is_secret").collect()
    assert {r.finding for r in found} == set(keys)


def test_every_secret_of_a_word_is_found(spark):
    # All credentials are made up for this test.
    first, second = "k3J9xQ27LmZp84TsVw1B", "9f86d081884c7d659a2feaa0c55ad015"
    rows = [
        (1, f"aws_secret_access_key={first}"),
        (2, f'{{"api_key":"{first}","user":"x","token":"{second}"}}'),
        (3, "log in with password=hunter2 today"),
        (4, 'password = "hunter2"'),
        (5, "author: smith99 wrote this"),
    ]
    found = {}
    for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"), path=None).where("is_secret").collect():
        found.setdefault(r.doc_id, []).append((r.part, r.finding))
    assert {i: [f for _, f in sorted(v)] for i, v in found.items()} == {1: [first], 2: [first, second], 3: ["hunter2"], 4: ["hunter2"]}


def test_program_text_keeps_its_recurring_lines(spark):
    code = "import numpy as np\n\ndef f{0}(x):\n    if x > {0}:\n        return np.sum(x)\n    else:\n        return {0}\n}}"
    rows = [(i, code.format("abcdefghijklmnopqrstuvwxyz"[i] * 3)) for i in range(25)]
    rows += [(100 + i, f"Text number {'abcdefghijklmnopqrstuvwxyz'[i] * 4} stands here alone.\nAll rights of this site are reserved\n---") for i in range(25)]
    out = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i] == text for i, text in rows[:25])
    assert all("All rights" not in out[i] and out[i].endswith("alone.\n---") for i, _ in rows[25:])
