"""Near duplicates, languages, quality, leaks, personal data and pages, each against a plain restatement."""

import pickle
import random
import re

import numpy as np
import pytest
import xxhash

from cohortlens.llm import decontamination, language_id, page_text, personal_data, quality_model, quality_rules, simhash
from cohortlens.llm.components import connected_components
from tests.llm.conftest import ODD_TEXTS

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=6)) for _ in range(400)]


def prose(n, words=WORDS):
    return " ".join(RANDOM.choices(words, k=n))


def test_fingerprint_by_definition():
    text = "One two\tTHREE four five one two three four five"
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint(" \n") == simhash.fingerprint(None) == 0
    assert simhash.fingerprint("A b") == xxhash.xxh64_intdigest("a b", 42)


def test_near_duplicate_groups_equal_brute_force(spark):
    base = [RANDOM.getrandbits(64) for _ in range(60)]
    prints = np.unique(np.array(base + [p ^ sum(1 << b for b in RANDOM.sample(range(64), RANDOM.randint(1, 6))) for p in base * 3], np.uint64))
    a, b = simhash.linked(prints, prints, 4)
    got = {frozenset(g) for g in _groups(prints.tolist(), zip(a.tolist(), b.tolist()))}
    pairs = [(x, y) for x in prints.tolist() for y in prints.tolist() if bin(x ^ y).count("1") <= 4]
    assert got == {frozenset(g) for g in _groups(prints.tolist(), pairs)}


def _groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        root[find(a)] = find(b)
    return [[n for n in nodes if find(n) == r] for r in {find(n) for n in nodes}]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert {r["component_id"] for r in rows if r["fingerprint"] == "0" * 16} == {2}
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r["component_id"] if r["doc_id"] else None for r in rows})
    assert simhash.near_duplicates(no_docs).count() == 0


def test_language_of_held_out_texts(spark):
    alphabets = {"xx": ["ba", "do", "ki", "lu"], "yy": ["sch", "ert", "üng", "ach"]}  # two made-up languages
    docs = [(i, prose(20, ["".join(RANDOM.choices(parts, k=3)) for _ in range(50)]), lang) for i, (lang, parts) in enumerate(list(alphabets.items()) * 60)]
    model = language_id.train(spark.createDataFrame(docs[:80], "doc_id long, text string, lang string"))
    assert all(model.predict(text)[0] == lang for _, text, lang in docs[80:])
    assert model.predict(None)[:2] == model.predict("12 !?")[:2] == ("und", 0.0)


def test_code_length_is_that_of_a_context_tree():
    grams, counts = np.unique(language_id.context_grams("abab abab"), return_counts=True)
    model = language_id.frozen_model(["xx"], np.zeros(len(grams), int), grams, counts)
    # "a" after three spaces was seen once, as the only byte there: probability 1/2.
    assert model.code_lengths("a")[0][0] == pytest.approx(1.0)
    # "z" escapes from the contexts of 3, 2, 1 and 0 bytes and costs 8 bits; (bytes, different bytes) seen in each:
    seen = {3: (1, 1), 2: (1, 1), 1: (2, 1), 0: (9, 3)}
    assert model.code_lengths("z")[0][0] == pytest.approx(8 + sum(np.log2((n + kinds) / kinds) for n, kinds in seen.values()))


def test_languages_of_odd_rows(odd_docs, no_docs):
    model = language_id.train(odd_docs.selectExpr("doc_id", "text", "'xx' as lang"))
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd_docs, model).collect()}
    assert got == {None: "xx", 1: "xx", 2: "und", 3: "und", 4: "und", 5: "xx", 6: "xx", 7: "und"}
    unknown = language_id.train(no_docs.selectExpr("doc_id", "text", "'xx' as lang"))
    assert unknown.predict("some text")[0] == "und"


def test_text_statistics_by_hand():
    text = "a b c a b c\n\n a b c a b c\n#x |y|\n#x |y|\n \n"
    got = dict(zip(quality_rules.STATISTICS, quality_rules.text_statistics(text)))
    assert got == {"n_words": 16, "word_chars": 22, "n_symbols": 6, "n_dup_lines": 1, "n_repeat_words": 12, "n_lines": 4, "n_capitals": 0}


def test_rules_find_a_planted_conjunction():
    rng = np.random.default_rng(1)
    values = {name: rng.random(3000) for name in ("words", "symbols_per_word", "chars_per_word")}
    bad = (values["symbols_per_word"] > 0.7) & (values["words"] <= 0.4)
    rules = quality_rules.learn_rules(values, bad)
    found = np.logical_or.reduce([quality_rules._covered(r, values, 3000) for r in rules])
    assert (found == bad).mean() > 0.98
    assert quality_rules.learn_rules(values, np.zeros(3000, bool)) == []


def test_grades_of_held_out_texts():
    marks = {0: "vile", 1: "dull", 2: "fine"}  # made-up words that give the grade away
    texts = [(g, f"{prose(30)} {marks[g]} {prose(5)}") for g in (0, 1, 2) for _ in range(200)]
    features = [quality_model.text_features(t) for _, t in texts]
    train = [i for i in range(len(texts)) if i % 4]
    model = quality_model.fit(np.repeat(np.arange(len(train)), [len(features[i][0]) for i in train]), np.concatenate([features[i][0] for i in train]),
                              np.concatenate([features[i][1] for i in train]), np.array([texts[i][0] for i in train]))
    assert (np.diff(model.thresholds) > 0).all()
    held = [i for i in range(len(texts)) if i % 4 == 0]
    expected = quality_model.at_least(np.array([model.score(texts[i][1]) for i in held]), model.thresholds).sum(1)
    assert np.mean(np.round(expected) == [texts[i][0] for i in held]) > 0.9


def held_in_a_window(text, parts):
    """Whether one window of the item's length, and a quarter more and five words, holds 0.8 of each part's five-word shingles."""
    words, wanted = re.findall(r"\w+", text.lower()), [re.findall(r"\w+", p.lower()) for p in parts if p]
    width = sum(map(len, wanted)) * 5 // 4 + 5
    for at in range(max(1, len(words) - width + 1)):
        window, shares = words[at:at + width], []
        for want in wanted:
            size = min(5, len(want))
            shingles, there = ({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} for w in (want, window))
            shares.append(len(shingles & there) / len(shingles))
        if min(shares) >= 0.8:
            return True
    return False


def test_leaks_equal_brute_force():
    items = [(i, prose(RANDOM.randint(3, 40)), prose(4) if i % 2 else None) for i in range(60)]
    index = decontamination.BenchmarkIndex(items)
    for _ in range(60):
        key, question, answer = RANDOM.choice(items)
        copy = (question + " " + (answer or "")).split()
        if RANDOM.random() < 0.5:
            copy[RANDOM.randrange(len(copy))] = "changed"
        text = f"{prose(RANDOM.randint(0, 200))} {' '.join(copy).upper()}. {prose(RANDOM.randint(0, 200))}"
        assert set(index.leaks(text)) == {k for k, q, a in items if held_in_a_window(text, (q, a))}


def test_leaks_between_other_marks_and_in_scripts_without_spaces():
    items = [(1, "Which river flows through the old town of the capital?", None), (2, "水在标准大气压下的沸点是多少度", None), (3, "แม่น้ำสายใดยาวที่สุดในโลก", None)]
    index = decontamination.BenchmarkIndex(items)
    assert set(index.leaks("They asked: “Which—river flows through the ‘old’ town of the capital？” and left…")) == {1}
    assert set(index.leaks("考试题目如下：水在标准大气压下的沸点是多少度？请回答。")) == {2}
    assert set(index.leaks("คำถามคือแม่น้ำสายใดยาวที่สุดในโลกและอื่นๆ")) == {3}
    assert not index.leaks("水的沸点与大气压有关，标准是多少？")


def test_a_leak_does_not_depend_on_the_other_items():
    words = prose(12).split()
    scattered = f"{' '.join(words[:6])} {prose(60)} {' '.join(words[6:])}"
    item = (1, " ".join(words), " ".join(words[7:]))
    for others in ([], [(2, prose(400), None)]):
        index = decontamination.BenchmarkIndex([item, *others])
        assert not index.leaks(scattered) and set(index.leaks(f"{item[1]} {item[2]}")) == {1}


def test_leaks_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame([(1, "the cat sat on the mat"), (2, None), (3, "")], "item_id long, text string")
    indexes = decontamination.benchmark_indexes(items)
    assert [tuple(r)[:2] for r in decontamination.find_leaks(odd_docs, indexes).collect()] == [(1, 1)] * 2
    assert decontamination.without_leaks(odd_docs, indexes).count() == len(ODD_TEXTS) - 2
    assert decontamination.find_leaks(odd_docs, []).count() == 0


def test_large_benchmarks_are_searched_in_stored_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 3)
    texts = [prose(400) for _ in range(10)]
    items = spark.createDataFrame([*enumerate(texts), (None, "an item without a key")], "item_id long, text string").repartition(4)
    indexes = decontamination.benchmark_indexes(items)
    assert len(indexes) == 4 and len(pickle.dumps(indexes)) < 2000  # names of files, not what they hold
    docs = spark.createDataFrame([*enumerate(texts), (10, "nothing"), (11, "AN item without a key!")], "doc_id long, text string")
    assert {tuple(r)[:2] for r in decontamination.find_leaks(docs, indexes).collect()} == {*((i, i) for i in range(10)), (11, None)}
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, indexes).collect()] == [10]


def test_personal_data_is_found_and_masked(spark):
    # Made-up addresses and numbers; the card numbers are published test numbers.
    texts = ["é a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1", "+1 (301) 555-0346 4111111111111111", "card 4111 1111 1111 1112", None, "1" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, spans = personal_data.find_spans(docs)
    certain = sorted((r["doc_id"], r["kind"], r["start"], r["end"]) for r in spans.where("certain").collect())
    assert certain == [(0, "email", 2, 7), (0, "email", 7, 13), (1, "ip", 0, 7), (1, "ip", 8, 15)]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(docs).collect()}
    assert masked[0] == "é <email><email>"
    assert masked[3] == texts[3] and masked[4] is None and masked[5] == texts[5]


def test_unreliable_labelers_lose_weight():
    rng = random.Random(5)
    patterns = {}
    for _ in range(4000):
        truth = rng.random() < 0.4
        votes = tuple((1 if truth else -1) * (1 if rng.random() < right else -1) for right in (0.95, 0.9, 0.85, 0.55))
        patterns[votes] = patterns.get(votes, 0) + 1
    share, right = personal_data.reliabilities(list(patterns.items()))
    assert share == pytest.approx(0.4, abs=0.05)
    assert right == pytest.approx([0.95, 0.9, 0.85, 0.55], abs=0.05)


PAGE = """<html><body><div class="menu"><a>Home</a></div><div class="page"><div class="text"><h2>{0}</h2><p>{1} &amp; more<p>{2}
 <b>bold</b><br>end</div><div class="comments"><p>reader says {1}</p></div></div><script>var x = "</p>";</script><div id="footer">(c)</div>"""


def test_wrapper_finds_the_article_without_an_article_element():
    pages = [PAGE.format(prose(4), prose(30), prose(40)) for _ in range(4)]
    wrapper = page_text.infer_wrapper(pages)
    assert "( <p>" in str(wrapper)
    rules = page_text.article_rules(wrapper, len(pages))
    assert rules["article"] == ["div text"]
    assert page_text.main_text(PAGE.format("T", "one", "two"), rules) == "T\none & more\ntwo bold end"


def test_pages_with_odd_rows(spark):
    rows = [(1, "http://a.b/1", "<article><p>x  y</article>"), (1, None, None), (None, "no address", ""), (2, "http://a.b/2", "<p>cut off <b"), (3, "", "a < b")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = sorted(r["text"] for r in page_text.extract_articles(pages).collect())
    assert got == ["", "", "a < b", "cut off", "x y"]
    assert page_text.extract_articles(pages.limit(0)).count() == 0


def extracted(spark, pages):
    rows = [(i, "http://a.b/", page) for i, page in enumerate(pages)]
    texts = page_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(texts)]


def test_headings_that_all_pages_share_stay_in_the_article(spark):
    page = "<body><article><div class=body><h2>Ingredients</h2><ul><li>{}</ul><h2>Method</h2><ol><li>{}</ol></div></article>"
    parts = [(prose(20), prose(30)) for _ in range(12)]
    assert extracted(spark, [page.format(*p) for p in parts]) == [f"Ingredients\n{a}\nMethod\n{b}" for a, b in parts]


def test_each_template_of_a_host_has_its_own_article_element(spark):
    stories = [prose(60) for _ in range(40)]
    pages = [f"<body><div class=post><p>{s}</div><div class=links>all</div>" for s in stories[:36]]
    pages += [f"<body><div class=post><p>{prose(3)}</div><div class=story><p>{s}</div>" for s in stories[36:]]
    assert extracted(spark, pages) == stories


def test_article_inside_a_form_or_a_widget_is_kept(spark):
    stories = [prose(60) for _ in range(8)]
    for around in ("<form id=aspnetForm>{}</form>", "<div class=widget>{}</div>"):
        pages = [f"<body><div class=menu>Home</div>{around.format(f'<div class=text><p>{s}</div>')}" for s in stories]
        assert extracted(spark, pages) == stories
    assert extracted(spark, [f"<body><form>{stories[0]}</form>", "<head><title>no article</title></head><body></body>"]) == [stories[0], ""]
    commented = [f"<body><div class=text><p>{s[:40]}</div><div class=comments><p>{s * 3}</div>" for s in stories]
    assert all(text.startswith(s[:40].strip()) for s, text in zip(stories, extracted(spark, commented)))


def test_ids_of_headings_and_sections_are_anchors(spark):
    page = "<article><p>{}</p><section id='related-work'><h2 id='search'>Search</h2><p>found</p></section><section class='related'>more</section></article>"
    assert page_text.main_text(page.format("text")) == "text\nSearch\nfound"
    assert extracted(spark, [page.format("text")]) == ["text\nSearch\nfound"]


def test_deep_and_disordered_pages_have_small_wrappers():
    rng = random.Random(3)
    pages = ["<div>" * 3000 + "deep", *("".join(f"<{rng.choice(['p', 'ul', 'h2', 'pre'])} class={prose(1)}{rng.choice('abcdefgh') * 3}>x" for _ in range(400)) for _ in range(20))]
    assert len(str(page_text.infer_wrapper(pages))) < 200_000


@pytest.mark.parametrize("page,text", [  # pages made up for the test
    ('<p>one <svg class="i"/> two</p><p>three</p>', "one two\nthree"),
    ('<p>one <svg><title>x</title></svg> two</p>', "one two"),
    ('<article>a<div class="share-price">12</div><div class="search-results">r</div><div class="share-buttons">x</div></article>', "a\n12\nr"),
    ("<article data-u=/x/><p>in</p></article><footer>f</footer>", "in"),
    ("<header>My Site Slogan</header><p>text</p>", "text"),
    ("<div id=header>Slogan</div><p>text</p>", "text"),
    ('<div class="header">nothing else</div>', "nothing else"),
    ("<article><header><h1>Title</h1></header>text</article>", "Title\ntext"),
    ("<article><p>the long text of an article</p></article><article><a>teaser</a></article>", "the long text of an article"),
    ("<article>first of two posts</article><article>second of two</article>", "first of two posts\nsecond of two"),
])
def test_nothing_of_the_article_is_lost(page, text):
    assert page_text.main_text(page) == text
