"""Deduplication, fingerprints, pages, toxicity and language-model scores on small made-up tables."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import language_model, toxicity
from footfall.llm.exact_dedup import drop_duplicates, duplicate_groups
from footfall.llm.page_text import extract_text, main_text
from footfall.llm.phrase_fingerprints import compare_with_edited, fingerprint, likeness, parse
from footfall.llm.word_arrays import word_hashes

ROWS = [(4, "a b", "x"), (2, "ab", "y"), (3, "a\tb", "z"), (7, None, "x"), (6, " ", "x"), (6, " ", "x"), (None, "q", "x"), (1, "Ab", "x")]


def test_exact_groups(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, kept string")
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in duplicate_groups(docs.drop("kept")).collect())
    assert found == Counter([
        (4, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True), (7, 6, 3, False), (6, 6, 3, True), (6, 6, 3, False),
        (None, None, 1, True), (1, 1, 1, True),
    ])
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect()) == Counter([3, 6, None, 1])
    assert duplicate_groups(docs.limit(0)).count() == 0


def test_phrases_and_fingerprints(spark):
    text = "abracadabra abracadabra, " * 9
    seen, start, phrases = set(), 0, []
    for end in range(1, len(text) + 1):
        if text[start:end] not in seen:
            phrases.append(text[start:end].encode())
            seen.add(text[start:end])
            start = end
    assert parse(text.encode(), set())[1] == phrases
    assert likeness(fingerprint(text), fingerprint(text)) == 1 and likeness(fingerprint(""), fingerprint(text)) == 0
    rows = [(5, text), (1, None), (9, "completely different words 0123456789"), (9, "é"), (None, text)]
    found = {(r.doc_id, r.n_chars): r for r in compare_with_edited(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == 5 and found[5, len(text)].fingerprint == found[None, len(text)].fingerprint == fingerprint(text).tobytes().hex()
    assert found[1, 0].near_edited == 1 and 0.3 < found[5, len(text)].near_edited < 1 and found[5, len(text)].near_next < 0.2


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><a href='>'>Menu {0}</a></nav>"
        "<div class='ad-box'>Buy {0}</div><article><h1>Title {0}</h1><p>One&nbsp;two &amp;amp; <b>th</b>ree {0}<p>Four<br>five"
        "<div class=share>Share</div><section id=comments>First! {0}</section></article><p>Same notice</p><footer>&copy;</footer>"
    )
    rows = [(i, "http://h.example/%d" % i, page.format(i)) for i in range(4)] + [(8, None, None), (9, "x", "plain &lt;text"), (9, "x", "")]
    texts = Counter((r.page_id, r.text) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert texts == Counter([(i, f"Title {i} One two &amp; three {i} Four five") for i in range(4)] + [(8, ""), (9, "plain <text"), (9, "")])


def texts_of_pages(spark, pages):
    rows = [(i, "http://h.example/%d" % i, page) for i, page in enumerate(pages)]
    return [r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_constant_text_leaves_others_on_its_path(spark):
    page = (
        "<article><h1>Title {0}</h1><p>Body {0}</p><ul><li>Item {0}</ul><h2>Summary</h2><p>More {0}<h2>Part {0}</h2>"
        "<div><header>Head {0}</header></div><p>Thanks for reading.</p></article>"
    )
    expected = [f"Title {i} Body {i} Item {i} More {i} Part {i} Head {i}" for i in range(4)]
    assert texts_of_pages(spark, [page.format(i) for i in range(4)]) == expected


def test_deeply_nested_pages(spark):
    page = "<div class=box>" * 5000 + "<nav>Menu</nav><article><h1>Title {0}</h1>" + "<div>" * 3000 + "<p>One <b>two</b>.</p>" + "</div>" * 3000
    page += "<p>Last</p></article><aside>Advert</aside>" + "</div>" * 5000
    assert texts_of_pages(spark, [page.format(i) for i in range(4)]) == [f"Title {i} One two. Last" for i in range(4)]


def test_copies_of_a_page_are_no_template(spark):
    other = "<article><h1>Title {0}</h1><p>Body {0}</p></article><footer>{0}</footer>"
    copied = "<article><h1>Own</h1><p>Text</p><table><tr><td>Only here</table></article><footer>{0}</footer>"
    texts = texts_of_pages(spark, [*(other.format(i) for i in range(4)), *(copied.format(i) for i in range(5))])
    assert texts == [f"Title {i} Body {i}" for i in range(4)] + ["Own Text Only here"] * 5


@pytest.mark.parametrize("page", [
    "<body class='single no-sidebar'><p>Text</p>", "<body class=sidebar><p>Text</p>", "<div class='content with-sidebar'><p>Text</p></div>",
    "<div class=widget><article class=sponsor><p>Text</p></article></div><div class=comments><article>First!</article></div>",
    "<div id=site-footer>Imprint</div><p>Text</p><div class='x ad-box'>Buy</div><div class=related-posts>More</div>",
])
def test_names_of_page_parts(page):
    assert main_text(page) == "Text"


def test_toxicity_on_held_out_documents(spark):
    # made-up words stand for insults
    rows = [(i, " ".join(f"w{(i * k) % 97}" for k in range(2, 90)) + (" grobnik!" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(900, None)], "doc_id long, toxic int")
    held = docs.filter(toxicity.is_held_out(docs.doc_id))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(held, toxicity.train(docs, labels)).collect()}
    right = sum((s >= 0.7) == (i % 4 == 0) for i, s in scores.items() if i is not None and i < 400)
    assert right >= 0.95 * len(scores) and all(0 <= s <= 1 for s in scores.values())
    kept = toxicity.drop_toxic(docs, labels.limit(0))
    assert kept.count() == docs.count() and kept.columns == docs.columns


def test_language_model_sums(spark):
    words = "the cat sat on the mat and the dog lay by the door of the house".split()
    rows = [(i, " ".join(words[(i * k) % 15] for k in range(1, 30))) for i in range(40)] + [(50, None), (51, "Unseen THE"), (51, "Unseen THE")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    train = docs.filter("doc_id < 45")
    counts = Counter(w for i, t in rows if i < 45 for w in [*t.split(), None])
    tokens, kinds = sum(counts.values()), len(counts)
    model = language_model.train(train)
    found = language_model.text_scores(docs, model).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        own = [*re.findall(r"\S+", (texts[r.doc_id] or "").lower()), None]
        base = sum(math.log10((counts[w] + 0.1) / (tokens + 0.1 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own)) and r.base_score == pytest.approx(base)
        assert r.score < 0
    # every word after one context, and an unseen one, share a probability of 1
    after = [(i, f"the {w or ''}") for i, w in enumerate(sorted(filter(None, counts)))]
    start = language_model.text_scores(spark.createDataFrame([(0, "the")], "doc_id long, text string"), model).first().score
    assert start < 0 and language_model.text_scores(spark.createDataFrame(after, "doc_id long, text string"), model).count() == len(after)


def test_language_model_learns_rare_contexts(spark):
    # made-up texts: "quince" is far below a hundredth of all words; "jelly" and "plum" are equally common
    filler = " ".join(f"w{k}" for k in range(60))
    rows = [(i, f"{filler} quince jelly {filler} fresh plum {filler}") for i in range(30)]
    model = language_model.train(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = spark.createDataFrame([(0, "quince jelly"), (1, "quince plum"), (2, "w7 jelly"), (3, "w7 plum")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in language_model.text_scores(texts, model).collect()}
    assert score[0] > score[1] + 1 and score[2] == pytest.approx(score[3])


def test_language_model_scores_every_pair(spark):
    rows = [(i, " ".join(f"w{(i * k * k + k) % (7 + i)}" for k in range(40))) for i in range(30)]
    pairs = Counter(p for _, t in rows for p in zip([None, *t.split()], [*t.split(), None]))
    d, strength = language_model.DISCOUNT, language_model.STRENGTH
    model = language_model.train(spark.createDataFrame(rows, "doc_id long, text string"))
    total = Counter(w for _, w in pairs.elements())
    names = sorted(w for w in total if w)
    hashes = word_hashes(pa.record_batch({"text": [" ".join(names)]}))[0].view(np.int64).tolist()
    name = dict(zip(hashes, names)) | {int(language_model.END): None}
    seated = model.seated.collect()
    own = {(name[r.before], name[r.word]): r.seats for r in seated}
    assert {(name[r.before], name[r.word]): r.n for r in seated} == pairs and all(1 <= own[p] <= n for p, n in pairs.items())
    sent, tables, opened = ({name[r.word]: r[c] for r in model.parents.collect()} for c in ("customers", "seats", "opened"))
    for w in total:
        assert opened[w] == pytest.approx(sum(n for p, n in own.items() if p[0] == w))
        assert sum(p[1] == w for p in pairs) <= sent[w] <= total[w] and 1 <= tables[w] <= sent[w]
    opened, sent = Counter(opened), Counter(sent)
    new = (strength + d * sum(tables.values())) / (len(total) + 1)

    def chance(before, word):
        parent = (sent[word] - d * tables.get(word, 0) + new) / (strength + sum(sent.values()))
        return (pairs[before, word] - d * own.get((before, word), 0) + (strength + d * opened[before]) * parent) / (strength + total[before])

    assert all(sum(chance(w, x) for x in [*total, "unseen"]) == pytest.approx(1) for w in [*total, "unseen"])
    texts = dict([*rows, (90, "w1 unseen w2 w2"), (91, "")])
    for r in language_model.text_scores(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model).collect():
        words = texts[r.doc_id].split()
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip([None, *words], [*words, None])))


@pytest.mark.parametrize("customers, chance, others", [(2, 0.05, 10), (9, 0.3, 12), (40, 0.02, 60), (90, 0.2, 20), (700, 0.01, 900)])
def test_tables_of_seated_customers(customers, chance, others):
    # weights of all table counts, by adding one customer after the other; independent of any sampling
    d, strength = language_model.DISCOUNT, language_model.STRENGTH
    ways = np.zeros(customers + 1)
    ways[1] = 1
    for seated in range(1, customers):
        ways = np.append(0, ways[:-1]) + np.maximum(seated - d * np.arange(customers + 1), 0) * ways
        ways /= ways.max()
    logs = np.cumsum([0, *(math.log(chance * (strength + d * (others + t))) for t in range(customers))])
    logs = np.log(np.maximum(ways, 1e-300)) + logs
    weights = np.where(ways > 0, np.exp(np.minimum(logs - logs[ways > 0].max(), 0)), 0)
    mean = (weights * np.arange(customers + 1)).sum() / weights.sum()
    cells = [np.full(3000, x) for x in (customers, chance, others)]
    found, last = language_model.sample_tables(*cells, np.random.default_rng(5))
    assert found.mean() == pytest.approx(mean, rel=0.05) and last.mean() == pytest.approx(mean, rel=0.05)
    assert last.min() >= 1 and last.max() <= customers and len(set(last)) > 1


def test_seatings_depend_on_the_whole_corpus(spark):
    # made-up texts: "b" follows "a" twice in both, but in the second corpus it is common elsewhere too
    once = [(0, "a b"), (1, "a b"), *((i, f"x{i} y{i}") for i in range(2, 300))]
    often = [(0, "a b"), (1, "a b"), *((i, f"x{i} b") for i in range(2, 300))]
    a, b = word_hashes(pa.record_batch({"text": ["a b"]}))[0].view(np.int64).tolist()
    sent = []
    for rows in (once, often):
        parents = language_model.train(spark.createDataFrame(rows, "doc_id long, text string")).parents
        sent.append({r.word: r.customers for r in parents.collect()}[b])
    assert 1 <= sent[0] <= 2 and 299 <= sent[1] <= 300
