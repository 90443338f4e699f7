"""Models are tested by what they say about texts they have not seen."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse.llm.html_content import main_text, train
from adpulse.llm.language import SuffixAutomaton, name_languages, phrases
from adpulse.llm.quality_model import learn_quality, quality, trust
from adpulse.llm.toxicity import learn_toxicity, shared_table, toxicity


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=8), min_size=1, max_size=6), st.text("abcd", min_size=1, max_size=12))
def test_phrases_are_the_longest_known_parts(words, text):
    count = at = 0
    while at < len(text):
        to = at + 1
        while to < len(text) and any(text[at : to + 1] in w for w in words):
            to += 1
        count, at = count + 1, to
    assert phrases(text, SuffixAutomaton(words).next) == count


def test_languages_without_blanks(documents):
    """Sentences made up from words of each language; no sentence is learned as a whole."""
    draw = random.Random(5)
    parts = {
        "zh": "我们 今天 学习 中文 天气 很好 他们 去 北京 的 图书馆 看书 老师 喜欢 喝茶 明天 可能 下雨".split(),
        "ja": "私は 今日 東京 へ 行きます 日本語 を 勉強 しました 天気 が いい です 先生 の 本 明日 雨 でしょう".split(),
        "th": "วันนี้ อากาศ ดี มาก เรา ไป โรงเรียน ครู ชอบ อ่าน หนังสือ พรุ่งนี้ ฝน จะ ตก ที่ กรุงเทพ".split(),
        "en": [f"{w} " for w in "today we learn the weather is nice they went to a library teacher likes tea tomorrow it may rain".split()],
    }

    def text(lang):
        return "".join(draw.choices(parts[lang], k=60))

    langs = sorted(parts) * 10
    named = name_languages(documents([text(x) for x in langs]), documents([text(x) for x in langs], langs))
    assert [r.lang_pred for r in named.orderBy("doc_id").collect()] == langs


def test_languages(documents):
    draw = random.Random(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ter", "ros", "vel"], "cc": ["шу", "га", "ло"]}

    def text(lang):
        return " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 4))) for _ in range(30))

    langs = [draw.choice(list(parts)) for _ in range(60)]
    learned = documents([text(x) for x in langs], langs)
    wanted = [draw.choice(list(parts)) for _ in range(40)]
    texts = [text(x) for x in wanted] + [None, "", "12 _ 34!", text("aa").upper()]
    rows = {r.doc_id: r for r in name_languages(documents(texts), learned).collect()}
    assert [rows[i].lang_pred for i in range(44)] == wanted + ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in name_languages(documents(texts), documents([])).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark, documents, prose):
    draw = random.Random(4)
    insults = ["zorgface", "zorgfaces", "blunkhead", "blunkheads"]  # made up for the test

    def text(toxic):
        words = prose(80).split()
        for _ in range(3 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(insults))
        return " ".join(words)

    marks = [int(i % 4 == 0) for i in range(200)]
    docs = documents([text(m) for m in marks])
    labels = spark.createDataFrame([(i, m) for i, m in enumerate(marks)] + [(None, 1), (10**9, 1), (3, None)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    new = documents([text(1) for _ in range(20)] + [text(0) for _ in range(20)] + ["you zorgfacer", None, ""])
    scores = [r[0] for r in new.select(toxicity(new, model)).collect()]
    assert all(s >= 0.7 for s in scores[:20])
    assert all(s < 0.7 for s in scores[20:40] + scores[41:])
    assert learn_toxicity(docs, labels.filter("toxic = 0")) is None
    assert [r[0] for r in new.limit(1).select(toxicity(new, None)).collect()] == [0.0]


def test_toxic_expressions_of_ordinary_words(spark, documents, prose):
    draw = random.Random(6)

    def text(toxic):
        words = prose(60).split()
        for _ in range(2):  # made up for the test: the same words, together or apart
            for part in ["eat my hat"] if toxic else ["eat", "my", "hat"]:
                words.insert(draw.randrange(len(words)), part)
        return " ".join(words)

    marks = [int(i % 4 == 0) for i in range(400)]
    model = learn_toxicity(documents([text(m) for m in marks]), spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int"))
    new = documents([text(1) for _ in range(20)] + [text(0) for _ in range(20)])
    scores = [r[0] for r in new.select(toxicity(new, model)).collect()]
    assert min(scores[:20]) >= 0.7 > max(scores[20:])


def test_tables_keep_every_row(spark):
    rows = spark.range(-500, 500).selectExpr("id * 7919 as key", "id as figure")
    for block_rows in (64, 400, 5000):
        table = shared_table(rows, block_rows)
        found, known = table.look_up(np.array([i * 7919 for i in range(-500, 501)]).view(np.uint64))
        assert found[:, 0].tolist() == [*range(-500, 500), 0] and known.tolist() == [True] * 1000 + [False]


def test_trust_finds_unreliable_rules():
    draw = np.random.default_rng(5)
    good = draw.random(5000) < 0.8
    rates = np.array([[0.1, 0.1, 0.3, 0.5], [0.99, 0.98, 0.97, 0.5]])
    votes = (draw.random((5000, 4)) < rates[good.astype(int)]).astype(int)
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found, learned = trust(patterns, counts)
    assert ((found[back.ravel()] > 0.5) == good).mean() > 0.97
    assert np.abs(learned - rates).max() < 0.12


def test_quality_without_labels(documents, prose):
    def noise(k):
        words = prose(60).split()
        return [" ".join(f"{w}%%%" for w in words), " ".join(f"{w.upper()}!!" for w in words), " ".join(words[:1] * 80)][k % 3]

    docs = documents([noise(i) if i % 5 == 0 else prose(60 + i) for i in range(300)])
    model = learn_quality(docs)
    new = documents([prose(70) for _ in range(20)] + [noise(i) for i in range(12)] + [None, "  "])
    scores = [r[0] for r in new.select(quality(new, model)).collect()]
    assert all(s >= 0.5 for s in scores[:20])
    assert all(s < 0.5 for s in scores[20:])
    assert learn_quality(documents([])) is None


PARAGRAPH = "Walkers found the old path again after the snow had gone, and the hut at the top is open every day from May. "


def test_main_text_of_an_unseen_page():
    model = train()
    page = f"""<!DOCTYPE html><html><head><title>Path</title><style>p>a{{}}</style></head><body>
    <div class="top-menu"><ul><li><a href="/a">Home</a><li><a href="/b">Map</a></ul></div>
    <article><h1>The &quot;old&quot; path</h1><p>{PARAGRAPH * 2}<p>Caf&eacute; &amp;\n\n  <i>hut</i> &#233;
    <script>var t = "</p>";</script><div class="advert"><p>{PARAGRAPH}</p></div><ul><li>{PARAGRAPH}</li></ul></article>
    <aside class="sidebar"><p>{PARAGRAPH}</p></aside><section class="comments"><div class="comment"><p>{PARAGRAPH}</p></div></section>
    <form><p>{PARAGRAPH}</p></form><footer>&copy; Path</footer></body></html>"""
    assert main_text(page, model).split("\n") == ['The "old" path', (PARAGRAPH * 2).strip(), "Café & hut é", PARAGRAPH.strip()]
    for odd in ("", "   ", "<", "<p", "</div></p>", "<!-- never closed", "<script>x"):
        assert "never" not in main_text(odd, model)


def test_text_after_drawings_and_around_formulas_stays():
    model = train()
    middle = [
        '<svg class="icon" width="9"/>', "<svg/>", '<svg><path d="M0"/><text>drawn</text></svg>', "<math/>", "<title-card></title-card>", "<object-list></object-list>",
    ]
    for inline in middle:
        text = main_text(f"<body><article><p>{PARAGRAPH}</p>{inline}<p>{PARAGRAPH}</p></article></body>", model)
        assert text.split("\n") == [PARAGRAPH.strip()] * 2, inline
    formula = "<math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><mspace/></math>"
    assert main_text(f"<body><article><p>{PARAGRAPH}Here {formula} holds.</p></article></body>", model) == f"{PARAGRAPH}Here x = 1 2 holds."


def test_deep_pages_do_not_fail():
    text = main_text("<div>" * 5000 + f"<p>{PARAGRAPH}" + "</div>" * 5000, train())
    assert text in ("", PARAGRAPH.strip())
