"""Quality and toxicity scores on held-out texts, and page extraction.

All texts, labels and pages are made up for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from postwright.llm.extraction import extract_pages, main_text
from postwright.llm.labelled import held_out, training_texts
from postwright.llm.quality import AttentionModel, bags, passage_shape, passages, quality_scorer
from postwright.llm.toxicity import IDENTITY_TERMS, toxicity_scorer, without_toxic


def words(random, n, start=0):
    return [f"{'bcdfg'[i % 5]}{'aeiou'[i // 5 % 5]}{'lmnrs'[i // 25 % 5]}{i}" for i in random.integers(start, start + 400, n)]


def scored(df, scorer):
    return {r.doc_id: r.score for r in df.select("doc_id", scorer(F.col("text")).alias("score")).collect()}


def accuracy(df, labels, scores, at):
    rows = df.join(labels, "doc_id").where(held_out(F.col("doc_id"))).collect()
    assert len(rows) > 50
    return sum((scores[r.doc_id] >= at) == r.label for r in rows) / len(rows)


@pytest.fixture(scope="module")
def toxic(spark):
    random = np.random.default_rng(1)
    insults = ["moronic", "vilest", "grubby", "morons"]
    texts, labels = [], []
    for i in range(600):
        w, bad = words(random, 60), i % 4 == 0
        if bad:
            for at in random.integers(0, 60, 4):
                w[at] = insults[int(random.integers(0, 4))]
        if bad and i % 8 == 0:  # toxic texts mention one group more often
            w[3] = "muslim"
        texts.append((i, " ".join(w), 7))
        labels.append((i, int(bad)))
    odd = [(1000, None, 7), (1001, "", 7), (None, "ba la", 7), (1002, "moronic " * 5000, 7)]
    mentions = [(2000 + i, f"ba la re {t.decode()} so", 7) for i, t in enumerate(IDENTITY_TERMS)]
    df = spark.createDataFrame(texts + odd + mentions, "doc_id bigint, text string, score int")
    return df, spark.createDataFrame([*labels, (5, None), (None, 1)], "doc_id bigint, label int")


def test_toxicity_on_held_out_texts(toxic):
    df, labels = toxic
    scores = scored(df, toxicity_scorer(df, labels, label="label"))
    assert accuracy(df, labels, scores, 0.5) > 0.95
    assert scores[1000] == scores[1001] < 0.5 < scores[1002]


def test_mentioning_a_group_is_not_toxic(toxic):
    df, labels = toxic
    scores = scored(df, toxicity_scorer(df, labels, label="label"))
    mentions = [s for k, s in scores.items() if k and k >= 2000]
    assert max(mentions) < 0.5 and max(mentions) - min(mentions) < 0.2


def test_filter_keeps_columns_and_clean_texts(toxic):
    df, labels = toxic
    kept = without_toxic(df, labels, label="label")
    assert kept.columns == df.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {None, 1000, 1001} <= ids and 1002 not in ids


def test_held_out_labels_are_never_read(toxic, spark):
    df, labels = toxic
    flipped = labels.withColumn("label", F.when(held_out(F.col("doc_id")), 1 - F.col("label")).otherwise(F.col("label")))
    assert training_texts(df, labels, "label", 1000) == training_texts(df, flipped, "label", 1000)
    assert training_texts(df, labels, "label", 10).num_rows == 20


def test_without_labels_every_score_is_even(toxic):
    df, labels = toxic
    assert set(scored(df.limit(5), toxicity_scorer(df, labels.limit(0), label="label")).values()) == {0.5}


def test_quality_finds_the_bad_passage_of_a_long_text(spark):
    random = np.random.default_rng(2)
    texts, labels = [], []
    for i in range(500):
        good = i % 3 > 0
        parts = [" ".join(words(random, 90)).capitalize() + "." for _ in range(int(random.integers(1, 6)))]
        if not good:
            junk = " ".join(["same"] * 120) if i % 2 else " | ".join(words(random, 90))
            parts.insert(int(random.integers(0, len(parts) + 1)), junk)
        texts.append((i, "\n".join(parts)))
        labels.append((i, int(good)))
    df = spark.createDataFrame([*texts, (900, None), (901, ""), (902, "x" * 50_000)], "doc_id bigint, text string")
    known = spark.createDataFrame(labels, "doc_id bigint, label int")
    scores = scored(df, quality_scorer(df, known, label="label"))
    assert accuracy(df, known, scores, 0.5) > 0.9
    assert scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values())
    assert scored(df.limit(0), quality_scorer(df, known.limit(0), label="label")) == {}


def test_passages_hold_the_whole_text():
    text = b" ".join(b"word%d" % i for i in range(2000))
    cut = passages(text)
    assert b" ".join(cut) == text and len(cut) > 15
    assert passages(b"") == [b""]


def test_attention_gradient():
    random = np.random.default_rng(3)
    texts = [" ".join(words(random, int(n))).encode() for n in random.integers(1, 900, 12)]
    shapes, starts = bags(texts)
    labels = random.integers(0, 2, 12)
    model = AttentionModel(len(passage_shape(b"", 0)))
    model.mean, model.scale = shapes.mean(axis=0), shapes.std(axis=0) + 1e-6

    def loss():
        p = model.forward(shapes, starts)["score"]
        return -np.mean(np.log(np.where(labels == 1, p, 1 - p)))

    slopes = model.gradient(model.forward(shapes, starts), labels)
    for name, slope in slopes.items():
        weights = model.weights[name].reshape(-1)
        before = weights[0]
        weights[0] = before + 1e-5
        up = loss()
        weights[0] = before - 1e-5
        down = loss()
        weights[0] = before
        assert abs((up - down) / 2e-5 - slope.reshape(-1)[0]) < 1e-6, name


ARTICLE = """<html><body class="has-sidebar"><header class=top><a href=/>Site</a></header><div id="cookie-notice">We use cookies
on this site</div><main><article class="post post-12"><header><h1>Title &amp; more</h1></header><p>First   para&nbsp;text with
<a href=x>link</a> in it.<p>Second &lt;b&gt; para<br>line two</p><div class="ad-box">Buy</div><ul><li>one<li>two</ul>
<section class=comments><p>Nice post</p></section></article><aside>More</aside></main><script>var a = "</p>";</script>
<form><p>Sign up</p></form><footer>c</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text(ARTICLE, None) == "Title & more\n\nFirst para text with link in it.\n\nSecond <b> para line two\n\none\n\ntwo"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &eacute; text", "plain é text"), ("<p", ""), ("<div>a</b></div><p>b", "a\n\nb"), ("<!-- x", ""),
    ("a < b and c > d <3", "a < b and c > d <3"), ('<script>var a="</p>"', ""), ("<td>x<td>y", "x\n\ny"), ('<p title="a>b">c', "c"),
    ("<p>" * 3000 + "deep", "deep"), ("<div>" * 3000 + "deep", "deep"),
])
def test_odd_pages(page, text):
    assert main_text(page, None) == text


@pytest.mark.parametrize("page, text", [
    ('<div class="content has-sidebar"><article><p>Text</p></article><div class="sidebar">Side</div></div>', "Text"),
    ('<div class="elementor-widget-container"><h1>Head</h1><p>Text</p></div>', "Head\n\nText"),
    ('<body><form id="aspnetForm"><nav>Menu</nav><div><p>Text of the page</p></div><div class="footer">Foot</div></form></body>', "Text of the page"),
    ('<main><article><p>Text of the page</p></article><div id="comments"><ol><li class="comment"><article>Me too</article></ol></div></main>', "Text of the page"),
])
def test_wrappers_named_like_noise(page, text):
    assert main_text(page, None) == text


@pytest.mark.parametrize("page, text", [
    ('<div style="overflow: hidden"><p>Text</p></div><p>More</p>', "Text\n\nMore"), ("<p title='the hidden garden' lang=en>Text</p><p>More</p>", "Text\n\nMore"),
    ('<p data-x = "a class=ad b" id=x>Text</p><p>More</p>', "Text\n\nMore"), ('<p title="x"hidden>Text</p><p>More of it</p>', "More of it"),
    ("<p data-x=1 CLASS = 'big ad'>Text</p><p>More of it</p>", "More of it"), ("<p hidden=''>Text</p><p>More of it</p>", "More of it"),
])
def test_attributes_are_told_from_values(page, text):
    assert main_text(page, None) == text


@pytest.mark.parametrize("page, text", [
    ('<p>One <svg class="icon" /> two</p><p>three <svg/>four <svg><text>no</text></svg>five</p>', "One two\n\nthree four five"),
    ("<p>As <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='tex'>x=2</annotation></math> holds, <math/>so</p>", "As x=2 holds, so"),
])
def test_icons_and_formulas(page, text):
    assert main_text(page, None) == text


@pytest.mark.parametrize("part, text", [
    ('<h2 id="search-algorithms">Search</h2>', "Search"), ('<h3 id="social-policy">Policy</h3>', "Policy"), ('<h2 class="ad">Buy</h2>', ""),
    ('<section id="related-work"><h2>Related work</h2><p>Others did this.</p></section>', "Related work\n\nOthers did this."),
    ('<div id="related-stories"><ul><li><a href=x>One story</a><li><a href=y>Another</a></ul></div>', ""),
    ('<div class="related-posts"><p>See also this text</p></div>', ""), ('<div id="sidebar-left-2">Text at the side</div>', ""),
    ('<div class="main-nav">Menu</div>', ""), ('<div class="ad-banner-top">Buy this now</div>', ""), ('<p class="cookie_notice">We use some</p>', ""),
    ("<p>auto<wbr>mation<br>of it<img src=x>all</p>", "automation of it all"),
])
def test_names_that_may_be_subjects(part, text):
    assert main_text(f"<article><p>{LONG}</p>{part}<p>{LONG}</p></article>", None) == "\n\n".join(filter(None, [LONG, text, LONG]))


LONG = "A sentence of the article. " * 30 + "End."


@pytest.mark.parametrize("page, text", [
    (f"<body><h1>Head</h1><div class=post><p>Lead</p><div class=body>{LONG}</div></div></body>", f"Head\n\nLead\n\n{LONG}"),
    (f"<body><div class=top><h1>Head</h1></div><div><div><div><div>{LONG}</div></div></div></div></body>", f"Head\n\n{LONG}"),
    (f"<body><div class=post><div>Lead</div><div class=body>{LONG}</div></div><div class=box>Offers</div></body>", f"Lead\n\n{LONG}"),
    (f"<body><div class=all><div class=post>{LONG}</div><div><a href=x>More of this</a></div></div></body>", LONG),
    (f"<body><article><h1>Head</h1><div>{LONG}</div></article>Made by us</body>", f"Head\n\n{LONG}"),
])
def test_the_whole_article_is_extracted(page, text):
    assert main_text(page, None) == text


def test_pages_of_a_host_agree_on_the_container(spark):
    def page(body, promo):
        return f"<html><body><div class='text-{len(body)}'><h1>Head</h1><p>{body}</p></div><div class=box>{promo}</div></body></html>"

    long, short = "A sentence of the article. " * 20, "Brief news."
    rows = [(i, f"http://a.example/{i}", page(long + "x" * i, "Ask us about offers now."), "") for i in range(10)]
    rows += [(10, "http://A.example/10", page(short, "Ask us about offers now. " * 3), ""), (11, None, None, ""), (12, "no url", "<p>t", "")]
    rows.append(rows[0])
    out = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, host string")).collect()
    found = {r.page_id: r.text for r in out}
    assert len(out) == len(rows)
    assert found[10] == "Head\n\nBrief news." and found[11] == "" and found[12] == "t"
    assert extract_pages(spark.createDataFrame(rows[:1], "page_id bigint, url string, html string, host string").limit(0)).collect() == []
