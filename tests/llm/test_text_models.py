"""Toxicity, the language model, chats and pages on small made-up texts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spinlog.llm import chat, html_text, katz, toxicity

WORDS = "the river runs past old mills where people bake bread and sell warm rolls on market days before noon bells ring".split()
INSULTS = ["blockhead", "nitwit", "dumbo", "meathead"]


def sentences(count, seed=1):
    """Made-up sentences, every fourth with an insult."""
    draw = random.Random(seed)
    for n in range(count):
        words = [draw.choice(WORDS) + draw.choice(["", "s", "ing", "er"]) for _ in range(draw.randint(4, 30))]
        if n % 4 == 0:
            words[draw.randrange(len(words))] = draw.choice(INSULTS)
        yield n, " ".join(words), int(n % 4 == 0)


def test_toxicity_learns_insults_and_tolerates_stretched_ones(spark):
    rows = spark.createDataFrame(list(sentences(800)), "doc_id long, text string, toxic int")
    machine = toxicity.learn_toxicity(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    tests = [t for _, t, _ in sentences(200, seed=2)] + ["you n-i-t-w-i-t", "you b l o c k h e a d", "a blockxhead", "meeathead", None, "", "!?"]
    frame = spark.createDataFrame(list(enumerate(tests)), "n long, t string")
    found = {r.n: r.s for r in frame.select("n", toxicity.toxicity(F.col("t"), machine).alias("s")).collect()}
    truth = [n % 4 == 0 for n in range(200)] + [True] * 4 + [False] * 3
    assert [found[n] >= toxicity.TOXIC for n in range(len(tests))] == truth


def test_an_insult_may_share_its_stem_with_clean_words():
    # Made-up insults: clean words hold every run of six letters in them.
    insults = ["achlichau", "achlichpf", "achlichein"]
    stems = ["achlich", "achlichap", "achlichpo", "achlicheis", "blichau", "blichpf", "blichein", "chlichei"]
    plain = sorted({w + end for w in WORDS for end in ("", "s", "ing", "er")})
    words = [*insults, *stems, *plain]
    toxic = np.array([12] * len(insults) + [1] * len(stems) + [10] * len(plain))
    clean = np.array([0] * len(insults) + [5] * len(stems) + [90] * len(plain))
    score = toxicity.train_machine(words, toxic, clean).scorer()
    found = 1 / (1 + np.exp(-3 * score(words))) >= toxicity.TOXIC
    assert found.tolist() == [True] * 3 + [False] * (len(words) - 3)


def test_toxicity_without_labels_calls_nothing_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    machine = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(toxicity.toxicity(F.col("text"), machine)).first()[0] < toxicity.TOXIC


def brute_scores(texts, held):
    """Katz backoff bigrams with plain dictionaries."""
    runs = [[*(t or "").lower().split(), None] for t in texts]
    one, two = Counter(), Counter()
    for words, out in zip(runs, held, strict=True):
        if not out:
            one.update(words)
            two.update(zip([None, *words[:-1]], words, strict=True))
    kept = [katz.discounts(katz.count_classes(np.array(list(c.values()) or [0]))) for c in (one, two)]
    share = lambda which, count: kept[which][min(count, katz.CLASSES + 1)]
    total = sum(one.values())
    unknown = 1 - sum(share(0, c) * c for c in one.values()) / max(1, total)
    chance = lambda w: share(0, one[w]) * one[w] / total if w in one else unknown
    mass, seen = defaultdict(float), defaultdict(float)
    for (h, w), c in two.items():
        mass[h] += share(1, c) * c / one[h]
        seen[h] += chance(w)
    back = {h: (1 - mass[h]) / (1 - seen[h]) for h in mass}
    given_ = lambda h, w: share(1, two[h, w]) * two[h, w] / one[h] if (h, w) in two else back.get(h, 1) * chance(w)
    for h in [*one, "unheard"]:
        assert math.isclose(sum(given_(h, w) for w in one) + given_(h, "unheard of"), 1, rel_tol=1e-9)
    return [sum(math.log10(given_(h, w)) for h, w in zip([None, *words[:-1]], words, strict=True)) for words in runs]


@pytest.mark.parametrize("tokens_of_a_slice", [3_000_000, 300])
def test_katz_scores_equal_those_of_dictionaries(spark, monkeypatch, tokens_of_a_slice):
    monkeypatch.setattr(katz, "SLICE_TOKENS", tokens_of_a_slice)
    texts = [t for _, t, _ in sentences(150)] + [None, "", "unseen words only", "THE River"]
    held = [n % 5 == 2 for n in range(len(texts))]
    rows = spark.createDataFrame([(n, t, h) for n, (t, h) in enumerate(zip(texts, held, strict=True))], "doc_id long, text string, h boolean")
    found = {r.doc_id: r for r in katz.score_texts(rows, "doc_id", "text", F.col("h")).collect()}
    assert len(found) == len(texts)
    for n, score in enumerate(brute_scores(texts, held)):
        assert math.isclose(found[n].score, score, rel_tol=1e-9, abs_tol=1e-9)
        assert found[n].n_tokens == len((texts[n] or "").split()) + 1


def test_katz_of_nothing(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert katz.score_texts(rows, "doc_id", "text", F.lit(False)).count() == 0


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", 'odd"]\\']), st.lists(st.sampled_from(["[INST]", "[/INST] ", "</s>", "<s>", "[ROLE", "[/ROLE]", "\\", "[", "<", "\n", "a", " ", "/INST]"])).map("".join))))
def test_any_conversation_parses_back(turns):
    rendered = "".join(chat.render(role, text) for role, text in turns)
    assert [(role, text) for role, text, _, _ in chat.parse(rendered)] == turns


def test_turns_are_ordered_and_losses_cover_assistants(spark):
    turns = [(1, 2, "assistant", "b</s>"), (1, 1, "user", "a"), (2, 1, None, None), (1, 3, "assistant", None)]
    found = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    mine = [r for r in found if r.conv_id == 1]
    assert [r.rendered[:3] for r in mine] == ["[IN", "<s>", "<s>"]
    assert [chat.unescape(r.rendered[r.loss_start : r.loss_start + r.loss_length]) for r in mine] == ["", "b</s>", ""]


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu</a><li><a href="/b">More</a></ul></nav>
<div class="cookie-banner">We keep some cookies here.</div>
<article><h1>Title &amp; subtitle</h1><p>First <b>para</b>graph,
  over lines.<p>Second &eacute; paragraph of the article, with a few more words in it.<aside>Read this as well</aside>
<section class="comments"><h3>Comments</h3><div class="comment"><p>I do not agree with this article at all.</p></div></section></article>
<form><label>Your mail</label><button>Subscribe</button></form><footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page(spark):
    texts = [" ".join(t.split()) for _, t, _ in sentences(80)]
    line = " ".join(WORDS)
    formula = f"<article><p>{line} <math><mi>x</mi><mo>=</mo><mn>2</mn></math> {line}.</p></article>"
    unclosed = f"<!doctype html><head><title>t</title><article><p>{line}.</p></article>"
    pages = [PAGE, None, "", "<p>only", "<article><p>" + line + "</p></article>" * 2, formula, unclosed]
    training = [f"<article>{''.join(f'<p>{t}.</p>' for t in texts)}</article>"]
    model = html_text.learn_layouts(spark.createDataFrame([(p,) for p in training], "html string"))
    frame = spark.createDataFrame(list(enumerate(pages)), "n long, html string")
    found = {r.n: r.t for r in frame.select("n", html_text.main_text(F.col("html"), model).alias("t")).collect()}
    assert found[0] == "Title & subtitle\nFirst paragraph, over lines.\nSecond é paragraph of the article, with a few more words in it."
    assert found[1] == found[2] == ""
    assert found[4] == line
    assert found[5] == f"{line} x=2 {line}."
    assert found[6] == f"{line}."
