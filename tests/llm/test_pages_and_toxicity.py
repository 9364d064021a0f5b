"""Articles of made-up pages, and toxicity on held-out labels."""

import numpy as np
import pyarrow as pa

from payloom.llm import main_text
from payloom.llm.main_text import extract_main_text
from payloom.llm.toxicity import Grammar, _prior, fit_grammar, score_toxicity
from payloom.llm.words import ALPHANUMERIC, Texts


def test_articles(spark):
    page = (
        '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">menu</a></li></ul></nav>'
        '<div class="ad">buy this now</div><article><h1>Head &amp; line</h1><p>One <b>two</b>\n three &lt;b&gt;</p>'
        '<div class="ad">more to buy</div><p>Last words here</article><footer>&copy; us</footer></body>'
    )
    rows = [(1, page, "x"), (1, page, "x"), (2, None, "x"), (3, "", None), (4, "plain text only", "x")]
    found = [(r.page_id, r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, n_chars string"), ["page_id"]).collect()]
    article = "Head & line\nOne two three <b>\nLast words here"
    assert sorted(found) == sorted([(1, article, len(article))] * 2 + [(2, "", 0), (3, "", 0), (4, "plain text only", 15)])


def test_names_of_small_sites_keep_their_weights(spark, monkeypatch):
    monkeypatch.setattr(main_text, "MOST_NAMES", 2)
    story, links = "The story of the day has many words. " * 9, "Home News Contact " * 4
    rows = [(i, f'<article id="post{i}"><p>{story}</p></article>') for i in range(20)]
    rows += [(20, f'<div class="zlinks">{links}</div><article><p>{story}</p></article>'), (21, f'<div class="zlinks">{links}</div><p>{story}</p>'), (22, None)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found == {i: story.strip() for i in range(22)} | {22: ""}


def test_toxicity_of_held_out_documents(spark, sf0001):
    folder = sf0001.replace("sf0.001", "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    scored = score_toxicity(docs.filter("doc_id % 4 = 2"), fit_grammar(docs.filter("doc_id % 4 <> 2"))).filter("toxic is not null").collect()
    toxic = [r.score >= 0.3 for r in scored if r.toxic]
    clean = [r.score >= 0.3 for r in scored if not r.toxic]
    assert sum(toxic) >= 0.8 * len(toxic) and sum(clean) <= 0.02 * len(clean)
    odd = score_toxicity(spark.createDataFrame([(None,), ("",)], "text string"), fit_grammar(docs.limit(0))).collect()
    assert [r.score for r in odd] == [0.0, 0.0]


def test_elements_without_end_tags():
    weights = main_text.Weights.of({})
    assert main_text.extract('<article><p class="promo">Buy now<p>The story goes on here<ul><li class="ad">Offer<li>A point</ul></article>', weights) == "The story goes on here\nA point"
    assert main_text.extract('<div class="content"><h1 class="title">Headline</h1><p>The story</p></div>', weights) == "Headline\nThe story"
    table = '<div class="content"><table><tr><td class="ad">Offer<td>One<tr><td>Two<table><tr><td>Inner</table>Three</table></div>'
    assert main_text.extract(table, weights) == "One\nTwo\nInner\nThree"


def test_clauses_are_read_in_order():
    texts = ["The stupid printer jammed.", "You are an idiot.", "You aren't an idiot.", "You idiot, not again.", "She said you are an idiot.", "I will kill the process.", "I will kill you."]
    printer, insult, negated, late, reported, process, threat = Grammar(np.zeros(0, np.uint64), _prior()).score(Texts(pa.array(texts), ALPHANUMERIC, lower=True))
    assert printer < 0.3 and negated < 0.3 and process == 0
    assert insult == late == threat > 0.7 and printer < reported < insult
