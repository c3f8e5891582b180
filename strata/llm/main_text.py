"""Extracts a web page's main text with gradient-boosted trees over the nodes of its DOM.

The trees give each node a probability of belonging to the main text, from its tag, the words of
its attributes, its depth, its siblings, and the text and links in its subtree. Decoding then
labels all nodes at once: on the way from the root to a leaf, a page may enter the main text once
and leave it once, and of all such labellings the likeliest is taken. So nothing inside an advert
comes back, and an article isn't cut up by single doubtful nodes.

Pages carry no labels, so the trees learn from layouts built for the purpose: the text of a bounded
sample of pages is set anew into articles, menus, notices, forms, comments and so on. Pages in which
no tag or class word tells where the article is have trees of their own, learnt from such layouts;
they also read pages in which the others find nothing.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from html import escape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.dom import INLINE, Page
from strata.session import cut

TAG_GROUPS = [{"article", "main"}, {"nav", "menu"}, {"header"}, {"footer"}, {"aside", "dialog"},
              {"form", "button", "select", "fieldset", "input"}, {"p", "blockquote", "pre"},
              {"h1", "h2", "h3", "h4", "h5", "h6"}, {"ul", "ol", "li", "dl"},
              {"div", "section"}, {"a"}, INLINE, {"html", "body", "#root"}]
#: Words in class, id and role, by what they tell.
WORD_GROUPS = [
    "article content entry post story main text body blog page hentry".split(),
    """nav navigation navbar menu breadcrumb breadcrumbs tabs toolbar pagination pager links toc
    skip""".split(),
    "header masthead topbar banner logo top".split(),
    "footer foot copyright legal bottom imprint colophon".split(),
    "sidebar side aside widget related recommended popular trending more rail teaser".split(),
    """ad ads advert advertisement advertising sponsor sponsored promo promotion dfp adsense
    banner""".split(),
    """cookie cookies consent gdpr notice notification alert modal popup overlay dialog newsletter
    subscribe signup paywall""".split(),
    "comment comments reply replies respond disqus discussion thread commentlist".split(),
    "form search login register contact share social sharing buttons".split()]
#: The groups that tell of something other than the main text.
ASIDE = [*range(1, 6), *range(len(TAG_GROUPS) + 1, len(TAG_GROUPS) + len(WORD_GROUPS))]


def features(page: Page) -> np.ndarray:
    """A row for each node: own and inherited groups of tag and words, then sizes and places."""
    n = len(page.tags)
    own = np.zeros((n, len(TAG_GROUPS) + len(WORD_GROUPS)))
    above = np.zeros_like(own)
    length, links, marks, nodes = (np.zeros(n) for _ in range(4))
    begins, depth, nth, children = (np.zeros(n) for _ in range(4))
    so_far = 0
    first = np.full(n, -1.0)
    for node, text, _ in page.texts:
        size = len(text)
        length[node] += size
        marks[node] += text.count(".") + text.count(",")
        if first[node] < 0:
            first[node] = so_far
        so_far += size
    direct = np.log1p(length)
    for i in range(n):
        tag, words = page.tags[i], page.words[i]
        for k, group in enumerate(TAG_GROUPS):
            own[i, k] = tag in group
        if words:
            for k, group in enumerate(WORD_GROUPS, len(TAG_GROUPS)):
                own[i, k] = any(w in group for w in words)
        p = page.parents[i]
        if p >= 0:
            above[i] = np.maximum(above[p], own[p])
            depth[i] = depth[p] + 1
            nth[i] = children[p]
            children[p] += 1
        links[i] = length[i] * (tag == "a")
        nodes[i] = 1
    first[first < 0] = np.inf
    for i in range(n - 1, 0, -1):
        p = page.parents[i]
        if page.tags[i] == "a":
            links[i] = length[i]
        length[p] += length[i]
        links[p] += links[i]
        marks[p] += marks[i]
        nodes[p] += nodes[i]
        first[p] = min(first[p], first[i])
    begins = np.where(np.isfinite(first), first, so_far) / max(1, so_far)
    siblings = np.append(0, children[page.parents[1:]]) if n > 1 else np.zeros(n)
    return np.column_stack([
        own, above, np.maximum(own, above)[:, ASIDE].any(1), direct, np.log1p(length), length / max(1, so_far), links / np.maximum(1, length),
        np.log1p(length / nodes), marks / np.maximum(1, length) * 100, depth, begins,
        nth / np.maximum(1, siblings), np.log1p(siblings)])


def decode(parents: list[int], likely: np.ndarray) -> np.ndarray:
    """The likeliest labelling that enters the main text once and leaves it once on each path."""
    likely = np.clip(likely, 1e-4, 1 - 1e-4)
    out, main = np.log(1 - likely), np.log(likely)
    value = np.stack([out, main, out], 1)  # before, in and after the main text
    for i in range(len(parents) - 1, 0, -1):
        before, inside, after = value[i]
        value[parents[i]] += (max(before, inside), max(inside, after), after)
    state = np.zeros(len(parents), np.int64)
    state[0] = int(value[0, 1] > value[0, 0])
    for i in range(1, len(parents)):
        s = state[parents[i]]
        state[i] = s + int(s < 2 and value[i, s + 1] > value[i, s])
    return state == 1


class Trees:
    """Boosted regression trees as arrays, read from the description of a fitted Spark model."""

    LINE = re.compile(r"^\s*(If|Else|Predict)\b[^\d-]*(?:(\d+) (<=|>) )?(-?[\d.E-]+)?")

    def __init__(self, model):
        self.trees = []
        for weight, tree in zip(model.treeWeights, model.trees):
            nodes: list[list[float]] = []
            lines = iter(tree.toDebugString.splitlines()[1:])

            def read() -> int:
                kind, feature, _, value = self.LINE.match(next(lines)).groups()
                nodes.append([0, 0.0, -1, -1, 0.0])
                at = len(nodes) - 1
                if kind == "Predict":
                    nodes[at][4] = float(value) * weight
                else:
                    nodes[at][:2] = int(feature), float(value)
                    nodes[at][2] = read()
                    next(lines)
                    nodes[at][3] = read()
                return at

            read()
            self.trees.append(np.array(nodes))

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        margin, rows = np.zeros(len(x)), np.arange(len(x))
        for tree in self.trees:
            at = np.zeros(len(x), np.int64)
            while (open_ := tree[at, 2] >= 0).any():
                left = x[rows, tree[at, 0].astype(np.int64)] <= tree[at, 1]
                at = np.where(open_, np.where(left, tree[at, 2], tree[at, 3]).astype(np.int64), at)
            margin += tree[at, 4]
        return 1 / (1 + np.exp(-2 * margin))


class Reader(NamedTuple):
    """Trees for pages whose elements tell where the article is, and for plain pages."""

    telling: Trees
    plain: Trees

    def texts(self, pages: list[Page]) -> list[str]:
        """The main text of each page."""
        rows = [features(p) for p in pages]
        told = [x[:, [0, len(TAG_GROUPS)]].any() for x in rows]
        texts = [""] * len(pages)
        for trees in self:
            some = [i for i, text in enumerate(texts)
                    if not text and pages[i].texts and (told[i] or trees is self.plain)]
            if some:
                likely = trees.probabilities(np.concatenate([rows[i] for i in some]))
                edge = np.cumsum([len(rows[i]) for i in some])[:-1]
                for i, x in zip(some, np.split(likely, edge)):
                    texts[i] = pages[i].read(decode(pages[i].parents, x))
        return texts


ARTICLES = ["<article>", "<main>", '<div class="content">', '<div id="post-body">', "<article>",
            '<section class="entry story">', '<div class="article-text">', '<div role="main">']
#: Where the article of a plain page stands; their class words say nothing.
PLAIN_ARTICLES = ["<body>", "<body>", "<div>", "<div>", '<div class="row">', '<div id="k">',
                  '<section class="left">', "<center>"]
#: A menu that only its links give away.
PLAIN_MENU = '<div class="col">'
AROUND = {
    "links": ["<nav>", '<div class="menu">', '<ul class="navigation">', '<div id="breadcrumbs">',
              "<header>", '<div class="related-links">'],
    "short": ["<header>", '<div id="masthead">', "<footer>", '<div class="footer">', "<aside>",
              '<div class="ad">', '<div class="advert sponsored">', '<div id="ad-banner">',
              '<div class="cookie-notice">', '<div id="consent" role="dialog">', "<form>",
              '<div class="newsletter-signup">', '<div class="share social">', "<footer>",
              '<div class="ad">'],
    "long": ['<section class="comments">', '<div id="comments">', '<ol class="commentlist">',
             "<aside>", '<div class="sidebar">', '<div class="widget related">', "<footer>",
             '<div class="promo">', '<div class="comment-thread">']}


def build_layout(texts: list[str], rng: random.Random, plain: bool = False) -> str:
    """A page that sets texts into an article, marked by data-main, and what stands around it.

    In a plain page, nothing but its text tells the article.
    """
    some = lambda: escape(rng.choice(texts))
    end = lambda tag: f"</{re.match('<([a-z]+)', tag)[1]}>"

    def around() -> str:
        kind = rng.choices(["links", "short", "long"], [2, 3, 2])[0]
        tag = rng.choice(AROUND[kind])
        if plain and kind == "links" and rng.random() < 0.4:
            tag = PLAIN_MENU
        if kind == "links":
            body = "".join(f'<li><a href="/x">{some()[:rng.randint(2, 30)]}</a></li>'
                           for _ in range(rng.randint(2, 9)))
            body = body if tag.startswith("<ul") else f"<ul>{body}</ul>"
        elif kind == "short":
            body = some()[:rng.randint(5, 150)]
            body = rng.choice([body, f"<p>{body}</p>", f"{body} <a href='/y'>{some()[:12]}</a>"])
        else:
            body = "".join(f"<{t}>{some()}</{t}>" for t in rng.choices(["p", "p", "div", "h3"],
                                                                      k=rng.randint(1, 6)))
        return tag + body + end(tag)

    paragraphs = []
    bare = plain and rng.random() < 0.3
    for k in range(rng.choice([1, 1, 2, 4, 9])):
        if k and rng.random() < 0.35:
            paragraphs.append(around())
        text = some()[:rng.choice([3, 40, 10**6, 10**6])]
        if bare:
            paragraphs.append(f"{text}<br><br>")
            continue
        if plain and rng.random() < 0.4:
            paragraphs.append(rng.choice([f"<div>{text}</div>", f"<div><p>{text}</p></div>"]))
            continue
        paragraphs.append(rng.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>",
                                      f"<p><a href='/z'>{text}</a></p>",
                                      f"<ul><li>{text}</li><li>{some()[:60]}</li></ul>",
                                      f"<h2>{text[:50]}</h2>", f"<blockquote>{text}</blockquote>",
                                      f"<div>{text} <a href='/z'>{some()[:9]}</a> {text}</div>"]))
    tag = rng.choice(PLAIN_ARTICLES if plain else ARTICLES)
    title = f"<h1>{some()[:60]}</h1>" if rng.random() < 0.8 else ""
    if tag == "<body>":
        before, after = ("".join(around() for _ in range(rng.randint(0, 3))) for _ in range(2))
        return f"<html><body data-main>{before}{title}{''.join(paragraphs)}{after}</body></html>"
    article = tag.replace(">", " data-main>") + title + "".join(paragraphs) + end(tag)
    if rng.random() < 0.3:
        name = rng.choice(["wrapper", "outer" if plain else "page", "container"])
        article = f'<div class="{name}">{article}{around()}</div>'
    before, after = ("".join(around() for _ in range(rng.randint(0, 4))) for _ in range(2))
    return f"<html><head><title>x</title></head><body>{before}{article}{after}</body></html>"


def label_layout(html: str) -> tuple[Page, np.ndarray]:
    """The page and whether each node is main text: below data-main, but not in what is around."""
    names = {tag for tags in AROUND.values() for tag in tags} | {PLAIN_MENU}
    marked = re.sub(r"<[a-z]+[^<>]* data-main>", lambda m: m[0].replace(
        " data-main>", ' class="xxmain">' if "class=" not in m[0] else ">").replace(
        'class="', 'class="xxmain ', 1), html)
    for tag in names:
        marked = marked.replace(tag, tag[:-1] + ' id="xxaround">')
    truth, page = Page(marked), Page(html)
    state = np.zeros(len(truth.tags), np.int64)
    for i in range(1, len(state)):
        state[i] = max(state[truth.parents[i]], "xxmain" in truth.words[i])
        if "xxaround" in truth.words[i] and state[i]:
            state[i] = 2
    return page, state == 1


def learn_main_text(pages: DataFrame, sample: int = 400, layouts: int = 1200,
                    trees: int = 20) -> Reader:
    """Fits both kinds of trees, each on about `layouts` layouts built from the texts of at most
    `sample` pages."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, html in zip(frame["key"], frame["html"]):
                rng = random.Random(int(key))
                texts = [t.strip() for _, t, _ in Page(html).texts if t.strip()] or ["text"]
                for plain in [False, True] * each:
                    page, main = label_layout(build_layout(texts, rng, plain))
                    yield pd.DataFrame({"x": list(features(page)), "label": main.astype(float),
                                        "plain": plain})

    some = pages.where("html is not null").select(F.xxhash64("html").alias("key"), "html").orderBy(
        "key").limit(sample)
    seed = pages.sparkSession.range(sample // 20 + 1).select(
        "id", F.lit("<p>Some words stand here, and a few more follow.</p>"))
    some = cut(some.union(seed))
    each = math.ceil(layouts / some.count())
    rows = cut(some.repartition(8, "key").mapInPandas(
        run, "x array<double>, label double, plain boolean").select(
        array_to_vector("x").alias("features"), "label", "plain"))
    model = GBTClassifier(maxIter=trees, maxDepth=5, stepSize=0.3, seed=5)
    return Reader(Trees(model.fit(rows.where("not plain"))), Trees(model.fit(rows.where("plain"))))


def extract_main_text(pages: DataFrame, reader: Reader) -> DataFrame:
    """pages with text, the main text of the whole html, and n_chars, its length.

    Character references are decoded, white space becomes one blank, blocks are joined by one. Null
    and empty pages, and pages without main text, give an empty text. Other columns pass through;
    columns named text and n_chars are replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(reader)
    kept = pages.drop("text", "n_chars")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts: list[str] = []
            for at in range(0, len(frame), 200):
                texts += shared.value.texts([Page(h if isinstance(h, str) else "")
                                             for h in frame["html"][at:at + 200]])
            yield frame.assign(text=texts, n_chars=[len(t) for t in texts])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInPandas(run, schema + ", text string, n_chars bigint")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, learn_main_text(pages)).drop("html")
