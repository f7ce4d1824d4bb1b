"""The main text of web pages, found by a minimum cut.

A page is read as a row of text blocks.  Two kinds of evidence are added up
for each: what its containers say they hold (``article``, ``nav``, a class
such as ``sidebar``), which counts less where their names disagree, and its
shape (length, links, punctuation, place), weighed by a small classifier that
is learnt from the blocks whose containers are plain to read.  The sum
becomes the capacity of an edge to "content" or "boilerplate", and blocks that
follow each other or share a container are tied by further edges.  The
cheapest cut keeps ties whole where evidence is weak or contradictory.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import distinct_sample, with_columns_of_text

MAX_TRAINING_PAGES = 2_000
SHAPE = 1.6  # the most that a block's shape counts
NAMED = 4.5  # what a clear container name counts: against a contrary shape, neighbours alone cannot outweigh it, all ties together can
NEIGHBOURS, SIBLINGS = 1.4, 0.6  # ties between blocks next to each other, and between blocks of one container
CONTENT_TAGS = {"article", "main"}
OTHER_TAGS = {"nav", "footer", "aside", "form", "header", "menu", "dialog"}
CONTENT_NAMES = set("article content entry main post story".split())
OTHER_NAMES = set("""
ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification
pagination popup promo promoted promotion related reply replies share sharing sidebar social sponsor sponsored
subscribe subscription toolbar widget
""".split())
#: Words that name subjects as well; in an article, menu-history or social-policy may be the article's own.
SUBJECTS = set("alert banner form menu notice notices promotion related share social subscription".split())
DOUBTFUL = -0.25
DISCUSSION = set("comment comments disqus reply replies".split())
COMMENTS = -1.5  # what a container of reader comments says, also about articles in it
#: Class names that tell what stands elsewhere on the page, such as has-sidebar or comments-open.
ELSEWHERE = re.compile(r"(?:has|with|no|without|hide|show)[-_]|.*[-_](?:open|closed|enabled|disabled)$")
RAW = "script|style|title|textarea"  # hold no markup, and last to the page's end if they are not closed
#: Left out up to their end tag; one that has none is only a tag.  An annotation repeats a formula in another notation.
UNREAD = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in
          "noscript template svg iframe select button object canvas annotation annotation-xml".split()}
INLINE = set("""
math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle
msub msubsup msup mtable mtd mtext mtr munder munderover semantics
a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr
""".split())
#: Elements that hold blocks; others (p, h1, li, td and the like) only separate them.
HOLDERS = CONTENT_TAGS | OTHER_TAGS | set("body div section table ul ol dl figure details blockquote".split())
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^>"'])*+)(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Block:
    text: str
    holder: int  # number of the innermost container
    evidence: float  # what its containers say: 1 content, -1 boilerplate, 0 nothing
    linked: int  # characters inside links
    heading: bool


def says(tag: str, attributes: str, inside: float) -> float:
    """What a container says about its blocks; without a word of its own it is like the one around it.

    Its tag has two votes and each of its class names, id and role one.
    """
    if inside == COMMENTS or tag == "header" and inside > 0:  # an article's own head holds its title
        return inside
    content, other, discussion, doubt = 2 * (tag in CONTENT_TAGS), 2 * (tag in OTHER_TAGS), False, False
    for name in {n for m in NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()}:
        words = set() if ELSEWHERE.match(name) else set(re.split(r"[^a-z]+", name))
        if inside > 0 and words & OTHER_NAMES and words & CONTENT_NAMES and not words & DISCUSSION:
            continue  # entry-header, article-footer: a part of the article
        if inside > 0 and words & OTHER_NAMES and words & OTHER_NAMES <= SUBJECTS and words - OTHER_NAMES:
            doubt = True
        elif words & OTHER_NAMES:
            other += tag != "body"
            discussion |= tag != "body" and (name in DISCUSSION or tag not in CONTENT_TAGS and bool(words & DISCUSSION))
        elif words & CONTENT_NAMES:
            content += 1
    if discussion and content <= 2 * (tag in CONTENT_TAGS):
        return COMMENTS
    if doubt and not content + other:
        return DOUBTFUL
    return (content - other) / (content + other) if content + other else inside


def blocks_of(page: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space evened out."""
    out: list[Block] = []
    stack, count = [("", 0, 0.0)], 0  # name, number, what it says
    parts: list[str] = []
    linked, in_link, heading, at = 0, False, False, 0

    def close_block() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            out.append(Block(text, stack[-1][1], stack[-1][2], linked, heading))
        parts.clear()
        linked = 0

    unclosed: set[str] = set()
    while token := TOKEN.search(page, at):
        if token.start() > at:
            parts.append(page[at:token.start()])
            linked += in_link * len(parts[-1])
        at = token.end()
        if not token[3]:
            continue
        tag, closing = token[3].lower(), bool(token[2])
        if tag in UNREAD:
            if not closing and tag not in unclosed and not (tag == "svg" and token[4].endswith("/")):
                if end := UNREAD[tag].search(page, at):
                    at = end.end()
                else:
                    unclosed.add(tag)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            close_block()
            heading = tag[0] == "h" and tag[1:].isdigit() and not closing
            if tag in HOLDERS and not closing:
                count += 1
                stack.append((tag, count, says(tag, token[4], stack[-1][2])))
            elif tag in HOLDERS:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
    parts.append(page[at:])
    close_block()
    return out


def shape(blocks: list[Block]) -> np.ndarray:
    """What the classifier sees of each block; nothing about its containers."""
    n = len(blocks)
    return np.array([(1.0, np.log1p(len(b.text)), b.linked / (len(b.text) + 1), b.text[-1] in ".!?…", b.heading,
                      min(1.0, sum(map(b.text.count, ",;:.")) / 5), abs(2 * i / n - 1))
                     for i, b in enumerate(blocks)], float).reshape(n, 7)


#: Used until pages teach better: long, punctuated, unlinked blocks are content.
PLAIN_WEIGHTS = np.array([-4.0, 0.8, -6.0, 1.0, 1.0, 1.0, -0.5])


def minimum_cut(lean: np.ndarray, ties: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source, for capacities ``lean`` (positive: to the source) and symmetric ``ties``.

    A node whose lean outweighs all its ties keeps its side in every
    minimum cut, so only the others go through the flow computation.
    """
    n = len(lean)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), c in ties.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + c
    settled = [abs(lean[i]) > sum(near[i].values()) for i in range(n)]
    open_nodes = [i for i in range(n) if not settled[i]]
    source, sink = n, n + 1
    room: dict[int, dict[int, float]] = {i: {} for i in (*open_nodes, source, sink)}
    for i in open_nodes:
        pull = float(lean[i])
        for j, c in near[i].items():
            if settled[j]:
                pull += c if lean[j] > 0 else -c
            else:
                room[i][j] = c
        a, b = (source, i) if pull > 0 else (i, sink)
        room[a][b], room[b][a] = abs(pull), 0.0

    def reach() -> dict[int, int]:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, c in room[a].items():
                if c > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        return came

    while sink in (came := reach()):
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] = room[b].get(a, 0.0) + flow
    return [bool(lean[i] > 0) if settled[i] else i in came for i in range(n)]


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, one a line."""
    blocks = blocks_of(page or "")
    if not blocks:
        return ""
    lean = np.clip(shape(blocks) @ weights, -SHAPE, SHAPE) + NAMED * np.array([b.evidence for b in blocks])
    ties, last = {}, {}
    for i, b in enumerate(blocks):
        if i:
            ties[i - 1, i] = NEIGHBOURS
        if b.holder in last:
            pair = (last[b.holder], i)
            ties[pair] = ties.get(pair, 0.0) + SIBLINGS
        last[b.holder] = i
    return "\n".join(b.text for b, keep in zip(blocks, minimum_cut(lean, ties)) if keep)


def fit_shapes(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> np.ndarray:
    """Learn the classifier from blocks whose containers say what they are, on at most about ``max_pages`` pages."""
    known = pages.select(F.coalesce("html", F.lit("")).alias("text"))

    def moments(texts: list[str | None]) -> list[tuple[str]]:
        return [("".join(f"{b.evidence} {' '.join(f'{v:.4f}' for v in x)}\n" for b, x in zip(own, shape(own)) if abs(b.evidence) >= 1),)
                for own in map(blocks_of, texts)]

    drawn = distinct_sample(known, max_pages)
    lines = "".join(sorted(r["rows"] for r in with_columns_of_text(drawn, {"rows": "string"}, moments).select("rows").collect()))
    rows = np.array(lines.split(), float).reshape(-1, 8)
    y, x = rows[:, 0] > 0, rows[:, 1:]
    if y.all() or not y.any():
        return PLAIN_WEIGHTS
    w, even = PLAIN_WEIGHTS.copy(), np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum())
    for _ in range(15):  # Newton steps towards the plain weights' neighbourhood
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (even * (p - y)) + 1e-3 * (w - PLAIN_WEIGHTS)
        w = w - np.linalg.solve((x * (even * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(7), slope)
    return w


def extract_main_text(pages: DataFrame, weights: np.ndarray | None = None) -> DataFrame:
    """``page_id``, ``url`` and the ``text`` of the article on every page, from the whole of ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out; a null or empty page gives an empty text.
    """
    weights = fit_shapes(pages) if weights is None else weights
    raw = pages.select("page_id", "url", F.col("html").alias("text"))
    return with_columns_of_text(raw, {"main_text": "string"}, lambda texts: [(main_text(t, weights),) for t in texts]).select(
        "page_id", "url", F.col("main_text").alias("text"))
