"""Extract the main text of web pages with a tree-shaped graphical model.

The block elements of a page and the runs of text in them are nodes, each either
main text or not. Potentials say how often a child with a given tag takes after its
parent, and how well its class and id words and its links fit either state. Messages
passed from the leaves to the root and back give every node's exact marginal.
Both kinds of potentials are counted from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, functions as F

_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARK = re.compile(r"\bdata-(main|other)\b")

#: What a trait that was never seen in a state counts there.
RARE = 0.05
#: How many sightings of a tag the usual chances of all tags count for.
USUAL = 0.2
#: How much one trait can speak for a state, at most.
MOST = 30.0

#: Elements that begin a new block; all others, unknown ones included, are part of a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center col colgroup dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre"
    " search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
ASIDE = frozenset("noscript template iframe object svg textarea select option optgroup button title".split())
#: Scripts and styles reach to the end of the page if they are not closed; tags in text fields, frames and titles are text.
#: A tag that is not closed ends at the next one, so that no part of a page is read again and again.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<code>script|style)(?=[\s/>]).*?(?:</(?P=code)\s*>|\Z)"
    r"|<(?P<raw>iframe|textarea|title)(?=[\s/>])(?:[^<]++|<(?!/?(?P=raw)[\s/>]))*+</(?P=raw)\s*>"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|(?=<)|\Z)|<[!?/][^>]*+(?:>|\Z)|[^<]+|<",
    re.S | re.I,
)

#: A start tag of the second kind ends an open element of the first.
ENDS = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav"
        " ol p pre section table ul li dt dd td th tr".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "tr": frozenset(["tr"]),
}


@lru_cache(maxsize=20_000)
def _traits(tag: str, attributes: str) -> tuple[tuple[str, ...], int | None]:
    """What an element looks like, and its label if it has one: 1 for main text, 0 for other."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes))
    mark = _MARK.search(attributes)
    return (f"<{tag}>", *sorted({w.lower() for w in _WORD.findall(names)})), mark and int(mark[1] == "main")


def _tag(token: re.Match) -> tuple[str | None, bool, str]:
    """Name of a tag, whether it is an end tag, and its attributes; no name for anything else."""
    return token[4] and token[4].lower(), bool(token[3]), token[5] or ""


def _closed_asides(tags: list[tuple[str | None, bool, str]]) -> dict[int, int]:
    """Place of the end tag for that of the start tag, for elements of ``ASIDE`` that are closed within their parent."""
    ends, stack = {}, []
    opened: Counter = Counter()
    for at, (tag, closing, attributes) in enumerate(tags):
        if tag in EMPTY or (tag not in BLOCKS and tag not in ASIDE):
            continue
        if not closing:
            if not (tag in ASIDE and attributes.endswith("/")):
                stack.append((tag, at))
                opened[tag] += 1
        elif opened[tag]:
            while True:
                last, start = stack.pop()
                opened[last] -= 1
                if last == tag:
                    break
            if tag in ASIDE:
                ends[start] = at
    return ends


def parse(page: str) -> tuple[list[int], list[tuple[str, ...]], list[int | None], list[str | None]]:
    """Nodes in page order: parent, traits, label, and the text of those that are runs of text.

    Elements of ``ASIDE`` are left out. One that is never closed ends at the next block.
    """
    parents, traits, labels, texts = [-1], [("<root>",)], [None], [None]
    stack, run, linked, in_link, aside = [(0, "")], [], 0, 0, False
    opened: Counter = Counter()

    def close_run() -> None:
        nonlocal linked, aside
        text = "" if aside else " ".join(html.unescape("".join(run)).split())
        if text:
            parents.append(stack[-1][0])
            traits.append(("<text>", "many links" if 2 * linked > len(text) else "few links"))
            labels.append(None)
            texts.append(text)
        run.clear()
        linked, aside = 0, False

    tokens = list(_TOKEN.finditer(page))
    tags = [_tag(token) for token in tokens]
    ends, skipped = _closed_asides(tags), -1
    for at, (token, (tag, closing, attributes)) in enumerate(zip(tokens, tags)):
        if at <= skipped:
            continue
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                run.append(token[0])
                linked += len(token[0]) if in_link else 0
            continue
        if tag in ASIDE:
            if at in ends:
                skipped = ends[at]
            elif not closing and not attributes.endswith("/"):
                close_run()
                aside = True
        elif tag not in BLOCKS:
            if tag == "a":
                in_link = 0 if closing else 1
            if tag == "br":
                run.append(" ")
        else:
            close_run()
            in_link = 0
            if closing:
                last = None
                while opened[tag] and last != tag:
                    _, last = stack.pop()
                    opened[last] -= 1
            elif tag not in EMPTY:
                while tag in ENDS.get(stack[-1][1], ()):
                    opened[stack.pop()[1]] -= 1
                look, label = _traits(tag, attributes)
                parents.append(stack[-1][0])
                traits.append(look)
                labels.append(label)
                texts.append(None)
                stack.append((len(parents) - 1, tag))
                opened[tag] += 1
    close_run()
    return parents, traits, labels, texts


class MainTextModel:
    """Potentials counted from labelled pages."""

    def __init__(self, pages: list[str]):
        seen, follows, total = (Counter(), Counter()), Counter(), Counter()
        for page in pages:
            parents, traits, labels, _ = parse(page)
            state = [0] * len(parents)
            for i in range(1, len(parents)):
                state[i] = state[parents[i]] if labels[i] is None else labels[i]
                for tag in ("", traits[i][0]):
                    follows[tag, state[parents[i]], state[i]] += 1
                total[state[i]] += 1
                seen[state[i]].update(traits[i][1:])
        usual = self._steps(follows, "", ((0.5, 0.5), (0.5, 0.5)))
        self.steps = {tag: self._steps(follows, tag, usual) for tag, _, _ in follows}
        odds = {t: ((seen[1][t] + RARE) / total[1]) / ((seen[0][t] + RARE) / total[0]) for t in {*seen[0], *seen[1]}}
        self.odds = {t: min(max(x, 1 / MOST), MOST) for t, x in odds.items()}
        self._fits: dict[tuple[str, ...], float] = {}

    @staticmethod
    def _steps(follows: Counter, tag: str, usual) -> tuple[tuple[float, float], ...]:
        """Chance of a child's state after its parent's; tags seldom seen keep near to the usual chances."""
        rows = []
        for a in (0, 1):
            n = follows[tag, a, 0] + follows[tag, a, 1]
            rows.append(tuple((follows[tag, a, b] + USUAL * usual[a][b]) / (n + USUAL) for b in (0, 1)))
        return tuple(rows)

    def _fit(self, traits: tuple[str, ...]) -> float:
        """How much better the traits fit main text than other text."""
        if traits not in self._fits:
            if len(self._fits) > 50_000:
                self._fits.clear()
            value = 1.0
            for trait in traits[1:]:
                value *= self.odds.get(trait, 1.0)
            self._fits[traits] = min(max(value, 1e-6), 1e6)
        return self._fits[traits]

    def marginals(self, parents: list[int], traits: list[tuple[str, ...]]) -> list[float]:
        """Probability of main text for every node, by messages up the tree and down again."""
        n = len(parents)
        usual = self.steps[""]
        steps = [self.steps.get(t[0], usual) for t in traits]
        up = [self._fit(t) for t in traits]
        message = [1.0] * n
        for i in range(n - 1, 0, -1):
            odds = up[i]
            (oo, om), (mo, mm) = steps[i]
            message[i] = (mo + mm * odds) / (oo + om * odds)
            at = parents[i]
            up[at] = min(max(up[at] * message[i], 1e-200), 1e200)
        belief = [0.0] * n
        for i in range(1, n):
            at = parents[i]
            (oo, om), (mo, mm) = steps[i]
            rest = belief[at] / message[i] if at else 0.0
            belief[i] = min(max(up[i] * (om + mm * rest) / (oo + mo * rest), 1e-200), 1e200)
        return [b / (1 + b) for b in belief]

    def extract(self, page: str) -> str:
        """The blocks of main text, one a line."""
        parents, traits, _, texts = parse(page)
        chance = self.marginals(parents, traits)
        return "\n".join(text for text, p in zip(texts, chance) if text is not None and p > 0.5)


def labelled_pages() -> list[str]:
    """The labelled pages that come with the library."""
    lines = files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8").splitlines()
    return [line for line in lines if line.startswith("<html>")]


def main_text(page: Column, model: MainTextModel | None = None) -> Column:
    """The main text of a column of whole pages; empty where there is none, and for null.

    Character references are decoded, white space within a block becomes one
    space, and blocks follow in page order, one a line.
    """
    model = model or MainTextModel(labelled_pages())

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([model.extract(p) if p else "" for p in pages.to_pylist()], pa.string())

    return extract(page)
