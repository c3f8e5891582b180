"""A small reader of HTML pages: nodes with parents, attribute words and text in page order."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

#: Comments, elements without text of the page (an svg may close itself), and all other tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*+>?"
    r"|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title)(?=[\s/>])[^>]*+>"
    r".*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PART = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s
samp small span strike strong sub sup time tt u var""".split())
#: Elements that an opening tag closes, if they are open, and where the search for them stops.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
          "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPE = frozenset(("ul", "ol", "dl", "table", "select", "body", "html", "article", "section",
                   "main", "div", "nav", "aside", "footer", "header"))


class Page:
    """Nodes of a page in order; texts are (node, text, whether a new block begins before it)."""

    def __init__(self, html: str):
        self.tags, self.parents, self.words = ["#root"], [-1], [()]
        self.texts: list[tuple[int, str, bool]] = []
        stack, at, new_block = [0], 0, True
        opened: Counter[str] = Counter()
        for m in MARKUP.finditer(html):
            new_block = self._text(stack[-1], html[at:m.start()], new_block)
            at = m.end()
            name = (m[3] or "").lower()
            if not name:
                continue
            if name not in INLINE:
                new_block = True
            if m[2]:
                while opened[name]:
                    last = self.tags[stack.pop()]
                    opened[last] -= 1
                    if last == name:
                        break
                continue
            if name in VOID:
                continue
            closes = CLOSES.get(name, () if name in INLINE else ("p",))
            for k in range(len(stack) - 1, 0, -1):
                if self.tags[stack[k]] in closes:
                    opened.subtract(self.tags[n] for n in stack[k:])
                    del stack[k:]
                    break
                if self.tags[stack[k]] in SCOPE:
                    break
            self.tags.append(name)
            self.parents.append(stack[-1])
            self.words.append(tuple(PART.findall(" ".join(
                x for a in ATTRIBUTE.findall(m[4]) for x in a).lower())))
            if not m[4].endswith("/"):
                stack.append(len(self.tags) - 1)
                opened[name] += 1
        self._text(stack[-1], html[at:], new_block)

    def _text(self, node: int, text: str, new_block: bool) -> bool:
        if not text:
            return new_block
        text = unescape(text)
        if not text.strip():
            if not new_block:
                self.texts.append((node, " ", False))
            return new_block
        self.texts.append((node, text, new_block))
        return False

    def read(self, chosen) -> str:
        """The text of the chosen nodes: white space as one blank, blocks joined by one."""
        return " ".join("".join(" " * new + text for node, text, new in self.texts
                                if chosen[node]).split())
