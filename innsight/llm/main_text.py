"""The main text of web pages: leaf blocks of the document tree, labelled by a chain model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from innsight.llm.chain_model import ChainModel, fit_chain
from innsight.llm.common import map_rows

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Formulas are part of the sentence around them.
INLINE |= set("math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms "
              "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
# Ruby notes, labels, drawings, scripts and form fields can stand within a sentence too.
INLINE |= set("ruby rb rp rt rtc label output meter progress picture audio video canvas map object slot data "
              "svg script style noscript template iframe select option optgroup textarea button datalist".split())
SILENT = set("script style noscript template head title svg iframe select textarea button datalist rp".split())
# All that can stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
CLOSED_BY_BLOCK = {"p"}
CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "td", "th", "option", "p"}
# Marks the elements of labelled pages that hold main text, and those within them that don't.
LABEL = "data-main"
NAME_WORD = re.compile(r"[a-z]+")
SPACES = re.compile(r"\s+")


class _Blocks(HTMLParser):
    """Collects (text, features, label) of the blocks of a page, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str], str | None]] = []
        self.silent = self.links = self.linked = 0
        self.parts: list[str] = []
        self.blocks: list[tuple[str, list[str], int]] = []

    def finish_block(self) -> None:
        text = SPACES.sub(" ", "".join(self.parts)).strip()
        if text:
            features = {f for _, names, _ in self.open for f in names} | set(_text_features(text, self.linked))
            own = next((tag for tag, _, _ in reversed(self.open) if tag not in INLINE), "body")
            label = next((mark for _, _, mark in reversed(self.open) if mark is not None), "no")
            self.blocks.append((text, [*features, f"own {own}"], int(label != "no")))
        self.parts, self.linked = [], 0

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close("head")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE and not self.silent:
            self.finish_block()
            if self.open and (self.open[-1][0] in CLOSED_BY_BLOCK or self.open[-1][0] == tag in CLOSED_BY_SAME):
                self._close(self.open[-1][0])
            elif any(t == "p" for t, _, _ in self.open[-4:]):
                self._close("p")
        given = dict(attrs)
        named = NAME_WORD.findall(" ".join(given.get(a) or "" for a in ("class", "id", "role")).lower())
        self.open.append((tag, [f"in {tag}", *(f"named {w}" for w in named)], given.get(LABEL, None) if LABEL not in given else given[LABEL] or "yes"))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def _close(self, tag: str) -> None:
        while self.open:
            last = self.open.pop()[0]
            self.silent -= last in SILENT
            self.links -= last == "a"
            if last == tag:
                return

    def handle_endtag(self, tag: str) -> None:
        place = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if place is not None:
            # What is not shown, such as an icon's parts, can't end a block either.
            if tag not in INLINE and not (self.silent and any(t in SILENT for t, _, _ in self.open[:place])):
                self.finish_block()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def _text_features(text: str, linked: int) -> Iterator[str]:
    yield f"words {min(text.count(' ') + 1, 255).bit_length()}"
    yield f"linked {min(4 * linked // len(text), 4)}"
    if text[-1] in ".!?:;\"”»":
        yield "ends as a sentence"
    if "©" in text:
        yield "copyright sign"


def page_blocks(html: str | None) -> list[tuple[str, list[str], int]]:
    """The blocks of a page with their features and, on labelled pages, whether they are main text."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.finish_block()
    return page.blocks


def fit_page_model(labelled: DataFrame, most: int = 2000) -> ChainModel:
    """Fit the model on pages whose main elements carry the attribute ``data-main``.

    Elements inside them that are not main text carry ``data-main="no"``. The driver reads the ``html`` of
    at most ``most`` pages; null pages have no blocks and teach nothing.
    """
    pages = [page_blocks(row["html"]) for row in labelled.select("html").limit(most).collect()]
    return fit_chain([([features for _, features, _ in page], [label for *_, label in page]) for page in pages])


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Blocks keep the order of the page and are joined by line breaks; white space within a block becomes one
    space. Character references are decoded. A page without main text, a null one included, gives an empty
    text. Repeated rows give repeated results; extra columns are ignored.
    """
    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in given:
            blocks = page_blocks(html)
            labels = model.decode([features for _, features, _ in blocks])
            text = "\n".join(text for (text, *_), label in zip(blocks, labels) if label)
            yield page_id, url, text, len(text)

    return map_rows(pages.select("page_id", "url", "html"), rows, "page_id bigint, url string, text string, n_chars bigint", chunk=250)
