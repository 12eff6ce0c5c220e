"""Main text of web pages by wrappers inferred from the pages of the same host.

A wrapper is a regular expression without alternatives over a host's tags: elements, optional
elements, repeated groups and text slots.  It starts as the first page and is aligned with one
page after the other; an element that only some pages have becomes optional, elements that come
back become a repeated group, and text that differs becomes a slot.  What the slots hold over
all pages of a host tells its article from its frame, and each page is then cut accordingly.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lifecart.llm.storage import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when another of the same kind begins.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements and words in class names, ids and roles that mark a page's frame.
FRAME = frozenset("head nav header footer aside form menu dialog button select".split())
FRAME_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies disclaimer discussion footer form header login masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related replies responses share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split())
#: Words after a frame word that leave its meaning as it is, as in comment-list or related-posts.
PARTS = frozenset(
    "area articles bar block body bottom box button buttons center col column consent container content desktop group holder icon "
    "icons inner item items left link links list main media mobile now outer panel posts primary right row secondary section site "
    "slot stories text this title top unit us wrap wrapper".split())
#: First words of names that tell a state, as in has-sidebar.
STATES = frozenset("has is no with without".split())
#: Elements that never hold an article, however much text they have.
ALWAYS_FRAME = FRAME - {"form", "header"}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE, REGION = frozenset(("article",)), frozenset(("main",))

Path = tuple[str, ...]


@cache
def words_of(label: str) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", label).lower())


@cache
def is_frame(label: str) -> bool:
    """Whether an element's tag or one of its names says that it belongs to the frame.

    The last word of a name tells what it names: a notice-period is no notice.
    """
    tag, _, names = label.partition(".")
    if tag in FRAME:
        return True
    for name in names.split():
        words = [word for word in words_of(name) if len(word) > 1]
        while len(words) > 1 and words[-1] in PARTS:
            words.pop()
        if words and words[0] not in STATES and words[-1] in FRAME_WORDS:
            return True
    return False


def tag_of(label: str) -> str:
    return label.partition(".")[0]


class Page:
    """A page's text blocks in order, and for each element the kinds of elements in it.

    A label is a tag with its class, id and role, digits left out.  Tags that only mark up words
    are passed over, unless their names say that they belong to the frame.
    """

    def __init__(self, html: str):
        self.blocks: list[tuple[Path, str, int]] = []
        self.orders: list[tuple[Path, list[str]]] = []
        self.stack: list[tuple[str, Path, list[str]]] = [("", (), [])]
        self.text: list[str] = []
        self.linked, link, at = 0, False, 0
        for token in TOKEN.finditer(html):
            self.add(html[at:token.start()], link)
            at = token.end()
            tag, attributes = (token[3] or "").lower(), token[4]
            if tag == "a":
                link = not token[2]
            if tag in EMPTY:
                if tag in ("br", "hr"):
                    self.text.append(" ")
            elif tag and token[2]:
                self.close({tag})
            elif tag:
                names = " ".join(filter(None, (x for found in NAMES.findall(attributes) for x in found))) if "=" in attributes else ""
                label = f"{tag}.{re.sub(r'[\d./]+', '', names)}" if names else tag
                if tag not in INLINE or names and is_frame(label):
                    self.open(tag, label)
        self.add(html[at:], link)
        while self.stack:
            self.pop()

    def add(self, text: str, link: bool) -> None:
        if text:
            self.text.append(text)
            self.linked += len(text) * link

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        if text:
            self.blocks.append((self.stack[-1][1], text, self.linked))
        self.text, self.linked = [], 0

    def open(self, tag: str, label: str) -> None:
        self.end_block()
        if tag in SIBLINGS and self.stack[-1][0] in SIBLINGS[tag]:
            self.pop()
        elif tag not in SIBLINGS and self.stack[-1][0] == "p":
            self.pop()
        _, path, inside = self.stack[-1]
        inside.append(label)
        self.stack.append((tag, (*path, label), []))

    def close(self, tags: set[str]) -> None:
        depth = next((i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i][0] in tags), 0)
        if depth:
            self.end_block()
            while len(self.stack) > depth:
                self.pop()

    def pop(self) -> None:
        self.end_block()
        _, path, inside = self.stack.pop()
        self.orders.append((path, inside))


class Wrapper:
    """What a host's pages have in common.

    ``order``: for each element its inner elements as groups; a group of several is repeated.
    ``seen``: in how many elements of its parent's kind an element stands, and whether twice.
    ``slots``: for each text slot the pages, the text's checksum (None: it differs), its
    characters, and those in links.
    """

    def __init__(self) -> None:
        self.order: dict[Path, list[list[str]]] = defaultdict(list)
        self.seen: dict[Path, list[int]] = defaultdict(lambda: [0, 0])
        self.slots: dict[Path, list] = {}

    def align(self, path: Path, labels: list[str]) -> None:
        """Fit a row of elements into the groups of their parent."""
        groups, at = self.order[path], -1
        for label in labels:
            place = next((i for i, group in enumerate(groups) if label in group), None)
            if place is None:
                at += 1
                groups.insert(at, [label])
            elif place >= at:
                at = place
            else:
                groups[place:at + 1] = [[x for group in groups[place:at + 1] for x in group]]
                at = place

    def fill(self, path: Path, pages: int, text: int | None, size: int, linked: int) -> None:
        slot = self.slots.setdefault(path, [0, text, 0, 0])
        self.slots[path] = [slot[0] + pages, slot[1] if slot[1] == text else None, slot[2] + size, slot[3] + linked]

    def add_page(self, page: Page) -> None:
        for path, labels in page.orders:
            self.align(path, labels)
            self.seen[path][0] += not path
            for label in {*labels}:
                seen = self.seen[(*path, label)]
                seen[0] += 1
                seen[1] |= labels.count(label) > 1
        slots: dict[Path, list] = defaultdict(lambda: [0, 0, 0])
        for path, text, linked in page.blocks:
            slot = slots[path]
            slots[path] = [crc32(text.encode("utf-8", "surrogatepass"), slot[0]), slot[1] + len(text), slot[2] + linked]
        for path, slot in slots.items():
            self.fill(path, 1, *slot)

    def merge(self, other: Wrapper) -> None:
        for path, groups in other.order.items():
            self.align(path, [label for group in groups for label in (group + group[:1] if len(group) > 1 else group)])
        for path, (count, twice) in other.seen.items():
            self.seen[path][0] += count
            self.seen[path][1] |= twice
        for path, slot in other.slots.items():
            self.fill(path, *slot)

    def expression(self, path: Path = ()) -> str:
        """The wrapper as a regular expression: ? optional, + repeated, #text a slot."""
        parts = ["#text"] if path in self.slots and self.slots[path][1] is None else []
        for group in self.order.get(path, ()):
            inner = []
            for label in group:
                count, twice = self.seen[(*path, label)]
                body = f"<{label}>{self.expression((*path, label))}</>"
                inner.append(body if len(group) == 1 and not twice and count >= self.seen[path][0] else f"({body}){'+' if twice else '?'}")
            parts.append(f"({''.join(inner)})+" if len(group) > 1 else inner[0])
        return "".join(parts)

    def spared(self) -> set[Path]:
        """Elements that are named like the frame, but that the article lies in or begins with.

        An element holds the article if more than half of the text that differs between pages is
        in it, and if it has an article or main element, or hardly anything lies outside of all
        such elements.  A header within an article is its own if it has a heading.
        """
        varies, mass, total, outside = any(slot[1] is None for slot in self.slots.values()), defaultdict(int), 0, 0
        for path, (_, text, size, linked) in self.slots.items():
            if text is None or not varies:
                own = max(size - 2 * linked, 0)
                total, outside = total + own, outside + own * (not any(map(is_frame, path)))
                for i in range(len(path)):
                    mass[path[:i + 1]] += own
        holders = {path[:i] for path in self.seen if path and tag_of(path[-1]) in ARTICLE | REGION for i in range(1, len(path))}
        found = {path for path, own in mass.items() if 2 * own > total and is_frame(path[-1]) and tag_of(path[-1]) not in ALWAYS_FRAME | {"header"}
                 and (path in holders or 10 * outside < total)}
        return found | {path[:-1] for path in self.seen if len(path) > 1 and tag_of(path[-1]) in HEADINGS and tag_of(path[-2]) == "header"
                        and any(tag_of(label) in ARTICLE | REGION for label in path[:-2])}

    def article(self) -> list[Path]:
        """The roots of the article.

        They are the article elements outside the frame, else the main region, else the
        element whose own blocks hold most text outside links, with the elements around it as
        long as they add little.
        """
        spared = self.spared()
        inside = {path: slot for path, slot in self.slots.items() if not in_frame(path, 0, spared)}
        roots: list[Path] = []
        for wanted in (ARTICLE, REGION):
            roots = roots or sorted({path[:i + 1] for path in inside for i, label in enumerate(path)
                                     if label.split(".")[0] in wanted or wanted is REGION and "main" in words_of(label.partition(".")[2])})
        if not roots and inside:
            mass: dict[Path, int] = defaultdict(int)
            for path, (_, _, size, linked) in inside.items():
                mass[path[:-1]] += max(size - 2 * linked, 0)
            root = max(mass, key=lambda path: (mass[path], path))
            under = lambda top: sum(slot[2] for path, slot in inside.items() if path[:len(top)] == top)
            while len(root) > 3 and under(root) >= 0.8 * under(root[:-1]):
                root = root[:-1]
            roots = [root]
        return roots

    def dump(self) -> str:
        return json.dumps([[[*x] for x in part.items()] for part in (self.order, self.seen, self.slots)])

    @classmethod
    def load(cls, text: str) -> Wrapper:
        found = cls()
        for part, items in zip((found.order, found.seen, found.slots), json.loads(text)):
            part.update((tuple(path), value) for path, value in items)
        return found


def in_frame(path: Path, depth: int, spared: set[Path]) -> bool:
    """Whether an element of the path below ``depth`` belongs to the frame."""
    return any(is_frame(label) and path[:i] not in spared for i, label in enumerate(path[depth:], depth + 1))


def main_text(page: Page, roots: list[Path], spared: set[Path]) -> str:
    """The page's blocks under the roots, without its frame, one to a line."""
    return "\n".join(text for path, text, _ in page.blocks
                     if any(path[:len(root)] == root and not in_frame(path, len(root), spared) for root in roots))


def host_of(url: str) -> Column:
    """The lower-case host of a web address; the empty text where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^\w+://([^/:?#]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html", spread: int = 64) -> DataFrame:
    """(host, pages, expression, rules): one wrapper per host, from all of its pages.

    Each task aligns the pages it reads.  The partial wrappers of a host are then merged in two
    steps, so a host that owns much of the table is shared by ``spread`` tasks.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = defaultdict(Wrapper)
        for batch in batches:
            for host, body in zip(*batch.columns):
                found[host.as_py()].add_page(Page(body.as_py() or ""))
            if len(found) > 2000:
                yield table(found)
                found.clear()
        yield table(found)

    def table(found: dict[str, Wrapper]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(found.keys(), pa.string()), pa.array([w.dump() for w in found.values()], pa.string())], names=["host", "wrapper"])

    def merge(part: pa.Table) -> tuple[str, Wrapper]:
        whole = Wrapper()
        for text in sorted(part.column("wrapper").to_pylist()):
            whole.merge(Wrapper.load(text))
        return part.column("host")[0].as_py(), whole

    def gather(part: pa.Table) -> pa.Table:
        host, whole = merge(part)
        return pa.table({"host": [host], "wrapper": [whole.dump()]})

    def finish(part: pa.Table) -> pa.Table:
        host, whole = merge(part)
        return pa.table({"host": [host], "pages": [whole.seen[()][0]], "expression": [whole.expression()], "rules": [json.dumps([whole.article(), sorted(whole.spared())])]})

    shape = "host string, wrapper string"
    return (pages.select(host_of(url).alias("host"), html).mapInArrow(align, shape)
            .groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(spread))).applyInArrow(gather, shape)
            .groupBy("host").applyInArrow(finish, "host string, pages bigint, expression string, rules string"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, url, text, n_chars): each page's main text, one block to a line.

    References are decoded, white space inside a block becomes one space.  A page that has
    nothing where its host's article lies is judged by itself.  A null or empty page has the
    empty text; pages without an address share one wrapper.
    """
    rules = stored(infer_wrappers(pages, url, html).select("host", "rules"), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[list[Path], set[Path]]] = {}
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch, texts = whole.slice(at, 1000), []
                for body, rule in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                    if rule not in known:
                        roots, spared = (map(tuple, paths) for paths in json.loads(rule))
                        known[rule] = [*roots], {*spared}
                    page = Page(body or "")
                    text = main_text(page, *known[rule])
                    if not text and page.blocks:
                        alone = Wrapper()
                        alone.add_page(page)
                        text = main_text(page, alone.article(), alone.spared())
                    texts.append(text)
                yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                      names=[key, url, "text", "n_chars"])

    placed = pages.select(key, url, html, host_of(url).alias("host")).join(rules, "host").select(key, url, html, "rules")
    return placed.mapInArrow(extract, f"`{key}` {pages.schema[key].dataType.simpleString()}, `{url}` string, text string, n_chars bigint")
