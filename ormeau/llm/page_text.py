"""Main text of web pages, by classifying their blocks in two passes.

A page is cut into blocks of text at block-level tags.  The first pass
decides a block by itself: what stands in navigation, headers, footers,
sidebars, forms, notices, adverts or reader comments is boilerplate, as is a
block that is mostly links (a wrapper named after one of these isn't one if it
holds most of the page's text); a long block with enough stop words is content.
Short blocks stay open.  The second pass gives each open block the label of
the nearest decided block, first among those in the same article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ormeau.llm.tables import read_text_table

# Frequent words of running text.
STOP_WORDS = frozenset("""
the of and to in a is that it was for on are as with his they be at this have from or had by not but what all were
we when your can said there use an each which she do how their if will
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie
nach wird bei einer um am sind noch wie einem über einen so zum
de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont ou avec son aux
el que y los se del las por con no una su para es al lo como más o pero sus le ha me si sin sobre este ya entre
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre
section select summary table tbody td template tfoot th thead tr ul
""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("head iframe noscript object script select style svg template textarea title button".split())
RAW_TAGS = frozenset("script style textarea title iframe noscript".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Words of class and id attributes that mark a part of the page as boilerplate.
BOILERPLATE_NAMES = frozenset("""
ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
copyright disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
promoted promotion related respond share sharing sidebar skip social sponsor sponsored subscribe subscription toolbar widget
""".split())
# Those of them that may also be said of a whole layout, as in "layout sidebar-right".
LAYOUT_NAMES = frozenset("banner footer header masthead menu modal nav navbar navigation notice popup sidebar toolbar widget".split())
# A name that starts or ends with one of these tells of the page's state ("has-sidebar", "comments-open").
STATE_STARTS = frozenset("has is no show with without".split())
STATE_ENDS = frozenset("active closed disabled enabled off on open".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Class and id words of these say what else the page has ("has-sidebar", "comments-open").
WHOLE_TAGS = ARTICLE_TAGS | {"html", "body"}

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>|<[!?][^>]*>", re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds of the two passes; lengths are in characters."""

    max_link_share: float = 0.5
    long_block: int = 70
    min_stop_word_share: float = 0.1


@dataclass
class Block:
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    boilerplate: bool = False
    article: int = 0
    wrappers: tuple[int, ...] = ()

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _boilerplate_names(value: str) -> set[str]:
    """The words of a class or id attribute that mark boilerplate."""
    found = set()
    for name in value.split():
        parts = [part.lower() for part in NAME_PARTS.findall(name)]
        if parts and parts[0] not in STATE_STARTS and parts[-1] not in STATE_ENDS:
            found.update(BOILERPLATE_NAMES.intersection(parts))
    return found


def _marks(tag: str, attributes: str) -> tuple[bool, bool, set[str]]:
    """Whether an element is hidden, whether it is boilerplate by its kind, and its names that say so."""
    hidden, boilerplate, names = tag in HIDDEN_TAGS, tag in BOILERPLATE_TAGS, set()
    if "=" in attributes or "hidden" in attributes:
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name == "hidden" or name == "aria-hidden" and value == "true":
                hidden = True
            elif name == "style":
                hidden = hidden or "display:none" in value.replace(" ", "").lower()
            elif name == "role":
                boilerplate = boilerplate or value.lower() in BOILERPLATE_ROLES
            elif name in ("class", "id") and tag not in WHOLE_TAGS:
                names |= _boilerplate_names(value)
    return hidden, boilerplate, names


def _settle_wrappers(blocks: list[Block], rules: BlockRules) -> None:
    """Make blocks boilerplate whose wrapper has a layout name, unless it holds most of the page's running text."""
    held: Counter[int] = Counter()
    total = 0
    for block in blocks:
        n_chars = sum(map(len, block.pieces))
        if not block.boilerplate and n_chars >= rules.long_block and block.link_chars <= rules.max_link_share * n_chars:
            total += n_chars
            for wrapper in block.wrappers:
                held[wrapper] += n_chars
    for block in blocks:
        if any(2 * held[wrapper] <= total for wrapper in block.wrappers):
            block.boilerplate, block.article = True, 0


def page_blocks(html: str, rules: BlockRules = BlockRules()) -> list[Block]:
    """The page's visible blocks in order.

    A closing tag closes what was left open inside its element; one without
    an open element is ignored.  Inside an article, a header holds the
    article's own heading and is not boilerplate.
    """
    blocks, block = [], Block()
    stack: list[tuple[str, bool, bool, int, tuple[int, ...]]] = []
    open_tags: Counter[str] = Counter()
    hidden, boilerplate, article, articles, wrappers, n_wrappers = False, False, 0, 0, (), 0
    at = 0

    def put(text: str) -> None:
        if text and not hidden:
            text = unescape(text)
            block.pieces.append(text)
            if open_tags["a"]:
                block.link_chars += len("".join(text.split()))

    def close_block() -> None:
        nonlocal block
        if block.pieces:
            block.boilerplate, block.article, block.wrappers = boilerplate, article, wrappers
            blocks.append(block)
            block = Block()

    position, last_end = 0, html.rfind(">")
    while position <= last_end and (match := TAG.search(html, position)):
        put(html[at:match.start()])
        at = position = match.end()
        tag, attributes = (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            close_block()
        elif tag == "br" and not hidden:
            block.pieces.append(" ")
        if match[1]:
            while open_tags[tag]:
                closed, hidden, boilerplate, article, wrappers = stack.pop()
                open_tags[closed] -= 1
                if closed == tag:
                    break
        elif tag not in VOID_TAGS and not attributes.endswith("/"):
            if tag == "p" and stack and stack[-1][0] == "p":
                stack.pop()
                open_tags["p"] -= 1
            stack.append((tag, hidden, boilerplate, article, wrappers))
            open_tags[tag] += 1
            now_hidden, now_boilerplate, names = _marks(tag, attributes)
            if article:
                names.discard("header")
                now_boilerplate = now_boilerplate and tag != "header"
            hidden = hidden or now_hidden
            # The main element never belongs to boilerplate, whatever a wrapper around it is called.
            boilerplate = boilerplate and tag != "main" or now_boilerplate or bool(names - LAYOUT_NAMES)
            if tag == "main":
                wrappers = ()
            elif names and not boilerplate:
                n_wrappers += 1
                wrappers = (*wrappers, n_wrappers)
            if tag in ARTICLE_TAGS and not boilerplate:
                articles += 1
                article = articles
            if tag in RAW_TAGS:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, position)
                at = position = end.start() if end else len(html)
    put(html[at:].split("<!--", 1)[0])
    close_block()
    _settle_wrappers(blocks, rules)
    return blocks


def _first_pass(block: Block, text: str, rules: BlockRules) -> bool | None:
    """True for content, False for boilerplate, None for undecided."""
    if block.boilerplate:
        return False
    if block.link_chars > rules.max_link_share * len(text):
        return False
    if len(text) < rules.long_block:
        return None
    words = text.lower().split()
    stop_words = sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words)
    return True if stop_words >= rules.min_stop_word_share * len(words) or block.article else None


def _second_pass(labels: list[bool | None], articles: list[int]) -> list[bool]:
    """Open blocks take the nearest decided label, content winning ties.

    Blocks of the same article come before all others; an article without
    any decided block is content, a page without one too.
    """
    def nearest(order: list[int]) -> dict[int, tuple[int, bool]]:
        found: dict[int, tuple[int, bool]] = {}
        for direction in (order, order[::-1]):
            last = None
            for i in direction:
                if labels[i] is not None:
                    last = i
                elif last is not None:
                    here = (abs(i - last), not labels[last])
                    found[i] = min(found.get(i, here), here)
        return found

    by_article: dict[int, list[int]] = {}
    for i, article in enumerate(articles):
        by_article.setdefault(article, []).append(i)
    decided = [label is True for label in labels]
    everywhere = nearest(list(range(len(labels))))
    for article, members in by_article.items():
        own = nearest(members) if article else everywhere
        for i in members:
            if labels[i] is None:
                decided[i] = not own[i][1] if i in own else True
    return decided


def main_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """The content blocks of a page, joined by an empty line; "" if there are none."""
    if not html:
        return ""
    blocks = [(b, t) for b in page_blocks(html, rules) if (t := b.text())]
    in_article = any(b.article for b, _ in blocks)
    labels = [_first_pass(b, t, rules) for b, t in blocks]
    if in_article:  # what stands beside the article is not part of it
        labels = [label if b.article else False for label, (b, _) in zip(labels, blocks)]
    keep = _second_pass(labels, [b.article for b, _ in blocks])
    return "\n\n".join(t for (_, t), kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """One row per page: page_id, url, its main text and the text's length.

    A null or empty page has an empty text.  Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(html.as_py(), rules) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_main_text(read_text_table(spark, data_dir, "pages"))
