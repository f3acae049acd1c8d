"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of the page becomes one line. The text
lengths in a sliding window over the lines surge where the article begins and
dive to nothing where it ends; the text between those points is the result.
Elements that never hold article text (menus, page headers, footers, sidebars,
adverts, forms, scripts, comments) are left out first and leave no line, so a
short paragraph beside one is measured together with the text on its other side.
"""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nodestar.llm.tables import map_columns, read

WINDOW = 3            # lines a sliding window spans
SURGE_SHARE = 0.2     # a surge reaches this share of the page's fullest window
LINK_SHARE = 0.6      # a line with more of its text in links counts as a menu line

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'][^>]*+)*+)>", re.S)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements whose content is code or controls, read up to their own end tag.
RAW = frozenset("script style noscript template textarea select svg iframe title object annotation annotation-xml".split())
# Elements that hold no article text.
ASIDE = frozenset("nav footer aside form button dialog menu head".split())
# Words in class, id or role that mark such an element.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie "
    "cookies consent disqus footer login menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo promotion related reply replies search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split())
# Words that may stand beside those in a compound name like "share-box", but mark nothing alone. A
# compound with any other word, like "has-sidebar" or "comments-open", tells of the page's state.
PART_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content form group header inner item items "
    "left link links list main media policy post posts right section site top wrap wrapper".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 "
    "h3 h4 h5 h6 header hgroup hr html li main ol p pre section summary table tbody tfoot thead tr "
    "ul caption".split())
SPACES = frozenset("br td th img".split())
# Elements whose end tag may be left out, and what then ends them, beside the end of their parent.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "tfoot": set(),
            "p": BLOCKS - {"caption", "li", "dd", "dt", "tbody", "thead", "tfoot", "tr"}}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """Each block as (text, characters in links, inside an article), without the elements that are left out."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    link_parts: list[str] = []
    in_link, depth, at = False, 0, 0
    skipped: list[str] = []       # the element that is left out and those open inside it

    def end_line() -> None:
        nonlocal parts, link_parts
        text = " ".join("".join(parts).split())
        if text:
            lines.append((text, len(" ".join("".join(link_parts).split())), depth > 0))
        parts, link_parts = [], []

    def add(raw: str) -> None:
        if raw and not skipped:
            text = html.unescape(raw)
            parts.append(text)
            if in_link:
                link_parts.append(text)

    while match := TOKEN.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        closing = bool(match["close"])
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if skipped:
            still_open(skipped, name, closing)
            if skipped or closing and name == left_out:
                continue
        if not closing and name not in VOID and is_aside(name, match["attributes"], depth):
            if name in BLOCKS or name in ASIDE and name != "button":
                end_line()
            skipped, left_out = [name], name
            continue
        if name in BLOCKS:
            end_line()
        elif name in SPACES:
            parts.append(" ")
        if name == "a":
            in_link = not closing
        if name in ("article", "main"):
            depth = max(0, depth + (-1 if closing else 1))
    add(page[at:])
    end_line()
    return lines


def still_open(skipped: list[str], name: str, closing: bool) -> None:
    """Note a tag inside an element that is left out; nothing stays in ``skipped`` where that ends."""
    if closing:
        if name in skipped:
            del skipped[len(skipped) - 1 - skipped[::-1].index(name):]
        elif skipped[0] in ENDED_BY and name in BLOCKS:       # the end of its parent
            skipped.clear()
    elif name in ("article", "main") and name != skipped[0] or len(skipped) == 1 and name in ENDED_BY.get(skipped[0], ()):
        skipped.clear()
    elif name not in VOID:
        skipped.append(name)


def is_aside(name: str, attributes: str, depth: int) -> bool:
    if name in ASIDE or name == "header" and not depth:
        return True
    if name in ("html", "body", "main") or "=" not in attributes:
        return False
    for marks in MARKS.finditer(attributes):
        for whole in (marks[1] or marks[2] or marks[3] or "").lower().split():
            words = {w for w in re.split(r"[^a-z]+", whole) if w}
            if words & ASIDE_WORDS and words <= ASIDE_WORDS | PART_WORDS:
                return True
    return False


def main_text(page: str | None) -> str:
    """The article of a page, one block a line; empty for null, empty or text-free pages.

    Where the page marks its article (``article`` or ``main``), lines outside it
    count as empty. Otherwise several lines in a row that are mostly links do, as in a menu.
    """
    lines = page_lines(page or "")
    marked = any(inside for _, _, inside in lines)
    linked = [in_links > LINK_SHARE * len(text) for text, in_links, _ in lines]
    menu = [link and (before or after) for before, link, after in zip([False, *linked], linked, [*linked[1:], False])]
    kept = [text if (inside if marked else not in_menu) else "" for (text, _, inside), in_menu in zip(lines, menu)]
    sizes = [len(text) for text in kept]
    if not any(sizes):
        return ""
    windows = [sum(sizes[i:i + WINDOW]) for i in range(len(sizes))]
    least = SURGE_SHARE * max(windows)
    result, start = [], None
    for i, size in enumerate([*sizes, *[0] * WINDOW]):
        if start is None and size:
            start = i                                    # surge
        elif start is not None and not any(sizes[i:i + WINDOW]):
            if max(windows[start:i]) >= least:            # dive
                result += [t for t in kept[start:i] if t]
            start = None
    return "\n".join(result)


def extract_main_text(pages: DataFrame, html_column: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns of ``pages`` with ``text`` and its length ``n_chars`` in code points.

    One row per page, repeated rows included; null and empty pages give an empty text.
    """
    chosen = pages.select(*keep, F.col(html_column).alias("__html"))

    def texts(columns: dict[str, list]) -> dict[str, list]:
        found = [main_text(x) for x in columns["__html"]]
        return {"text": found, "n_chars": [len(x) for x in found]}

    schema = chosen.drop("__html").schema.add("text", "string").add("n_chars", "long")
    return map_columns(chosen, texts, schema)


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(read(spark, root, "pages"), keep=("page_id", "url"))
