"""The article of a web page, found by deducing each site's template.

Pages of one host are filled in from a template. Its tokens, which are elements and
texts in their places, occur equally often on the same pages, so tokens with equal
occurrence vectors form a class. A class that holds an element together with the text
inside it, on enough pages, belongs to the template. As a token's place is the path of
elements above it, such classes nest by themselves. What the template leaves open are
slots, and those of the article make up its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.store import saved

# Fewer pages with a class than this do not show a template.
PAGES = 3

# A quote may hold ">", but no tag reaches over the next "<".
_TAG = re.compile(r"""<!--|<[!?/]?[a-zA-Z](?:(?:[^<>"']|"[^<"]*"|'[^<']*')*>|[^<>]*>)""")
_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_LABELS = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

# Elements that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
# Elements that never hold the article.
ASIDE = frozenset("head nav footer aside form noscript template select button dialog menu svg math canvas audio video object "
                  "script style textarea title iframe noembed noframes".split())
# Words that name such a part in a class, id or role.
ASIDE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo menu menubar nav navbar navigation "
    "breadcrumb breadcrumbs footer sidebar widget widgets cookie cookies consent gdpr notice notices alert popup modal newsletter "
    "subscribe subscription share sharing social comment comments disqus discussion replies related recommended login signup "
    "search form complementary contentinfo".split())
# Outside the article these name the page's own head.
HEAD_WORDS = frozenset("header masthead banner topbar".split())
ARTICLE = frozenset(["article", "main"])
# An element that starts closes an open one of these, up to the nearest of its container.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
          "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
CLOSES = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in CLOSES.items()}
# Any other block element closes an open paragraph, if it is the innermost one.
_PARAGRAPH, _NONE = frozenset(["p"]), frozenset()


def _aside(tag: str, labels: list[str], in_article: bool) -> bool:
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main"):
        labels = [n for n in labels if n.startswith("comment")]
    for name in labels:
        words = re.split(r"[-_]+", name)
        ends = {words[0], words[-1]} if words[0] not in ("has", "with", "no") else set()
        if ends & ASIDE_WORDS or (not in_article and ends & HEAD_WORDS):
            return True
    return False


def blocks(html: str) -> Iterator[tuple[str | None, int, int, bool]]:
    """The elements and texts of a page in order: ``(text, element, depth, aside)``, with text None where an element starts.

    ``element`` is a digest of the path of block elements down to here; bit 0 is set if the
    last one has a class, id or role, bit 1 if no article element is around it. ``depth``
    counts those, and ``aside`` says that it lies in a part that is no article, such as a menu. Elements that are not
    closed end with their neighbour or parent; an unclosed comment or script runs to the end.
    """
    # Open elements: name, path, depth, aside. Inline elements are listed only if aside, and inside such.
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
    pieces: list[str] = []
    at, found = 0, True
    while found:
        found = _TAG.search(html, at)
        if stack[-1][0] not in INLINE:
            pieces.append(html[at:found.start()] if found else html[at:])
        at = found.end() if found else len(html)
        tag = found.group() if found else "</html>"
        if tag == "<!--":
            end = html.find("-->", at - 2)
            at = len(html) if end < 0 else end + 3
            continue
        if tag[1] in "!?":
            continue
        name, ends = _NAME.match(tag)[1].lower(), tag[1] == "/"
        labels = [] if ends else [n for m in _LABELS.finditer(tag) for n in (m[1] or m[2] or m[3] or "").lower().split()]
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
            elif ends:
                if stack[-1][0] == name:
                    stack.pop()
            elif name not in VOID and (stack[-1][0] in INLINE or _aside(name, labels, stack[-1][2] > 0)):
                stack.append((name, *stack[-1][1:3], True))
            continue
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield text, *next(e for e in reversed(stack) if e[0] not in INLINE)[1:]
        if ends:
            if any(e[0] == name for e in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in VOID:
            continue
        closed, container = CLOSES.get(name, (_PARAGRAPH, _NONE))
        for k in range(len(stack) - 1, 0, -1):
            if stack[k][0] in closed:
                del stack[k:]
                break
            if stack[k][0] in container or (container is _NONE and stack[k][0] not in INLINE):
                break
        _, path, depth, aside = stack[-1]
        inner = depth + (name in ARTICLE)
        path = xxhash.xxh64_intdigest(f"{name} {' '.join(labels)}", path) & ~3 | bool(labels) | (not inner) << 1
        stack.append((name, path, inner, aside or _aside(name, labels, depth > 0)))
        yield None, *stack[-1][1:]
        if name in RAW:
            end = re.compile(f"</{name}", re.I).search(html, at)
            at = end.start() if end else len(html)


def _signed(n: int) -> int:
    return n - (n >> 63 << 64)


def _text_token(text: str, element: int) -> int:
    return xxhash.xxh64_intdigest(text, element)


def _tokens(batches):
    """Tokens by host: on how many pages each occurs, and a digest of its occurrence vector, summed up in each task."""
    task, page = TaskContext.get().partitionId(), 0
    seen: dict[tuple[str, int, int], list[int]] = {}

    def flush():
        rows = [(host, _signed(t), _signed(e), n, _signed(v)) for (host, t, e), (n, v) in seen.items()]
        seen.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["host", "token", "element", "pages", "vector"])

    for batch in batches:
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page += 1
            counts: dict[tuple[int, int], int] = {}
            for text, element, _, aside in blocks(html):
                if not aside:
                    token = (element, 0) if text is None else (_text_token(text, element), element)
                    counts[token] = counts.get(token, 0) + 1
            counts[0, 0] = 1
            marks = {n: xxhash.xxh64_intdigest(f"{task} {page} {n}") for n in set(counts.values())}
            for (token, element), n in counts.items():
                entry = seen.setdefault((host, token, element), [0, 0])
                entry[0] += 1
                entry[1] ^= marks[n]
            if len(seen) > 500_000:
                yield flush()
    if seen:
        yield flush()


def host_of(url: str) -> Column:
    """The host of a web address in lower case, null without one."""
    host = F.lower(F.regexp_extract(F.col(url), r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _bit(number: Column, bit: int) -> Column:
    return number.bitwiseAND(F.lit(bit)) > 0


def learn_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html", least: int = PAGES) -> DataFrame:
    """``host, template``: per host the tokens of texts that belong to its template.

    A class of tokens counts if it occurs on at least ``least`` pages and holds a text together
    with the element around it. An element without a label of its own (class, id or role)
    looks the same in an article, so its text counts only if it is on all pages of the host.
    Outside marked articles, a text that every page has once needs no element of its own,
    such as an item of a menu.
    Classes are found by grouping on host and vector; none has more tokens than a page.
    """
    sited = pages.select(host_of(url_col).alias("host"), F.col(html_col).alias("html")).dropna()
    tokens = saved(sited.mapInArrow(_tokens, "host string, token bigint, element bigint, pages bigint, vector bigint")
                   .groupBy("host", "token", "element").agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"))
                   .where(F.col("pages") >= least), "page-tokens")
    classes = tokens.groupBy("host", "pages", "vector").agg(
        F.collect_list(F.when(F.col("element") == 0, F.col("token"))).alias("elements"),
        F.collect_list(F.when(F.col("element") != 0, F.struct("token", "element"))).alias("texts"))
    # The token 0 stands for the page itself, so its class is that of all pages.
    on_all = F.array_contains("elements", F.lit(0))
    fixed = F.filter("texts", lambda t: F.when(F.array_contains("elements", t["element"]), on_all | _bit(t["element"], 1))
                     .otherwise(on_all & _bit(t["element"], 2)))
    return saved(classes.select("host", F.explode(fixed).alias("text")).groupBy("host")
                 .agg(F.collect_list("text.token").alias("template")), "templates")


def _article_texts(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The texts of each page's article, or of the whole page without the parts aside if no article is marked."""
    for batch in pages:
        out = []
        for html in batch:
            found = [(text, _signed(_text_token(text, element)), depth) for text, element, depth, aside in blocks(html or "")
                     if text and not aside]
            marked = [f for f in found if f[2]]
            out.append([[f[k] for f in marked or found] for k in (0, 1)])
        yield pd.DataFrame(out, columns=["texts", "tokens"])


def with_article(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """All ``pages`` with a column ``text``: the article of each whole page, its blocks joined by blank lines.

    Menus, page heads and feet, sidebars, notices, adverts, forms, scripts and reader comments
    go, and so do texts of the host's template. Where the template would leave nothing,
    as on a host whose pages are all copies, the texts stay. A null page has an empty
    text; a page without a host has no template. A column ``text`` of the input is replaced.
    """
    kept = [c for c in pages.columns if c != "text"]
    found = pages.select(F.struct(*kept).alias("page"), host_of(url_col).alias("host"),
                         F.pandas_udf(_article_texts, "texts array<string>, tokens array<bigint>")(html_col).alias("found"))
    known = found.join(learn_templates(pages, url_col, html_col), "host", "left")
    open_slots = F.filter("found.texts", lambda text, i: ~F.array_contains("template", F.get("found.tokens", i)))
    texts = F.when(F.size(open_slots) > 0, open_slots).otherwise(F.col("found.texts"))
    return known.select("page.*", F.array_join(texts, "\n\n").alias("text"))
