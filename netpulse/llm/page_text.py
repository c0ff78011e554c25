"""Main text of web pages, found with wrappers inferred from all pages of each host.

Pages of a host whose texts stand in the same elements share a template. A template's wrapper lists
these elements with the amount of text in them that changes from page to page, and so shows where
the article is.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from netpulse.llm.storage import bound_text_batches, stored, working_tables
from netpulse.sources.tables import read_table

# Weight of a character that is the same on most pages; one that changes weighs 1.
FIXED_WEIGHT = 0.001

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|math)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^>]*>"
    r"|[^<]+|<",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([a-z:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# An opening tag on the left ends an open element on the right.
ENDS = {name: frozenset(ends.split()) for name, ends in {"li": "li p", "tr": "tr td th p", "td": "td th p", "th": "td th p", "dt": "dt dd p", "dd": "dt dd p", "option": "option"}.items()}
CLOSES_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())

# Parts of an article that don't tell templates apart.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split())

ASIDE_MARKS = "*?!"

# Tags and names of elements that often stand beside the article.
ASIDE_TAGS = frozenset("head nav footer aside button dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice pagination popup promo promoted related respond share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
# Words in the class or id of readers' comments, unless it only says whether there are any.
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
ABOUT_COMMENTS = frozenset("closed count disabled enabled has no open with without".split())
HEADER_NAMES = frozenset("header masthead topbar".split())


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name or text, attributes) of tags and texts; kind is ``open``, ``close`` or ``text``."""
    for found in TOKEN.finditer(page):
        if found[3]:
            yield ("close" if found[2] else "open"), found[3].lower(), found[4]
        elif found[0][0] != "<" or found[0] == "<":
            yield "text", found[0], ""


def names_of(attributes: str) -> tuple[str, frozenset[str]]:
    """An element's class and id without the names that have digits, and the words in its class, id and role.

    ``hidden`` is added for hidden elements and ``*`` for those that hold readers' comments.
    """
    if not attributes or "=" not in attributes:
        return "", frozenset(["hidden"] if re.search(r"\bhidden\b", attributes or "") else [])
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    names = [re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", n).lower()) for k in ("class", "id", "role") for n in found.get(k, "").split()]
    words = [word for name in names for word in name]
    if any(COMMENT_NAMES.intersection(name) and not ABOUT_COMMENTS.intersection(name) for name in names):
        words.append("*")
    hidden = re.search(r"display\s*:\s*none", found.get("style", "")) or found.get("aria-hidden") == "true"
    label = "".join(sign + " ".join(n for n in found.get(k, "").split() if not re.search(r"\d", n)) for sign, k in ((".", "class"), ("#", "id")))
    return label, frozenset(words + ["hidden"] * bool(hidden))


def blocks(page: str) -> Iterator[tuple[str, str]]:
    """Every text block of a page with its element's path, one line for each element.

    The path leaves out inline elements and ends before plain parts of an article. A line starts
    with ``*`` if the element holds readers' comments by its name, with ``?`` if the name suggests that
    it stands beside the article, and with ``!`` if its tag does. Character references are decoded and white space inside a block becomes one space.
    """
    path: list[tuple[str, str]] = []  # name, line
    text: list[str] = []

    def ended() -> Iterator[tuple[str, str]]:
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            outer = [p for p in path if p[0] not in INLINE]
            while outer and outer[-1][0] in PROSE and outer[-1][1][0] not in ASIDE_MARKS:
                outer.pop()
            yield "\n".join(p[1] for p in outer), joined

    for kind, name, attributes in tokens(page):
        if kind == "text":
            text.append(name)
        elif kind == "open":
            if name not in INLINE:
                yield from ended()
                ends = ENDS.get(name, frozenset("p" if name in CLOSES_PARAGRAPH else ""))
                while path and (path[-1][0] in ends or path[-1][0] in INLINE and any(p[0] in ends for p in path)):
                    path.pop()
            elif name == "br":
                text.append(" ")
            label, words = names_of(attributes)
            if name in ("html", "body", "main") or name == "article" and "*" not in words or name in INLINE and name not in VOID:
                path.append((name, name))
            elif name not in VOID:
                inside = any(p[0] in ("article", "main") for p in path)
                named = name == "form" or bool(words & ASIDE_NAMES) or "hidden" in words
                named |= not inside and (name == "header" or bool(words & HEADER_NAMES))
                path.append((name, ("*" if "*" in words else "!" if name in ASIDE_TAGS else "?" if named else "") + name + label))
        else:
            if name not in INLINE:
                yield from ended()
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == name:
                    del path[i:]
                    break
    yield from ended()


def template_blocks(page: str) -> tuple[int, list[str], list[tuple[int, str]]]:
    """A page's template, the template's paths in order, and the text blocks by their path's number."""
    found = list(blocks(page))
    paths = sorted({path for path, _ in found})
    numbers = {path: i for i, path in enumerate(paths)}
    return _digest("\0".join(paths)), paths, [(numbers[path], text) for path, text in found]


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def article_paths(weights: dict[str, float]) -> list[str]:
    """The paths of a template that belong to the article, from the weight of the text at each.

    Readers' comments are never part of it, however long they are. Another element that seems to stand
    beside the article does so only if it weighs less than the text outside such elements; one whose tag
    says so may weigh up to four times as much, and where an ``article`` or ``main`` element outside has a
    tenth of all weight, none is taken for the article. The article
    is in the innermost element with nearly all of the remaining weight; an ``article`` or
    ``main`` element ends the search.
    """
    split = {path: tuple(path.split("\n")) if path else () for path in weights}
    around: set[tuple[str, ...]] = set()  # elements around the article, whatever their names say

    def outermost(path: tuple[str, ...]) -> tuple[str, ...] | None:
        return next((path[:i] for i in range(1, len(path) + 1) if path[i - 1][0] in ASIDE_MARKS and path[:i] not in around), None)

    while True:
        sums: dict[tuple[str, ...] | None, float] = {None: 0.0}
        for path, weight in weights.items():
            beside = outermost(split[path])
            sums[beside] = sums.get(beside, 0.0) + weight
        plain = sums.pop(None)
        named = sum(w for path, w in weights.items() if outermost(split[path]) is None and re.search(r"^(article|main)\b", path, re.M))
        sums = {e: weight for e, weight in sums.items() if e[-1][0] != "*"}
        wrong = {e for e, weight in sums.items() if weight >= plain * (4 if e[-1][0] == "!" else 1)}
        if not wrong or named > 0.1 * (plain + sum(sums.values())):
            break
        around.add(max(wrong, key=lambda e: (sums[e], e)))

    kept = {path: weight for path, weight in weights.items() if outermost(split[path]) is None}
    total, found = sum(kept.values()), ()
    while not (found and re.match(r"(article|main)\b", found[-1])):
        inner: dict[tuple[str, ...], float] = {}
        for path, weight in kept.items():
            if len(split[path]) > len(found) and split[path][: len(found)] == found:
                step = split[path][: len(found) + 1]
                inner[step] = inner.get(step, 0.0) + weight
        best = max(inner, key=lambda e: (inner[e], e), default=None)
        if best is None or inner[best] < 0.8 * total or re.match(r"[*?!]?(p|h\d|li|td|blockquote|pre)\b", best[-1]):
            break
        found = best
    return [path for path in kept if split[path][: len(found)] == found]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``template`` and the numbers of its ``article`` paths, from all distinct pages.

    ``pages`` has ``host`` and ``html``. A text is fixed if it stands at the same path on more than
    half of the host's pages that have this path, and on two at least.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for page in batch.column("html").to_pylist():
                template, paths, found = template_blocks(page)
                texts = [{"path": paths[i], "text": _digest(text), "chars": len(text)} for i, text in dict.fromkeys(found)]
                rows.append({"template": template, "page": _digest(page), "texts": texts})
            table = pa.array(rows, pa.struct([("template", pa.int64()), ("page", pa.int64()), ("texts", texts_type)]))
            yield pa.RecordBatch.from_arrays([batch.column("host"), *table.flatten()], names=["host", "template", "page", "texts"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for row in batch.column("weights").to_pylist():
                weights = {w["path"]: w["weight"] for w in sorted(row, key=lambda w: w["path"])}
                article = set(article_paths(weights))
                chosen.append([i for i, path in enumerate(weights) if path in article])
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("template"), pa.array(chosen, pa.list_(pa.int32()))], names=["host", "template", "article"])

    texts_type = pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64()), ("chars", pa.int32())]))
    with working_tables(pages.sparkSession, "page_templates") as store:
        described = pages.where("html IS NOT NULL").select("host", "html").mapInArrow(describe, "host string, template long, page long, texts array<struct<path string, text long, chars int>>")
        described = store(described.dropDuplicates(["host", "page"]))
        counts = described.select("host", "template", F.inline("texts")).groupBy("host", "template", "path", "text", "chars").agg(F.count("*").alias("n"))
        having = described.select("host", F.explode(F.array_distinct("texts.path")).alias("path")).groupBy("host", "path").agg(F.count("*").alias("pages"))
        repeated = counts.groupBy("host", "path", "text").agg(F.sum("n").alias("places")).where("places > 1")
        fixed = repeated.join(having, ["host", "path"]).where("2 * places > pages").select("host", "path", "text", F.lit(FIXED_WEIGHT).alias("each"))
        weights = counts.join(fixed, ["host", "path", "text"], "left").groupBy("host", "template", "path").agg(F.sum(F.col("n") * F.col("chars") * F.coalesce("each", F.lit(1.0))).alias("weight"))
        wrappers = weights.groupBy("host", "template").agg(F.collect_list(F.struct("path", "weight")).alias("weights"))
        return stored(wrappers.mapInArrow(choose, "host string, template long, article array<int>"), "page_wrappers")


def with_main_text(pages: DataFrame, *, url_column: str = "url", html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of every page; empty where there is none, or where the html is null.

    Blocks of the text are joined by empty lines. Pages without a readable host count as one host.
    An input column named ``text_column`` is replaced.
    """
    bound_text_batches(pages)
    pages = pages.drop(text_column)
    host = F.coalesce(F.lower(F.regexp_extract(url_column, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    wrappers = infer_wrappers(pages.select(host.alias("host"), F.col(html_column).alias("html")))
    columns = pages.columns

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [template_blocks(page or "") for page in batch.column(html_column).to_pylist()]
            blocks_found = pa.array([[{"path": i, "text": text} for i, text in f[2]] for f in found], pa.list_(pa.struct([("path", pa.int32()), ("text", pa.string())])))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array([f[0] for f in found], pa.int64()), blocks_found], names=[*columns, "__template", "__blocks"])

    block = T.StructType([T.StructField("path", T.IntegerType()), T.StructField("text", T.StringType())])
    parts = pages.mapInArrow(split, T.StructType([*pages.schema.fields, T.StructField("__template", T.LongType()), T.StructField("__blocks", T.ArrayType(block))]))
    wrappers = wrappers.select(F.col("host").alias("__host"), F.col("template").alias("__of"), F.col("article").alias("__article"))
    joined = parts.join(wrappers, (host == F.col("__host")) & (F.col("__template") == F.col("__of")), "left")
    article = F.filter("__blocks", lambda b: F.array_contains("__article", b["path"]))
    text = F.coalesce(F.array_join(F.transform(article, lambda b: b["text"]), "\n\n"), F.lit(""))
    return joined.select(*columns, text.alias(text_column))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    return with_main_text(read_table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
