"""Main text of web pages: every page is compared with the pages at the nearest URLs, then its structure decides.

A page mixes its own text with lines that the site repeats.  Those are found by
comparing each page with its neighbours, the pages of the same host before and
after it in the order of URL paths.  Pages with the same lines show nothing of
the site's frame, so the next that differs takes their place.  The lines of both
are aligned by longest common subsequence.  Lines inside an article are compared
with articles, other lines with other lines.

Menus, footers, adverts, forms, scripts and the like are recognised by their
elements.  Inside an ``article`` or ``main`` element the rest is the page's
text, and lines that a neighbour shares stay: articles quote and repeat each
other.  On a page without such an element, shared lines are deleted.

Pages are sorted in ranges of paths, so a large host is spread over tasks.  Only
hashes of their lines are sorted; the pages themselves are read once more.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tiffin.llm.text import text_slices
from tiffin.operators.relational import prefer_hash_joins
from tiffin.settings import new_run_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HELD_LINES = 50_000  # lines and pages that a task gathers before it sends them on

_UNSEEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)",
    re.S | re.I,
)
# A quote opens a value only after an equals sign; anywhere else it is a character like others.
# A tag that never closes takes the rest of the page, as in browsers.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN = frozenset("head noscript template svg iframe select button".split())  # unseen, and no break in a line
_IN_HEAD = frozenset("base link meta noscript template".split())
_ENDED = {  # open elements that the start of another one ends
    **dict.fromkeys(
        "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
        "header hr main menu nav ol p pre section summary table ul".split(), {"p"}),
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"}, **dict.fromkeys(("thead", "tbody", "tfoot"), {"p", "td", "th", "tr", "thead", "tbody", "tfoot"}),
}
_ASIDE = frozenset("nav footer aside form menu dialog fieldset".split())
_ASIDE_NAMES = re.compile(  # whole names: has-sidebar or related-work say something else
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|primary|secondary|global|mobile|cookie|social|post|entry|article|google)[_-])?"
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|comments?|disqus|respond|cookies?|consent|notices?|"
    r"popup|modal|newsletter|subscribe|share|social|related|breadcrumbs?|pagination|menu|nav\w*|footer|masthead)"
    r"(?:[_-](?:ads?|area|articles|banner|bar|box|buttons?|consent|form|icons|links?|list|menu|notice|popup|posts|section|"
    r"slot|stories|unit|widget|\d+))?(?:$|\s)",
    re.I,
)
_ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def _names(attributes: str) -> dict[str, str]:
    """An element's class, id and role, as far as it has them; the first of equal attributes counts."""
    found: dict[str, str] = {}
    for key, *values in _ATTRIBUTE.findall(attributes):
        if key.lower() in ("class", "id", "role"):
            found.setdefault(key.lower(), "".join(values))
    return found


def _set_aside(name: str, names: dict[str, str], in_article: bool) -> bool:
    if name in _ASIDE or name == "header" and not in_article:
        return True
    if names.get("role", "").lower() in _ASIDE_ROLES or any(map(_ASIDE_NAMES.search, names.values())):
        return name not in ("html", "body", "article", "main")
    return False


def text_blocks(page: str | None) -> tuple[list[str], list[str]]:
    """(blocks inside the article, other blocks) in page order; a block is a run of text without block elements.

    White space, line breaks included, is one space within a block.  Elements
    left open end with the page or their parent.
    """
    article, loose, current = [], [], []
    opened: list[tuple[str, str]] = []  # open elements that aren't inline: (element, kind)
    depth = {"article": 0, "aside": 0, "other": 0}
    text, at = _UNSEEN.sub(" ", page or ""), 0

    def close_block(in_article: bool) -> None:
        if current:
            if block := " ".join(html.unescape("".join(current)).split()):
                (article if in_article else loose).append(block)
            current.clear()

    def close_from(place: int) -> None:
        for _, kind in opened[place:]:
            depth[kind] -= 1
        del opened[place:]

    def add_text(part: str) -> None:
        if opened and opened[-1][0] == "head" and part.strip():
            close_from(len(opened) - 1)
        if not depth["aside"]:
            current.append(part)

    for tag in _TAG.finditer(text):
        if tag.start() > at:
            add_text(text[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if not tag[1] and (name == "body" or opened and opened[-1][0] == "head" and name not in _IN_HEAD):
            close_from(next((i for i, (element, _) in enumerate(opened) if element == "head"), len(opened)))
        if name in _INLINE:
            if name == "br" and not depth["aside"]:
                current.append(" ")
            continue
        in_article = depth["article"] > 0
        if tag[1]:
            for place in range(len(opened) - 1, -1, -1):
                element, kind = opened[place]
                if element == name:
                    close_from(place)
                    break
                if kind == "article" and name not in ("article", "main", "body", "html"):
                    break  # a stray end tag doesn't end the article
            if not depth["aside"] and name not in _HIDDEN:
                close_block(in_article)
            continue
        while opened and opened[-1][0] in _ENDED.get(name, ()):
            close_from(len(opened) - 1)
        if not depth["aside"]:
            if name in _HIDDEN:
                current.append(" ")
            else:
                close_block(in_article)
        if name in _VOID or name == "svg" and tag[0].endswith("/>"):
            continue
        names = _names(tag[3])
        main = name == "main" or names.get("role", "").lower() == "main"
        if depth["aside"] and not in_article and (main or name == "article" and not article):
            # What holds the page's text is a wrapper, whatever its name.
            close_block(False)
            opened[:] = [(element, "other") for element, _ in opened]
            depth.update(aside=0, other=len(opened))
        if name in _HIDDEN or _set_aside(name, names, in_article):
            kind = "aside"
        elif (main or name == "article") and not depth["aside"]:
            kind = "article"
        else:
            kind = "other"
        opened.append((name, kind))
        depth[kind] += 1
    add_text(text[at:])
    close_block(depth["article"] > 0)
    return article, loose


def shared_lines(a: list[int], b: list[int]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of both, found with one machine word per 64 lines of ``b``."""
    common = set(a) & set(b)
    places = [i for i, line in enumerate(a) if line in common]
    a, b = [a[i] for i in places], [line for line in b if line in common]
    where: dict[int, int] = {}
    for j, line in enumerate(b):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]  # zero bits mark where the common subsequence grows
    for line in a:
        row = rows[-1]
        match = row & where.get(line, 0)
        rows.append(((row + match) | (row - match)) & full)
    found, j = [], len(b)
    for i in range(len(a), 0, -1):
        while j and rows[i] >> (j - 1) & 1:
            j -= 1
        if not j:
            break
        if rows[i - 1] >> (j - 1) & 1:
            found.append(places[i - 1])
            j -= 1
    return found[::-1]


def _mark_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of each page's lines: a row for those inside its article and one for the others, as far as it has any.

    ``judged`` marks the row that the page's text comes from; the other only serves its neighbours.
    """
    for batch in text_slices(batches, "html"):
        rows, inside, judged, marks = [], [], [], []
        for row, page in enumerate(batch.column(3).to_pylist()):
            article, loose = text_blocks(page)
            for lines in filter(None, (article, loose)):
                rows.append(row)
                inside.append(lines is article)
                judged.append(lines is article or not article)
                marks.append([xxhash.xxh64_intdigest(x) >> 1 for x in lines])
        yield pa.RecordBatch.from_arrays([
            *(batch.column(i).take(pa.array(rows, pa.int64())) for i in range(3)),
            pa.array(inside, pa.bool_()), pa.array(judged, pa.bool_()), pa.array(marks, pa.list_(pa.int64())),
        ], ["page_id", "url", "content", "inside", "judged", "marks"])


def _beside(kind: pa.DataType):
    names = ["part", "run", "page_id", "url", "content", "marks", "before", "after", "first", "last", "ends"]
    marks = pa.list_(pa.int64())
    kinds = [pa.int32(), pa.int64(), kind, pa.string(), pa.int64(), marks, marks, marks, pa.bool_(), pa.bool_(),
             pa.list_(pa.struct([("host", pa.string()), ("marks", marks)]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Three kinds of rows: pages, runs of pages with the same lines, and the outermost pages of this range.

        Pages come sorted by path.  A run has its own lines and those of its
        neighbours; neighbours beyond the range are left open.
        """
        part, number, rows, held = TaskContext.get().partitionId(), 0, [], 0
        before, current, needed, heads = None, None, False, []  # (host, marks) of the last two runs

        def close(after: tuple | None) -> None:
            nonlocal held, number, needed
            if needed:
                own = [x[1] if x and x[0] == current[0] else None for x in (before, after)]
                rows.append((part, number, None, None, None, current[1], *own, before is None, after is None, None))
                held += len(current[1])
            number, needed = number + 1, False

        def batch_of_rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

        for batch in batches:
            for page_id, url, content, judged, marks, host in zip(*(c.to_pylist() for c in batch.columns[:6]), strict=True):
                if (host, marks) != current:
                    if current:
                        close((host, marks))
                    before, current = current, (host, marks)
                    if len(heads) < 2:
                        heads.append(current)
                if judged:
                    needed = True
                    rows.append((part, number, page_id, url, content, *[None] * 6))
                    held += 1
                if held >= HELD_LINES:
                    yield batch_of_rows()
                    rows, held = [], 0
        if current:
            close(None)
            ends = [{"host": h, "marks": m} for h, m in [*heads, *([before] if before else []), current]]
            rows.append((part, *[None] * 9, ends))
            yield batch_of_rows()

    return run


def neighbours_of_ranges(ends: dict[int, list[tuple]]) -> dict[int, tuple]:
    """For each range, the lines (before its first page, after its last): those of the nearest page that differs."""
    order = [(part, page) for part in sorted(ends) for page in ends[part]]

    def nearest(places: range, page: tuple) -> list[int] | None:
        other = next((order[i][1] for i in places if order[i][1] != page), None)
        return other[1] if other and other[0] == page[0] else None

    found, start = {}, 0
    for part in sorted(ends):
        stop = start + len(ends[part])
        found[part] = nearest(range(start - 1, -1, -1), ends[part][0]), nearest(range(stop, len(order)), ends[part][-1])
        start = stop
    return found


def _shared(beyond: dict[int, tuple]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Places of the lines that a run of pages shares with a neighbour, for runs that have any."""
        for batch in batches:
            rows = []
            for part, number, own, before, after, first, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                others = beyond[part][0] if first else before, beyond[part][1] if last else after
                if found := sorted({i for other in others if other for i in shared_lines(own, other)}):
                    rows.append((part, number, found))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int64(), pa.list_(pa.int32())), strict=True)],
                    ["part", "run", "shared"],
                )

    return run


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "html"):
        texts, counts = [], []
        for page, shared in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
            article, loose = text_blocks(page)
            drop = set(shared or ())
            texts.append("\n".join(article or [line for i, line in enumerate(loose) if i not in drop]))
            counts.append(len(drop))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
            ["page_id", "url", "text", "n_shared"],
        )


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, ``url``, ``text``, ``n_chars`` (the text's code points) and ``n_shared``.

    Blocks are joined by a line break.  A NULL or empty page, or one without
    main text, has the empty text.  ``n_shared`` counts the lines that a
    neighbouring page has too: they stay in an article and are deleted from
    other pages.  A page without a URL, or alone on its host, is compared with
    none and keeps all lines outside menus and the like.  Repeated pages keep
    their rows; other columns are ignored.
    """
    spark = pages.sparkSession
    source = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.xxhash64(F.col(html_col).cast("string")).alias("content"), F.col(html_col).cast("string").alias("html"),
    )
    kind = source.schema["page_id"].dataType
    name, folder = kind.simpleString(), new_run_folder(spark, "html")
    source.where("url IS NOT NULL").mapInArrow(
        _mark_lines, f"page_id {name}, url string, content bigint, inside boolean, judged boolean, marks array<bigint>"
    ).write.parquet(f"{folder}/marks")

    path = F.lower(F.regexp_replace(F.regexp_replace("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://", ""), r"[?#].*$", ""))
    placed = spark.read.parquet(f"{folder}/marks").select(
        "page_id", "url", "content", "judged", "marks",
        F.concat(F.when(F.col("inside"), "article ").otherwise("other "), F.substring_index(path, "/", 1)).alias("host"),
        path.alias("path"),
    ).repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id", "marks")
    placed.mapInArrow(
        _beside(to_arrow_type(kind)),
        f"part int, run bigint, page_id {name}, url string, content bigint, marks array<bigint>, before array<bigint>, "
        "after array<bigint>, first boolean, last boolean, ends array<struct<host: string, marks: array<bigint>>>",
    ).write.parquet(f"{folder}/beside")
    beside = spark.read.parquet(f"{folder}/beside")
    ends = {r.part: [tuple(x) for x in r.ends] for r in beside.where("ends IS NOT NULL").select("part", "ends").collect()}
    runs = beside.where("marks IS NOT NULL").select("part", "run", "marks", "before", "after", "first", "last").mapInArrow(
        _shared(neighbours_of_ranges(ends)), "part int, run bigint, shared array<int>"
    )
    prefer_hash_joins(spark)
    beside.where("content IS NOT NULL").select("part", "run", "page_id", "url", "content").join(runs, ["part", "run"]).select(
        F.col("page_id").alias("_id"), F.col("url").alias("_url"), F.col("content").alias("_content"), "shared"
    ).dropDuplicates(["_id", "_url", "_content"]).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("url") == F.col("_url")) & (F.col("content") == F.col("_content"))
    texts = source.join(shared, same, "left").select("page_id", "url", "html", "shared").mapInArrow(
        _texts, f"page_id {name}, url string, text string, n_shared bigint"
    )
    return texts.select(F.col("page_id").alias(id_col), "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared")


def page_texts(spark, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
