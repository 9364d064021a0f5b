"""Main text of web pages: the best-scoring run of words and tags, with weights from labelled pages."""

from __future__ import annotations

import html
import math
import re
from collections import ChainMap, Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.frames import add_columns
from payloom.llm.shared import stored
from payloom.llm.words import slices

#: Comments, elements whose content is no text, and tags; a tag may be cut off at the page's end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|svg|iframe|select|textarea)\b.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>
    |<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)
    |<[!?][^>]*(?:>|\Z)|</?\Z""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that may go without an end tag: what a start tag ends, unless one of the last stands between.
PARAGRAPH = (frozenset({"p"}), frozenset("button caption object table td th".split()))
IMPLIED_ENDS = {name: PARAGRAPH for name in """address article aside blockquote center details dialog div dl fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre search section summary table ul""".split()} | {
    "li": (frozenset({"li"}), frozenset({"ul", "ol", "menu"})),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "td": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "th": (frozenset({"td", "th"}), frozenset({"tr", "table"})),
    "tr": (frozenset({"tr"}), frozenset({"table"})),
    "tbody": (frozenset({"thead", "tbody"}), frozenset({"table"})),
    "tfoot": (frozenset({"thead", "tbody"}), frozenset({"table"})),
    "option": (frozenset({"option"}), frozenset({"datalist"})),
}
#: Elements that tell what their text is for, beside class names, ids and roles.
SECTIONS = frozenset("article aside button dialog fieldset figcaption footer form header main menu nav section title".split())
#: Names that mark text around an article, before any page is seen.
AROUND = frozenset("""ad ads advert advertisement adverts aside author-bio banner breadcrumb breadcrumbs button comment comments
    complementary contentinfo cookie cookies consent dialog disqus fieldset footer form header menu modal nav navbar navigation newsletter
    notice popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe title widget""".split())
#: Names that mark an article.
WITHIN = frozenset("article content entry-content main post-content story".split())
#: What those names count before any page is seen, in words.
PRIOR = 50.0
#: The names with the most words, whose weights every task holds; others are joined to their pages.
MOST_NAMES = 10_000


@dataclass
class Piece:
    """A text between two tags, with the names of the elements around it."""

    text: str
    names: tuple[str, ...]
    tags: list[str] = field(default_factory=list)  # those since the piece before
    breaks: bool = False  # a new block starts before it


def pieces(page: str) -> Iterator[Piece]:
    """The texts of a page in order.

    Paragraphs, list items and table cells without an end tag end where the next one or a block
    starts; other unclosed elements end with the one around them.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    opened: Counter[str] = Counter()
    names: tuple[str, ...] = ()
    tags, breaks, at = [], True, 0
    for m in MARKUP.finditer(page):
        if m.start() > at and (text := page[at : m.start()]).strip():
            yield Piece(text, names, tags, breaks)
            tags, breaks = [], False
        elif m.start() > at:
            tags.append(" ")
        at = m.end()
        closing, name, attributes = (m[2], m[3], m[4]) if m[3] else (m[5], m[6], m[7])
        if not name:
            continue
        name = name.lower()
        tags.append(name)
        breaks |= name not in INLINE and name != "br"
        if not closing and name in IMPLIED_ENDS:
            ended, shields = IMPLIED_ENDS[name]
            if any(opened[x] for x in ended):
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in ended or stack[i][0] in shields), 0)
                if stack[depth][0] in ended:
                    names = stack[depth][1]
                    opened.subtract(x for x, _ in stack[depth:])
                    del stack[depth:]
        if name in VOID:
            continue
        if not closing:
            own = [name] if name in SECTIONS else []
            if attributes and "=" in attributes:
                own += [w for x in NAMES.findall(attributes) for w in "".join(x).lower().split()]
            stack.append((name, names))
            opened[name] += 1
            if own and names[-len(own) :] != tuple(own):  # the same names again tell nothing new
                names = names + tuple(own)
        elif opened[name]:
            while (top := stack.pop())[0] != name:
                opened[top[0]] -= 1
            opened[name] -= 1
            names = top[1]
    if (text := page[at:]).strip():
        yield Piece(text, names, tags, breaks)


def _labelled(names: tuple[str, ...]) -> bool:
    """Whether a labelled page marks this text as its article's."""
    return "article" in names and not AROUND.intersection(names[names.index("article") :])


@dataclass
class Weights:
    """Scores of words by the names around them, and of tags."""

    names: Mapping[str, float]
    tags: Mapping[str, float]

    @classmethod
    def of(cls, counts: dict[tuple[str, str], tuple[int, int]]) -> Weights:
        """From (kind, name) to its counts inside and outside of articles."""
        names = {}
        for name in AROUND | WITHIN | {n for kind, n in counts if kind == "name"}:
            inside, outside = counts.get(("name", name), (0, 0))
            inside, outside = inside + PRIOR * (name in WITHIN), outside + PRIOR * (name in AROUND)
            names[name] = max(-2.0, min(1.0, math.log((inside + 1) / (outside + 1))))
        tags = {n: -0.02 - 0.2 * out / (inside + out) for (kind, n), (inside, out) in counts.items() if kind == "tag"}
        return cls(names, tags)

    def with_rare(self, counts: dict[tuple[str, str], tuple[int, int]]) -> Weights:
        """These weights and those of further names."""
        rare = Weights.of(counts)
        names = {n: rare.names[n] for kind, n in counts if kind == "name"}
        return Weights(ChainMap(names, self.names), ChainMap(rare.tags, self.tags))

    def word(self, names: tuple[str, ...]) -> float:
        """The innermost telling name decides; a header or title inside an article's region belongs to it."""
        for i in range(len(names) - 1, -1, -1):
            weight = self.names.get(names[i], 0.0)
            if abs(weight) >= 0.5 and not (names[i] in ("header", "title") and WITHIN.intersection(names[:i])):
                return weight
        return 0.5


def extract(page: str, weights: Weights) -> str:
    """The text of the contiguous region with the highest sum of word and tag scores.

    One scan keeps the best sum that ends at each piece and where it began. Texts with a negative
    score inside the region, such as an advert between paragraphs, are left out.
    """
    found = list(pieces(page))
    scores = [weights.word(p.names) for p in found]
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, (piece, score) in enumerate(zip(found, scores, strict=True)):
        total += sum(weights.tags.get(t, -0.1) for t in piece.tags if t != " ")
        if total <= 0:
            total, start = 0.0, i
        if score > 0 or not WITHIN.intersection(piece.names):  # an advert inside an article doesn't end it
            total += score * len(piece.text.split())
        if total > best:
            best, region = total, (start, i + 1)
    blocks: list[list[str]] = []
    new = True
    for piece, score in list(zip(found, scores, strict=True))[slice(*region)]:
        new |= piece.breaks
        if score > 0:
            if new or not blocks:
                blocks.append([])
            elif " " in piece.tags or "br" in piece.tags:
                blocks[-1].append(" ")
            blocks[-1].append(piece.text)
            new = False
    return "\n".join(t for b in blocks if (t := " ".join(html.unescape("".join(b)).split())))


def count_names(pages: DataFrame) -> DataFrame:
    """Count words and tags inside and outside of articles, over all pages that mark theirs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in slices(batches, "html"):
            for page in batch["html"].to_pylist():
                for piece in pieces(page):
                    counts, n = (inside if _labelled(piece.names) else outside), len(piece.text.split())
                    for name in set(piece.names):
                        counts["name", name] += n
                    for tag in piece.tags:
                        counts["tag", tag] += 1
        keys = list(inside | outside)
        columns = [k for k, _ in keys], [n for _, n in keys], [inside[k] for k in keys], [outside[k] for k in keys]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)], names=["kind", "name", "inside", "outside"])

    return (
        pages.filter(F.lower("html").contains("<article")).select("html")
        .mapInArrow(run, "kind string, name string, inside long, outside long")
        .groupBy("kind", "name").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    )


def _rare_names(pages: DataFrame, rare: DataFrame, common: set[tuple[str, str]]) -> DataFrame:
    """For each page (``html_hash``) the counts of those of its names and tags that are ``rare``."""
    shipped = pages.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = []
            for key, page in zip(batch["html_hash"].to_pylist(), batch["html"].to_pylist(), strict=True):
                found = {x for p in pieces(page or "") for x in [*(("name", n) for n in p.names), *(("tag", t) for t in p.tags)]}
                rows += [(key, *x) for x in found - shipped.value]
            columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["html_hash", "kind", "name"])

    found = pages.select(F.xxhash64("html").alias("html_hash"), "html").mapInArrow(run, "html_hash long, kind string, name string").distinct()
    return found.join(rare, ["kind", "name"]).groupBy("html_hash").agg(F.collect_list(F.struct("kind", "name", "inside", "outside")).alias("rare_names"))


def extract_main_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns of every page with ``text``, its article's, and ``n_chars`` of that.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined in page order by one line feed. Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts and comments are left out.

    A null or empty page, and one without any text that scores above zero, gives an empty text.
    Pages without tags are all text. Repeated rows each get their row.
    """
    keep = [c for c in keep or pages.columns if c not in ("html", "text", "n_chars")]
    counts = stored(count_names(pages))
    top = counts.orderBy(F.desc(F.col("inside") + F.col("outside")), "kind", "name").limit(MOST_NAMES).collect()
    common = {(r.kind, r.name): (r.inside, r.outside) for r in top}
    shipped = pages.sparkSession.sparkContext.broadcast(Weights.of(common))
    rows = pages.select(*keep, "html")
    several = counts.count() > len(common)
    if several:
        rare = counts.join(pages.sparkSession.createDataFrame(list(common), "kind string, name string"), ["kind", "name"], "left_anti")
        rows = rows.withColumn("html_hash", F.xxhash64("html")).join(_rare_names(pages, rare, set(common)), "html_hash", "left")

    def run(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        rare = batch["rare_names"].to_pylist() if several else [None] * len(batch)
        texts = [
            extract(page or "", shipped.value.with_rare({(r["kind"], r["name"]): (r["inside"], r["outside"]) for r in own}) if own else shipped.value)
            for page, own in zip(batch["html"].to_pylist(), rare, strict=True)
        ]
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    return add_columns(rows, run, "text string, n_chars long", keep, text="html")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{input_dir}/pages.parquet"), ["page_id", "url"])
