"""Facts pulled from fetched HTML and biography text.

Pages are read where they sit: Arrow batches of those with the wanted elements go through a small reader that follows
opening and closing tags, and everything after that is a Spark expression. No page is ever brought to the driver.
"""

from __future__ import annotations

import calendar
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from courtlens.functions.strings import collapse_ws, strip_ws

#: A tag with quoted attributes that may hold ">", or a comment.
_TAG = re.compile(r"""<!--.*?-->|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^"'>])*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""")


@dataclass
class Element:
    """An element of interest: its attributes as written, and the text of its paragraphs, without tags."""

    tag: str
    attributes: dict[str, str]
    paragraphs: list[str] = field(default_factory=list)
    text: str = ""
    depth: int = 1
    in_paragraph: bool = False


def elements(html: str, wanted: Callable[[str, dict[str, str]], bool]) -> list[Element]:
    """The elements of a page that ``wanted`` picks by tag and attributes, in page order.

    An element ends with the closing tag that matches its opening one, or with the page.
    """
    found: list[Element] = []
    open_: list[Element] = []
    end = 0
    for match in _TAG.finditer(html):
        between, end = html[end : match.start()], match.end()
        for element in open_:
            element.text += between
            if element.in_paragraph:
                element.paragraphs[-1] += between
        if match[2] is None:  # a comment
            continue
        tag, closing = match[2].lower(), match[1] == "/"
        for element in open_:
            if tag == element.tag:
                element.depth += -1 if closing else 1
            if tag == "p":
                element.in_paragraph = not closing
                element.paragraphs += [] if closing else [""]
        open_ = [element for element in open_ if element.depth > 0]
        if not closing:
            attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(match[3])}
            if wanted(tag, attributes):
                found.append(Element(tag, attributes))
                open_.append(found[-1])
    for element in open_:
        element.text += html[end:]
        if element.in_paragraph:
            element.paragraphs[-1] += html[end:]
    return found


def read_pages(pages: DataFrame, rows: Callable[[str], list[tuple]], schema: str) -> DataFrame:
    """The rows that ``rows`` makes of each page's HTML, with its ``page_id``."""
    fields = to_arrow_schema(T.StructType.fromDDL(f"page_id long, {schema}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(page, *row) for page, html in zip(*(c.to_pylist() for c in batch.columns), strict=True) for row in rows(html or "")]
            yield pa.RecordBatch.from_pylist([dict(zip(fields.names, row, strict=True)) for row in found], fields)

    return pages.select("page_id", "html").mapInArrow(run, f"page_id long, {schema}")


def directory_blocks(html: str) -> list[tuple]:
    """Questions and answers of a directory page: position, anchor, whether it is an answer, and its paragraphs."""
    def classes(attributes: dict[str, str]) -> list[str]:
        return attributes.get("class", "").split()

    found = elements(html, lambda _, a: "faq-questions" in classes(a) or "faq-answers" in classes(a))
    answers = ["faq-answers" in classes(e.attributes) for e in found]
    anchors = [e.attributes.get("id" if answer else "data-answer", "") for e, answer in zip(found, answers, strict=True)]
    return [(i, anchor, answer, e.paragraphs) for i, (e, answer, anchor) in enumerate(zip(found, answers, anchors, strict=True)) if anchor]


def extract_directory_entries(pages: DataFrame) -> DataFrame:
    """Judge (name, bio) pairs from directory pages.

    Each element of class ``faq-questions`` names its answer in ``data-answer``; the ``faq-answers`` element with that
    ``id`` holds the biography, the first one if the id repeats. The name is the first non-empty paragraph of the question
    without a leading 'Judge '; the bio is all paragraph text of the answer with white space collapsed. Questions without
    a name or an answer are dropped; when a name repeats, the entry with the largest (page_id, position) wins.
    Returns name, page_id, pos, bio.
    """
    blocks = read_pages(pages.where(F.col("html").contains("faq-questions")), directory_blocks,
                        "pos int, anchor string, answer boolean, paragraphs array<string>")
    by_anchor = blocks.groupBy("page_id", "anchor").agg(
        F.min_by("paragraphs", F.when(F.col("answer"), F.col("pos"))).alias("answer"),
        F.collect_list(F.when(~F.col("answer"), F.struct("pos", "paragraphs"))).alias("questions"))
    pairs = by_anchor.where(F.col("answer").isNotNull()).select("page_id", "answer", F.explode("questions").alias("q"))
    first = F.get(F.filter(F.transform("q.paragraphs", strip_ws), lambda t: t != ""), 0)
    pairs = pairs.select(strip_ws(F.regexp_replace(first, r"^(?i)judge\s+", "")).alias("name"), "page_id", "q.pos",
                         collapse_ws(F.array_join("answer", " ")).alias("bio")).where("name <> ''")
    best = pairs.groupBy("name").agg(F.max_by(F.struct("page_id", "pos", "bio"), F.struct("page_id", "pos")).alias("e"))
    return best.select("name", "e.page_id", "e.pos", "e.bio")


# A phrase runs on while no period followed by white space stands ahead.
_WITHIN_SENTENCE = r"(?:(?!\.\s).)*?"
_DEGREES = ["degree", "J.D.", "LL.B.", "M.B.A.", "Ph.D."]
_SCHOOLING = ["graduated from", "a graduate of", *(f"received {whose}" for whose in ("his", "her", "their"))]


def _any_of(texts) -> str:
    return "(?:" + "|".join(re.escape(t) for t in texts) + ")"


EDUCATION_PATTERN = rf"(?i)\b(?:{_any_of(_SCHOOLING[:2])}|{_any_of(_SCHOOLING[2:])}\b{_WITHIN_SENTENCE}{_any_of(_DEGREES)}).*?(?=\.\s)"
_OFFICES = ["mayor", "gov.", "gov", "governor", "president"]
_MONTHS = [m.lower() for m in calendar.month_name[1:]]


def first_reading(words: Column, read: Callable[[Column], Column]) -> Column:
    """What ``read`` makes of the first word position where it is not null."""
    found = F.transform(F.sequence(F.lit(0), F.size(words) - 1), read)
    return F.get(F.filter(found, lambda x: x.isNotNull()), 0)


def names_from(words: Column, start: Column) -> Column:
    """The words from a position on that can belong to a name: two letters or more, dots allowed.

    A word that goes on with another character gives the part before it and ends the name.
    """
    def add(names: Column, word: Column) -> Column:
        part = F.regexp_extract(word, "^[A-Za-z][A-Za-z.]+", 0)
        return F.struct(F.when(names["open"] & (part != ""), F.concat(names["words"], F.array(part))).otherwise(names["words"]).alias("words"),
                        (names["open"] & (part == word) & (part != "")).alias("open"))

    none = F.struct(F.array().cast("array<string>").alias("words"), F.lit(True).alias("open"))
    return F.aggregate(F.slice(words, start + 1, F.greatest(F.size(words) - start, F.lit(0))), none, add, lambda names: names["words"])


def appointer(words: Column) -> Column:
    """Who appointed a judge: an office after "appointed by" and at least two words of a name."""
    def read(i: Column) -> Column:
        office = F.get(words, i + 2)
        fits = (F.lower(F.get(words, i)).endswith("appointed") & (F.lower(F.get(words, i + 1)) == "by")
                & F.regexp_replace(F.lower(office), "^then-", "").isin(_OFFICES))
        return F.when(fits, F.struct(office.alias("office"), names_from(words, i + 3).alias("names")))

    named = F.transform(F.sequence(F.lit(0), F.size(words) - 1), read)
    first = F.get(F.filter(named, lambda x: F.size(x["names"]) >= 2), 0)
    return F.concat_ws(" ", F.array(first["office"]), first["names"])


def bench_date(words: Column) -> Column:
    """When a judge was appointed, elected or joined, in the words of the text: month, day and year."""
    def read(i: Column) -> Column:
        verb = F.regexp_extract(F.get(words, i), "[A-Za-z]*$", 0)
        on = i + F.when(F.lower(F.get(words, i + 1)) == "on", 1).otherwise(0)
        month = on + F.when(F.lower(F.get(words, on + 1)) == "in", 2).otherwise(1)
        year = F.substring(F.get(words, month + 2), 1, 4)
        fits = (F.lower(verb).isin("appointed", "elected", "joined") & F.lower(F.get(words, month)).isin(_MONTHS)
                & F.get(words, month + 1).rlike("^[0-9]{1,2},?$") & year.rlike("^[0-9]{4}$"))
        return F.when(fits, F.concat_ws(" ", F.array(verb), F.slice(words, i + 2, month - i + 1), F.array(year)))

    return first_reading(words, read)


def extract_bio_facts(bios: DataFrame, bio_col: str = "bio") -> DataFrame:
    """Add education (up to 3 phrases), appointed_by and date_start from bio text."""
    edu = F.slice(F.regexp_extract_all(F.col(bio_col), F.lit(EDUCATION_PATTERN), 0), 1, 3)
    edu = F.transform(edu, lambda e: strip_ws(e))
    read = bios.withColumn("_words", F.split(F.coalesce(bio_col, F.lit("")), " "))
    by = appointer(F.col("_words"))
    return (read
            .withColumn("education", F.when(F.size(edu) > 0, edu))
            .withColumn("appointed_by", F.when(by != "", by))
            .withColumn("date_start", bench_date(F.col("_words")))
            .drop("_words"))


def page_links(html: str) -> list[tuple]:
    """Anchors with an address: position, address as written, and text."""
    found = elements(html, lambda tag, attributes: tag == "a" and "href" in attributes)
    return [(i, e.attributes["href"], e.text) for i, e in enumerate(found)]


def extract_dataset_links(pages: DataFrame) -> DataFrame:
    """Data download and catalogue links of each page.

    Anchors with an href are numbered from 0 in page order.  A link is kept
    as 'download' when its href contains .csv, .xlsx or download, or its
    text contains csv, download or extract (any case); otherwise as
    'catalogue' when the href contains /d/ and the text is non-empty.
    """
    exploded = read_pages(pages, page_links, "pos int, href string, text string").withColumn("text", strip_ws(F.col("text")))
    href, text = F.col("href"), F.col("text")
    ltext = F.lower(text)
    download = (href.contains(".csv") | href.contains(".xlsx") | href.contains("download")
                | ltext.contains("csv") | ltext.contains("download") | ltext.contains("extract"))
    catalogue = href.contains("/d/") & (text != "")
    kind = F.when(download, "download").when(catalogue, "catalogue")
    return (exploded.select("page_id", F.col("pos").cast("int").alias("pos"), "text", "href",
                            kind.alias("kind"))
            .where(F.col("kind").isNotNull()))
