"""Main text of web pages.

Boilerplate is what the pages of a host share. Markup first leaves out menus,
forms, adverts and the like, and what stands beside an ``article`` or ``main``
element. The words that remain on all pages of a host form one stream. Its
suffixes are put in order of their first ``RUN_WORDS`` words, so that repeated
runs become neighbours, and words covered by runs that a good share of the
host's pages repeat are removed. All other runs stay. Pages with equal blocks
count as one, so copies of an article are no boilerplate. Within an ``article``
or ``main`` element it takes more pages, as articles quote each other.
"""

from __future__ import annotations

import html as html_module
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_table, stored
from marketlake.llm.url_rules import with_address
from marketlake.llm.words import WHITE_SPACE, byte_table, window_hashes, word_blocks

RUN_WORDS = 8
# Boilerplate stands on at least this share of a host's different pages; what
# fewer of them repeat is a quotation.
MIN_SHARE = 0.2
# Within an article or main element it stands on half of them, at least so many,
# and is the smaller part of the text. Otherwise pages are versions of one article.
ARTICLE_SHARE, ARTICLE_PAGES = 0.5, 5
# The stream of a large host is put in order in parts made from about this much HTML.
PART_BYTES = 32 << 20

# A comment, a declaration, or a tag with its attributes.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
_UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!][^>]*\Z")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title noscript iframe xmp".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_NOT_TEXT = _RAW | set("head nav footer header aside form menu dialog template svg object canvas audio video button select datalist search".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())
# How far an element is excluded: the header of an article only keeps headings.
_KEPT, _HEADER, _EXCLUDED = range(3)
_MAIN = {"article", "main"}
# Class, id and role names that mark what is not the page's own text.
_MARKED = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer header menu nav navbar navigation newsletter notice notices popup promo replies share sharing sidebar social sponsored subscribe".split()
)
# Words that such names are combined with. Any other word changes the sense, as
# in "no-sidebar" or "social-history".
_NEUTRAL = set(
    "area bar block body bottom box buttons card col column container content desktop entry form global group heading icons inline inner item items layout "
    "left lg links list main md menu mobile module outer page panel post primary right row secondary section signup site slot sm sticky text title top unit widget wrap wrapper".split()
)


def _is_marked(attributes: str) -> bool:
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            parts = {part for part in re.split(r"[\d_-]+", name) if part}
            if parts & _MARKED and parts <= _MARKED | _NEUTRAL:
                return True
    return False


def page_blocks(page: str) -> tuple[list[str], bool]:
    """The text blocks of a page's content, and whether its markup names the content.

    If it does not, the blocks are all those that markup does not rule out.
    """
    inside: list[str] = []  # blocks within article or main
    outside: list[str] = []
    stack: list[tuple[str, int, int]] = []  # name, how far excluded, depth of main elements
    parts: list[str] = []
    named, at = False, 0

    def close_block() -> None:
        text = " ".join(html_module.unescape("".join(parts)).split())
        parts.clear()
        if text:
            (inside if stack and stack[-1][2] else outside).append(text)

    def take(text: str) -> None:
        if text and not (stack and stack[-1][1] != _KEPT):
            parts.append(text)

    while tag := _MARKUP.search(page, at):
        take(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            close_block()
        elif name == "br":
            take(" ")
        if tag[1]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            continue
        if name in _RAW:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _VOID:
            continue
        excluded, depth = (stack[-1][1], stack[-1][2]) if stack else (_KEPT, 0)
        if name in _MAIN:
            # An article within an article is a comment or a teaser.
            if name == "article" and any(s[0] == "article" for s in stack):
                excluded = _EXCLUDED
            named, depth = named or excluded == _KEPT, depth + 1
        elif name == "header" and depth and excluded == _KEPT:
            excluded = _HEADER
        elif name not in ("html", "body") and (name in _NOT_TEXT or _is_marked(tag[3])):
            excluded = _EXCLUDED
        elif name in _HEADINGS and excluded == _HEADER:
            excluded = _KEPT
        stack.append((name, excluded, depth))
    take(_UNFINISHED_TAG.sub("", page[at:]))
    close_block()
    return (inside, True) if named else (outside, False)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that markup leaves of each page, and the part of its host's stream they belong to.

    Equal pages always share a part, and those of one batch are sent once.
    """
    for batch in batches:
        hosts, parts, found = batch.column(0).to_pylist(), batch.column(1).to_pylist(), {}
        for host, count, page in zip(hosts, parts, batch.column(2).to_pylist(), strict=True):
            blocks = page_blocks(page)[0] if page else []
            digest = blake2b("\n".join(blocks).encode(), digest_size=16).digest()
            found[host, digest] = (int.from_bytes(digest[:7]) % count, " ".join(blocks))
        columns = [[host for host, _ in found], [part for part, _ in found.values()], [digest for _, digest in found], [stream for _, stream in found.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.binary(), pa.string()), strict=True)], ["host", "part", "digest", "stream"])


def suffix_ranks(words: np.ndarray, width: int) -> np.ndarray:
    """The rank of each suffix by its first ``width`` words, a power of two; equal ones share it.

    Ranks by one word give those by two, and so on. The last suffixes are shorter.
    """
    ranks, length = np.unique(words, return_inverse=True)[1] + 1, 1
    while length < width:
        after = np.r_[ranks[length:], np.zeros(min(length, len(ranks)), np.int64)]
        ranks = np.unique(ranks * (len(ranks) + 1) + after, return_inverse=True)[1] + 1
        length *= 2
    return ranks


def _repeats(pages: pa.Table) -> pa.Table:
    """The runs that several pages of a part hold, with how many do; a null run counts the pages."""
    _, first = np.unique(np.array(pages.column("digest").to_pylist(), object), return_index=True)
    different = pages.take(pa.array(np.sort(first)))
    streams = different.column("stream").cast(pa.large_string()).combine_chunks()
    blocks = list(word_blocks(streams, byte_table(WHITE_SPACE, fold_case=False)))
    words = np.concatenate([np.zeros(0, np.uint64), *(block.hashes for block in blocks)])
    page = np.concatenate([np.zeros(0, np.int64), *(block.rows + block.first_row for block in blocks)])
    starts = np.flatnonzero(page[: max(0, len(page) - RUN_WORDS + 1)] == page[RUN_WORDS - 1 :])
    ranks = suffix_ranks(words, RUN_WORDS)[starts]
    order = np.argsort(ranks, kind="stable")  # pages stay in order within a rank
    ranks, starts = ranks[order], starts[order]
    new_run = np.diff(ranks, prepend=0) != 0
    new_page = new_run | (np.diff(page[starts], prepend=-1) != 0)
    begins = np.flatnonzero(new_run)
    holders = np.add.reduceat(new_page.astype(np.int64), begins) if len(begins) else np.zeros(0, np.int64)
    runs = window_hashes(words, RUN_WORDS)[starts[begins[holders > 1]]].view(np.int64)
    host = pages.column("host")[0].as_py()
    columns = [pa.array([host] * (len(runs) + 1), pa.string()), pa.array([None, *runs.tolist()], pa.int64()), pa.array([len(different), *holders[holders > 1].tolist()], pa.int64())]
    return pa.Table.from_arrays(columns, ["host", "run", "n"])


def _own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each page without the words that its host's shared runs cover."""
    table = byte_table(WHITE_SPACE, fold_case=False)
    for batch in batches:
        texts = []
        for page, *shared in zip(batch.column(2).to_pylist(), batch.column(3), batch.column(4), strict=True):
            blocks, named = page_blocks(page) if page else ([], True)
            runs = shared[named]
            if blocks and runs.is_valid and len(runs):
                words = next(word_blocks(pa.array([" ".join(blocks)], pa.large_string()), table)).hashes
                starts = np.flatnonzero(np.isin(window_hashes(words, RUN_WORDS).view(np.int64), runs.values.to_numpy()))
                covered = np.unique(np.add.outer(starts, np.arange(RUN_WORDS)))
                if len(covered) and not (named and 2 * len(covered) > len(words)):
                    blocks = _without(blocks, set(covered.tolist()))
            texts.append("\n\n".join(blocks))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])


def _without(blocks: list[str], covered: set[int]) -> list[str]:
    """What is left of the blocks without some of their words."""
    kept, at = [], 0
    for block in blocks:
        words = block.split(" ")
        kept.append(" ".join(w for i, w in enumerate(words, at) if i not in covered))
        at += len(words)
    return [block for block in kept if block]


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_share: float = MIN_SHARE) -> DataFrame:
    """The key, url and main ``text`` of every page, its blocks joined by an empty line.

    Character references are decoded and white space within a block becomes
    one space. A null or empty page has empty text. A run of words is
    boilerplate if at least ``min_share`` of a host's different pages hold it,
    and two of them, or more within an article; on a host with several parts, a part counts those of its
    pages that hold a run if they are two or more. Pages with a null or odd url
    have no host, so they keep all that markup leaves. Other columns are left
    out.
    """
    kind = pages.schema[key].dataType.simpleString()
    rows = with_address(pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(html).alias("html")))
    hosted = rows.where("host != ''")
    parts = stored(hosted.groupBy("host").agg(F.ceil(F.sum(F.octet_length("html")) / PART_BYTES).alias("parts")), "hosts")
    streams = hosted.join(parts, "host").select("host", F.greatest("parts", F.lit(1)).alias("parts"), "html").mapInArrow(_streams, "host string, part long, digest binary, stream string")
    counts = streams.groupBy("host", "part").applyInArrow(_repeats, "host string, run long, n long").groupBy("host", "run").agg(F.sum("n").alias("n"))
    counts = stored(counts, "repeated-runs")
    sizes = counts.where("run IS NULL").select("host", F.col("n").alias("n_pages"))
    common = counts.where("run IS NOT NULL").join(sizes, "host").where(F.col("n") >= min_share * F.col("n_pages"))
    often = (F.col("n") >= ARTICLE_SHARE * F.col("n_pages")) & (F.col("n") >= ARTICLE_PAGES)
    shared = stored(common.groupBy("host").agg(F.collect_list("run").alias("runs"), F.collect_list(F.when(often, F.col("run"))).alias("frequent")), "shared-runs")
    found = rows.join(shared, "host", "left").select("id", "url", "html", "runs", "frequent").mapInArrow(_own_text, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(key), F.col("url").alias(url), "text")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page with its url and length in characters."""
    found = extract_text(read_table(spark, sf_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
