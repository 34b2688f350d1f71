"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed, and Spark counts the pages per host that contain each hash.
Subtrees found on a large fraction or a large number of pages are treated as the site's template
and removed, regardless of their markup. Pages are deduplicated before counting, so a heavily
duplicated article is not mistaken for a template.

Elements marked up as navigation, ads, comments or similar boilerplate are also removed, since no
template can be learned for a host with few pages. If a page has an article or main region that
still contains text, everything outside that region is dropped.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import digest, isolate_columns, checkpoint_and_free_shuffles
from blotter.llm.html_outline import ARTICLE, PAGE, Outline
from blotter.operators.skew import lookup_join

_HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]+)"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's distinct pages that must contain a template subtree.

    A large host may have many layouts, so the fraction is waived at `pages_at_any_share` pages.
    Articles quote each other, so the thresholds inside an article are higher and never waived.
    """

    pages: int = 3
    share: float = 0.5
    pages_in_article: int = 10
    share_in_article: float = 0.9
    pages_at_any_share: int = 100


def learn_page_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return the `template` of each page that has one, keyed by `host` and the HTML digest `page`.

    A template maps subtree hashes to whether they are frequent enough to remove from articles too.
    It holds only the page's own subtrees, so it stays small however many layouts the host has.
    """

    @F.arrow_udf("array<long>")
    def hash_subtrees_udf(html: pa.Array) -> pa.Array:
        outlines = map(Outline, html.to_pylist())
        hashes = [
            sorted({tree.signature for tree in outline.subtrees})
            for outline in outlines
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    with_host = pages.select(_host().alias("host"), "html").filter("host <> ''")
    page_signatures = checkpoint_and_free_shuffles(
        with_host.select(
            "host",
            _page_digest().alias("page"),
            hash_subtrees_udf(_html()).alias("signatures"),
        )
    )
    subtrees = page_signatures.select(
        "host", "page", F.explode("signatures").alias("signature")
    )
    entries = F.collect_set(F.struct("signature", "in_article"))
    return (
        lookup_join(
            subtrees,
            _find_template_signatures(page_signatures, thresholds),
            ["host", "signature"],
        )
        .groupBy("host", "page")
        .agg(F.map_from_entries(entries).alias("template"))
    )


def extract_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Add the main `text` of each page's full `html`, learning templates per host in `url`.

    Blocks keep their page order and are separated by a blank line. Character references are
    decoded, and whitespace within a block is collapsed to one space. Null or empty HTML produces
    empty text. A page whose URL is null or has no host gets no template. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    df, restore = isolate_columns(pages, "url", "html")

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array, template: pa.Array) -> pa.Array:
        pairs = zip(html.to_pylist(), template.to_pylist())
        return pa.array(
            [extract_main_text(page, dict(entries or ())) for page, entries in pairs],
            pa.string(),
        )

    keyed = df.withColumns({"host": _host(), "page": _page_digest()})
    with_template = lookup_join(
        keyed, learn_page_templates(df, thresholds), ["host", "page"], "left"
    )
    return restore(
        with_template.withColumn("text", extract_text_udf(_html(), "template")), "text"
    )


def extract_main_text(html: str, template: Mapping[int, bool]) -> str:
    """Extract the main text of one page, excluding the subtrees in its site's `template`."""
    outline = Outline(html)
    blocks = dict(enumerate(outline.blocks))
    for signature, start, end in outline.subtrees:
        if signature in template:
            for i in range(start, end):
                if template[signature] or outline.blocks[i].region != ARTICLE:
                    blocks.pop(i, None)
    region = max((block.region for block in blocks.values()), default=PAGE)
    return "\n\n".join(
        block.text
        for block in blocks.values()
        if block.region == region and (region == ARTICLE or not block.only_links)
    )


def _find_template_signatures(
    page_signatures: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return each template `signature` per `host`; `in_article` flags those removed in articles."""
    deduplicated = checkpoint_and_free_shuffles(
        page_signatures.select("host", "signatures").distinct()
    )
    signature_counts = (
        deduplicated.select("host", F.explode("signatures").alias("signature"))
        .groupBy("host", "signature")
        .count()
        .filter(F.col("count") >= thresholds.pages)
    )
    host_page_counts = deduplicated.groupBy("host").agg(F.count("*").alias("n_pages"))
    share = F.col("count") / F.col("n_pages")
    in_article = (F.col("count") >= thresholds.pages_in_article) & (
        share >= thresholds.share_in_article
    )
    return (
        lookup_join(signature_counts, host_page_counts, ["host"], "left")
        .filter(
            (share >= thresholds.share)
            | (F.col("count") >= thresholds.pages_at_any_share)
        )
        .select("host", "signature", in_article.alias("in_article"))
    )


def _page_digest() -> Column:
    return digest(_html())


def _host() -> Column:
    return F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1)


def _html() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit(""))
