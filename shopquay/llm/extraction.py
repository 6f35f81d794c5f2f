"""Extract main text from HTML with a linear-chain conditional random field over leaf blocks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopquay.llm.chain_crf import ChainCrf, fit_chain_crf
from shopquay.llm.html_blocks import ARTICLE, CONTENT, Page
from shopquay.llm.html_features import extract_block_features, assign_zones
from shopquay.llm.html_layouts import generate_synthetic_pages
from shopquay.llm.rows import bounded_sample
from shopquay.llm.tasks import map_texts
from shopquay.llm.texts import TextBatch
from shopquay.workspace import materialize

MAX_TRAINING_PAGES = 300
MAX_TRAINING_PAGE_BYTES = 1 << 18
NUM_SYNTHETIC_PAGES = 1_000


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Sample up to ``max_pages`` pages and derive labels from their ``article`` elements.

    Pages with no article text are dropped. The result has the ``html`` and ``main_blocks`` columns
    expected by :func:`train_extractor`.
    """

    def extract_article_blocks(texts: TextBatch) -> list[list[str]]:
        return [_get_texts_in_zones(html, ARTICLE) for html in texts]

    blocks = map_texts(extract_article_blocks, "html", pa.list_(pa.string()))
    sample = bounded_sample(pages.select("html"), max_pages).withColumn(
        "main_blocks", blocks
    )
    return materialize(sample, "labelled-pages").where(F.size("main_blocks") > 0)


def train_extractor(
    labelled: DataFrame,
    *,
    max_pages: int = MAX_TRAINING_PAGES,
    num_synthetic: int = NUM_SYNTHETIC_PAGES,
) -> ChainCrf:
    """Train on at most ``max_pages`` labelled pages of up to ``MAX_TRAINING_PAGE_BYTES`` each.

    Each row has ``html`` and ``main_blocks``, the main block texts in order. Rows with a null in
    either column are dropped. ``num_synthetic`` synthetic pages are added to cover other layouts.
    """
    sample = bounded_sample(labelled.select("html", "main_blocks"), max_pages)
    valid_pages = sample.dropna().where(
        F.octet_length("html") <= MAX_TRAINING_PAGE_BYTES
    )
    sequences = []
    for html, main_blocks in (
        *valid_pages.collect(),
        *generate_synthetic_pages(num_synthetic),
    ):
        page = Page(html)
        sequences.append(
            (extract_block_features(page), _label_blocks(page, main_blocks))
        )
    return fit_chain_crf(sequences)


def predict_main_blocks(html: str, model: ChainCrf) -> list[str]:
    """Decode the page's best label sequence and return the texts of its main blocks."""
    page = Page(html)
    return [
        block.text
        for block in compress(page.blocks, model.decode(extract_block_features(page)))
    ]


def main_text(html: Column | str, model: ChainCrf, separator: str = " ") -> Column:
    """Concatenate a page's main blocks with ``separator``; empty if it has none or is null."""
    model_bc = SparkSession.active().sparkContext.broadcast(model)

    def extract(pages: TextBatch) -> list[str]:
        return [
            separator.join(predict_main_blocks(page, model_bc.value)) for page in pages
        ]

    return map_texts(extract, html, pa.string())


def body_text(html: Column | str) -> Column:
    """Extract all text not marked up as boilerplate. No model is required."""

    def extract(pages: TextBatch) -> list[str]:
        return [
            " ".join(_get_texts_in_zones(page, ARTICLE, CONTENT, None))
            for page in pages
        ]

    return map_texts(extract, html, pa.string())


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` of the full ``html``, and ``n_chars``.

    Character references are decoded and whitespace is collapsed. Null or empty pages produce empty
    text, and malformed HTML is parsed on a best-effort basis. Duplicate rows and null IDs are
    preserved, empty input produces an empty result, and other columns are ignored. No shuffle is
    required.
    """
    extracted = pages.select("page_id", "url", main_text("html", model).alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def _get_texts_in_zones(html: str, *zones: str | None) -> list[str]:
    page = Page(html)
    return [
        block.text
        for block in compress(
            page.blocks, (zone in zones for zone in assign_zones(page))
        )
    ]


def _label_blocks(page: Page, main_blocks: Sequence[str]) -> list[bool]:
    """Label each block by whether it equals the next unmatched entry in ``main_blocks``."""
    labels, num_matched = [], 0
    for block in page.blocks:
        labels.append(
            num_matched < len(main_blocks) and block.text == main_blocks[num_matched]
        )
        num_matched += labels[-1]
    return labels
