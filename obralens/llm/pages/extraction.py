"""Extract the main text from raw HTML pages without a shuffle.

Boosted trees predict the log-odds that each DOM node contains main text. Thresholding nodes
independently could keep a paragraph but drop its parent, so decoding selects the most likely
labelling of the whole page in which every kept node's parent is also kept.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from obralens.llm.corpus import configure_corpus_session
from obralens.llm.pages.boosting import BoostedTrees, fit_trees
from obralens.llm.pages.dom import parse_page
from obralens.llm.pages.features import Forest, compute_node_features
from obralens.llm.pages.layouts import labelled_page
from obralens.operators.ordering import seeded_sample

MAX_TRAINING_PAGES = 1_500


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or overwrite `text` with the main text extracted from the full page in `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. A page that is null, empty or has no main text yields an empty string. Rows are
    processed independently and all are preserved, including duplicates.
    """
    configure_corpus_session(pages.sparkSession)

    @arrow_udf("string")
    def extract_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(predict_main_texts(htmls.to_pylist(), model), pa.string())

    return pages.withColumn("text", extract_udf("html"))


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> BoostedTrees:
    """Train on up to `max_pages` distinct pages whose `html` is labelled by `dom.LABEL_ATTRIBUTE`."""
    pages = labelled_pages.select("html").dropna().distinct()
    return _fit_from_html(
        seeded_sample(pages, ["html"], max_pages, seed=0).toArrow()["html"].to_pylist()
    )


def fit_general_extractor(n_pages: int = MAX_TRAINING_PAGES) -> BoostedTrees:
    """Train on `n_pages` synthetic layouts, for crawls with no labelled pages."""
    return _fit_from_html(map(labelled_page, range(n_pages)))


def predict_main_texts(htmls: list[str | None], model: BoostedTrees) -> list[str]:
    """Return the predicted main text of each page."""
    forest = Forest([parse_page(html or "") for html in htmls])
    blocks_by_page = [[] for _ in htmls]
    for index in np.flatnonzero(
        decode(forest, model.log_odds(compute_node_features(forest)))
    ):
        if text := forest.nodes[index].text:
            blocks_by_page[forest.pages[index]].append(text)
    return ["\n\n".join(blocks) for blocks in blocks_by_page]


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of nodes that maximises total log-odds while keeping each kept node's parent.

    A subtree's score is the log-odds of its root plus the positive scores of its child subtrees.
    """
    scores = log_odds.copy()
    for level in reversed(forest.levels):
        np.add.at(scores, forest.parents[level], np.maximum(scores[level], 0))
    keep_mask = scores > 0
    for level in forest.levels:
        keep_mask[level] &= keep_mask[forest.parents[level]]
    return keep_mask


def _fit_from_html(htmls: Iterable[str]) -> BoostedTrees:
    forest = Forest([parse_page(html) for html in htmls] or [parse_page("")])
    return fit_trees(
        compute_node_features(forest), forest.summed_up(forest.column("is_marked")) > 0
    )
