"""Extract the main text of web pages by voting on content paths per host.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Because pages
on the same host share templates, each page votes for the tag-class path of its highest-scoring container,
and the selected paths are then used to extract text from all of the host's pages.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, sha2, struct, unhex

from wardlens.llm.batches import (
    with_batch_columns,
    restore_columns,
    stash_columns,
    sanitize_text,
)
from wardlens.llm.page_tree import PageTree
from wardlens.llm.url_filter import extract_host
from wardlens.operators.joins import skew_join
from wardlens.runtime.scratch import materialize

MIN_VOTES = 2


def select_content_paths(pages: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Return each ``host`` and ``path`` with at least ``min_votes``, along with its ``votes``.

    Each row with a host and non-empty text gets one vote. Votes are partially aggregated before the shuffle.
    """
    return _count_votes(_build_page_votes(pages), min_votes)


def extract_main_text(pages: DataFrame, winners: DataFrame | None = None) -> DataFrame:
    """Add each page's main ``text``, one block per line, and the ``content_path`` it was extracted from.

    Each page uses the most-voted of its host's selected paths that contains text on that page. Ties are broken
    by longest path, then by name. Pages with no such path, or no host, fall back to their own highest-scoring
    container. Null or empty ``html`` produces empty text and a null path.

    Args:
        winners: output of ``select_content_paths``, e.g. from an earlier crawl. Computed from ``pages`` by default.
    """
    page_votes = materialize(_build_page_votes(pages))
    winners = _count_votes(page_votes, MIN_VOTES) if winners is None else winners
    df = stash_columns(
        pages,
        host=extract_host("url"),
        page=_digest(sanitize_text("html")),
        html=col("html"),
    )
    df = skew_join(
        df, materialize(_find_path_overrides(page_votes, winners)), ["host", "page"]
    )
    df = with_batch_columns(
        df,
        _extract_page_texts,
        [sanitize_text("html"), col("winner")],
        "text string, content_path string",
    )
    return restore_columns(df, pages, "text", "content_path")


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _build_page_votes(pages: DataFrame) -> DataFrame:
    """Return each voting row's ``host``, ``page`` digest, best ``path`` and non-empty path digests (``filled``)."""
    pages_with_host = pages.select(
        extract_host("url").alias("host"), sanitize_text("html").alias("html")
    ).filter("host != ''")
    page_votes = with_batch_columns(
        pages_with_host,
        _extract_paths,
        [col("html")],
        "path string, filled array<binary>",
    )
    return page_votes.filter("path is not null").select(
        "host", _digest(col("html")).alias("page"), "path", "filled"
    )


def _count_votes(page_votes: DataFrame, min_votes: int) -> DataFrame:
    return (
        page_votes.groupBy("host", "path")
        .agg(count("*").alias("votes"))
        .filter(col("votes") >= min_votes)
    )


def _find_path_overrides(page_votes: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the ``winner`` path for each ``host`` and ``page`` where it differs from the page's own best path.

    Most pages need no override, so the result is usually small enough to broadcast, which avoids shuffling HTML.
    """
    winners = winners.select(
        "host",
        _digest(col("path")).alias("place"),
        col("path").alias("winner"),
        "votes",
    )
    candidate_paths = page_votes.select(
        "host", "page", "path", explode("filled").alias("place")
    )
    sort_key = struct(-col("votes"), -length("winner"), "winner")
    return (
        skew_join(candidate_paths, materialize(winners), ["host", "place"], "inner")
        .groupBy("host", "page", "path")
        .agg(F.min(sort_key)["winner"].alias("winner"))
        .filter("winner != path")
        .drop("path")
    )


def _extract_paths(pages: pa.Array) -> zip:
    return zip(
        *(
            (tree.best_path(), tree.filled_paths())
            for tree in map(PageTree, pages.to_pylist())
        )
    )


def _extract_page_texts(pages: pa.Array, winners: pa.Array) -> zip:
    return zip(*map(_extract_page_text, pages.to_pylist(), winners.to_pylist()))


def _extract_page_text(page: str, winner: str | None) -> tuple[str, str | None]:
    tree = PageTree(page)
    path = winner or tree.best_path()
    return tree.text_at(path) if path else "", path
