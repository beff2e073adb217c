"""Main text of web pages by consensus of each host's pages.

Pages of one host share a template. Every page scores its containers by the
running text they hold, and a container is named by its path of tags and
classes without numbers. The pages of a host vote, and each page's text is
then read from the path that won, also where its own scores would mislead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiflow.llm.common import stored, table
from epiflow.llm.html_blocks import Block, page_blocks

# Part of the score of a page's own best container that the host's path must have there.
LEAST_PART = 0.3
# How much more a container counts whose tag or class says that it is the article.
NAMED_ARTICLE = {"article": 1.5, "main": 1.3, "content": 1.2, "post": 1.2, "entry": 1.2, "story": 1.2}


def container_scores(blocks: list[Block]) -> dict[str, float]:
    """Letters of running text in each container, weighted by its name."""
    scores: dict[str, float] = defaultdict(float)
    for block in blocks:
        if not block.aside:
            for path in set(block.paths):
                scores[path] += len(block.text) * (1 - block.link_share)
    for path in scores:
        name = path.rpartition("/")[2].replace("-", ".").replace("_", ".").split(".")
        scores[path] *= max([1.0, *(NAMED_ARTICLE.get(word, 1.0) for word in name)])
    return scores


def best_container(scores: dict[str, float]) -> str | None:
    """The container with the highest score, the innermost of equals."""
    return max(scores, key=lambda path: (scores[path], path.count("/"), path), default=None)


def main_text(page: str | None, path: str | None) -> str:
    """The blocks below ``path``, one per line.

    Where the page has no such path, or only a small part of its text there, such
    as a teaser, its own best container is read instead.
    """
    blocks = page_blocks(page)
    scores = container_scores(blocks)
    own = best_container(scores)
    if path not in scores or scores[path] < LEAST_PART * scores[own]:
        path = own
    return "\n".join(b.text for b in blocks if not b.aside and (path in b.paths or path is None))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's vote for its best container, added up for the hosts of a batch."""
    for batch in batches:
        votes: dict[tuple[str, str], float] = defaultdict(float)
        for host, page in zip(batch["host"], batch["html"]):
            scores = container_scores(page_blocks(page))
            if (best := best_container(scores)) is not None:
                votes[host, best] += 1.0
        yield pd.DataFrame([(*k, v) for k, v in votes.items()], columns=["host", "path", "votes"])


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [main_text(page, path) for page, path in zip(batch["html"], batch["path"])]
        yield batch.drop(columns=["html", "path"]).assign(text=texts, n_chars=[len(text) for text in texts])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each page ``(page_id, url, html)``.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out, unless they hold most of the page's text. White space within a block becomes one space, and blocks are
    joined by line breaks. A null or empty page, or one without running text,
    gives an empty text. Pages without a url vote as one host. Repeated rows
    are extracted one by one. Other columns are ignored; an empty table gives
    no rows.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]*://([^/?#:]*)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    votes = (hosted.select("host", "html").mapInPandas(_votes, "host string, path string, votes double")
             .groupBy("host", "path").agg(F.sum("votes").alias("votes")))
    winners = stored(votes.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path")), "host_paths")
    kind = dict(pages.dtypes)["page_id"]
    return (hosted.join(winners, "host", "left").select("page_id", "url", "html", "path")
            .mapInPandas(_extracted, f"page_id {kind}, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(table(spark, data_dir, "pages"))
