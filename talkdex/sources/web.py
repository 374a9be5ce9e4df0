"""Fetch a DataFrame of URLs from the live web or from a table of recorded responses."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, when

from talkdex.operators.keyed import salted_left_join, prefilter_by_keys
from talkdex.operators.tasks import format_error, expand_rows
from talkdex.session import checkpoint, checkpoint_to_parquet, task_count
from talkdex.sources.http import Fetcher, HttpFetcher

REDIRECT_STATUSES = (301, 302, 303, 307, 308)

# Each request gets its own copy of the response body, so a URL causes skew even at low row counts.
_BODIES_PER_TASK = 500


class Web(Protocol):
    """A source of HTTP responses."""

    def get(self, requests: DataFrame, key: str, max_redirects: int = 0) -> DataFrame:
        """Request each row's ``url`` and add the final response to the row.

        The added columns are ``final_url``, ``hops``, ``status``, ``redirects_again``,
        ``content_type``, ``body``, ``body_bytes`` and ``error``, which is set if there was no
        response. ``key`` names a unique column used to partition the requests.
        """


def classify_response() -> Column:
    """Classify a response as unreachable, too_many (redirects), http_error, empty or ok."""
    return (
        when(col("status").isNull(), "unreachable")
        .when(col("redirects_again"), "too_many")
        .when(~col("status").between(200, 299), "http_error")
        .when(coalesce("body_bytes", lit(0)) == 0, "empty")
        .otherwise("ok")
    )


class LiveWeb:
    """Sends HTTP requests from ``n_tasks`` tasks, each with its own fetcher."""

    def __init__(
        self, fetcher: Callable[[], Fetcher] = HttpFetcher, n_tasks: int | None = None
    ):
        self._fetcher = fetcher
        self._tasks = n_tasks

    def get(self, requests: DataFrame, key: str, max_redirects: int = 0) -> DataFrame:
        """See ``Web.get``. Requests are sent when the result is evaluated, so persist it."""
        make_fetcher = self._fetcher
        responses = expand_rows(
            requests.repartition(self._tasks or task_count(requests.sparkSession), key),
            lambda: partial(_fetch_with_redirects, make_fetcher(), max_redirects),
            reads=["url"],
            adds=(
                "final_url STRING, hops INT, status INT, redirects_again BOOLEAN, "
                "content_type STRING, body BINARY, error STRING"
            ),
        )
        return responses.withColumn("body_bytes", octet_length("body"))


def _fetch_with_redirects(fetch: Fetcher, max_redirects: int, url: str) -> list[tuple]:
    hops = 0
    while True:
        try:
            status, body, content_type, redirect_url = fetch(url)
        except Exception as exc:
            return [(url, hops, None, None, None, None, format_error(exc))]
        is_redirect = status in REDIRECT_STATUSES and redirect_url is not None
        if not is_redirect or hops == max_redirects:
            return [(url, hops, status, is_redirect, content_type, body, None)]
        url, hops = redirect_url, hops + 1


class RecordedWeb:
    """Looks up responses by joining with a crawl archive that has one row per ``url``."""

    def __init__(self, responses: DataFrame):
        is_redirect = (
            col("status").isin(*REDIRECT_STATUSES) & col("redirect_url").isNotNull()
        )
        body = when(col("status").isNotNull(), col("body"))
        self._redirects = responses.filter(is_redirect).select(
            "url", col("redirect_url").alias("final_url"), lit(1).alias("hops")
        )
        self._answers = responses.select(
            col("url").alias("final_url"),
            "status",
            is_redirect.alias("redirects_again"),
            "content_type",
            body.alias("body"),
            octet_length(body).alias("body_bytes"),
            "error",
        )

    def get(self, requests: DataFrame, key: str, max_redirects: int = 0) -> DataFrame:
        """See ``Web.get``. Redirects are resolved first, so bodies are joined only once."""
        resolved = self._follow(requests, max_redirects)
        responses = prefilter_by_keys(self._answers, resolved, "final_url")
        joined = salted_left_join(
            resolved, responses, ["final_url"], key, _BODIES_PER_TASK, bulky=True
        )
        error = when(col("status").isNull(), coalesce("error", lit("no answer")))
        return joined.withColumn("error", error)

    def _follow(self, requests: DataFrame, max_redirects: int) -> DataFrame:
        """Resolve the first redirects hop by hop; build a multi-hop table only for longer chains."""
        resolved = requests.withColumns({"final_url": col("url"), "hops": lit(0)})
        if not max_redirects:
            return checkpoint(resolved)
        single_hops = checkpoint_to_parquet(self._redirects, "redirects")
        stride = math.isqrt(max_redirects)
        n_multi_hops = max_redirects // stride - 1
        n_single_hops = stride + max_redirects % stride
        resolved = checkpoint(_follow_redirects(resolved, single_hops, n_single_hops))
        if not n_multi_hops or resolved.filter(col("hops") == n_single_hops).isEmpty():
            return resolved
        multi_hops = checkpoint_to_parquet(
            _follow_redirects(single_hops, single_hops, stride - 1), "redirects"
        )
        return checkpoint(_follow_redirects(resolved, multi_hops, n_multi_hops))


def _follow_redirects(
    chains: DataFrame, redirects: DataFrame, n_joins: int
) -> DataFrame:
    """Advance each ``final_url`` by joining with ``redirects`` ``n_joins`` times.

    Both sides are narrow and freshly shuffled, which lets Spark split partitions skewed by a hot URL.
    """
    lookup = redirects.select(
        col("url").alias("final_url"), struct("final_url", "hops").alias("jump")
    )
    updated_columns = {
        "final_url": coalesce("jump.final_url", "final_url"),
        "hops": col("hops") + coalesce("jump.hops", lit(0)),
    }
    for _ in range(n_joins):
        chains = (
            chains.join(lookup, "final_url", "left")
            .withColumns(updated_columns)
            .drop("jump")
        )
    return chains
