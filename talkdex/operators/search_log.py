"""Batch evaluation of the queries in a search log.

A naive join of queries to postings would pair every query containing a common term with every
episode. Ranking prunes these pairs, and hit counting compresses them into bitmaps. Both return
exact results for queries of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    arrays_overlap,
    avg,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    get,
    greatest,
    lag,
    lit,
    map_from_entries,
    map_keys,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from talkdex.functions import bm25
from talkdex.functions.binding import evaluate_once
from talkdex.functions.text import digest, extract_terms
from talkdex.operators.keyed import (
    fits_broadcast,
    salted_left_join,
    prefilter_by_keys,
    top_per_key,
)
from talkdex.operators.postings import EPISODE_TERM
from talkdex.operators.search import PAGE_SIZE
from talkdex.session import checkpoint, task_count

# Postings are joined on term and saturation band, so a query only matches the bands it needs.
_SATURATION_BANDS = 8
# A score within this margin of the k-th score can still tie with it after rounding.
_TIE_MARGIN = 2 * 10**-bm25.SCORE_DECIMALS
# Slightly below the 32,768-bit capacity of a Spark bitmap.
_EPISODES_PER_SHARD = 30_000
# Each query fans out to many postings per term, so relatively few queries make a term a hot key.
_SEARCHES_PER_TASK = 100


def get_top_hits(
    requests: DataFrame, postings: DataFrame, k: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``k`` episodes by BM25 per distinct ``q``, with ``rank`` and ``score``.

    Queries with the same terms are evaluated once. Only episodes that could reach a query's k-th
    score are scored, following MaxScore (Turtle and Flood, 1995).
    """
    queries = requests.filter(col("q").isNotNull()).select("q").distinct()
    queries = checkpoint(queries.withColumn("terms", sort_array(extract_terms("q"))))
    queries = queries.withColumn("search", digest(array_join("terms", " ")))
    query_postings = prefilter_postings(postings, queries)

    corpus = query_postings.filter(col("term") == EPISODE_TERM)
    n_episodes, avg_doc_len = corpus.agg(count("*"), avg("doc_len")).first()
    saturation = bm25.tf_saturation(col("tf"), col("doc_len"), avg_doc_len or 1.0)
    saturations = query_postings.filter(col("term") != EPISODE_TERM).select(
        "term", "episode_id", saturation.alias("saturation")
    )

    query_terms = checkpoint(
        _with_score_bounds(_compute_term_weights(queries, saturations, n_episodes, k))
    )
    scores = (
        _score_candidates(query_terms, saturations, k)
        .filter(col("score") >= col("bar"))
        .select(
            "search", "episode_id", F.round("score", bm25.SCORE_DECIMALS).alias("score")
        )
    )
    hits = top_per_key(scores, "search", [desc("score"), "episode_id"], k)
    return queries.join(hits, "search").select("q", "rank", "episode_id", "score")


def prefilter_postings(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Filter postings to the queries' ``terms`` and ``EPISODE_TERM``, allowing false positives.

    Avoids shuffling by term, which would send all postings of a common term to a single task.
    """
    vocabulary = queries.select(
        explode(array_append("terms", EPISODE_TERM)).alias("term")
    )
    return checkpoint(
        prefilter_by_keys(postings.filter("doc_len > 0"), vocabulary.distinct(), "term")
    )


def _compute_term_weights(
    queries: DataFrame, saturations: DataFrame, n_episodes: int, k: int
) -> DataFrame:
    """Compute ``weight`` and the ``best`` and ``kth`` saturations per query and indexed term."""
    top_saturations = (
        top_per_key(saturations, "term", [desc("saturation")], k)
        .groupBy("term")
        .agg(
            F.max("saturation").alias("best"),
            F.max(when(col("rank") == k, col("saturation")).otherwise(0.0)).alias(
                "kth"
            ),
        )
    )
    term_stats = top_saturations.join(
        saturations.groupBy("term").agg(count("*").alias("df")), "term"
    )
    query_terms = (
        queries.select("search", "terms")
        .distinct()
        .withColumn("term", explode("terms"))
    )
    query_tf = query_terms.groupBy("search", "term").agg(count("*").alias("repeats"))
    weight = col("repeats") * bm25.inverse_document_frequency(col("df"), n_episodes)
    indexed_terms = salted_left_join(
        query_tf, term_stats, ["term"], spread_by="search"
    ).dropna(subset="df")
    return indexed_terms.withColumn("weight", weight)


def _with_score_bounds(query_terms: DataFrame) -> DataFrame:
    """Add the MaxScore pruning bounds to each query term.

    ``bar`` is a lower bound on the k-th score: k episodes reach it on a single term.

    ``cutoff`` is the minimum saturation needed to reach the top k when this is an episode's lead
    term, the matching term with the highest score upper bound. Lower-ranked terms contribute at
    most their upper bounds, so the lead term must cover the remainder. A common term queried with
    a rarer one therefore gets a cutoff that none of its postings reaches.

    ``rest`` is the maximum total contribution of the terms ranked below the next lower term.
    """
    query_window = Window.partitionBy("search")
    upper_bound = col("weight") * col("best")
    bound_window = query_window.orderBy(upper_bound, "term")
    threshold = F.max(col("weight") * col("kth")).over(query_window) - _TIE_MARGIN
    preceding_bound_sum = F.sum(upper_bound).over(bound_window) - upper_bound
    return query_terms.withColumns(
        {
            "bar": threshold,
            "cutoff": (threshold - preceding_bound_sum) / col("weight"),
            "rest": lag(preceding_bound_sum, default=0.0).over(bound_window),
            "place": F.row_number().over(bound_window) - 1,
        }
    )


def _score_candidates(
    query_terms: DataFrame, saturations: DataFrame, k: int
) -> DataFrame:
    """Score the episodes whose lead term could bring them up to the ``bar`` threshold.

    Each score is computed within one row from the episode's ``earned`` saturation map. If the
    queries can be broadcast, no query-episode pairs are shuffled. Map lookups are linear scans, so
    the next lower term is checked first, and the rest only if the threshold is still reachable.
    """
    sorted_terms = sort_array(collect_list(struct("place", "term", "weight")))
    queries = query_terms.groupBy("search", "bar").agg(
        sorted_terms["term"].alias("terms"), sorted_terms["weight"].alias("weights")
    )
    bands = sequence(
        _saturation_band(greatest("cutoff", lit(0.0))), _saturation_band(col("best"))
    )
    probes = query_terms.filter(col("cutoff") <= col("best")).select(
        "search", "term", "place", "cutoff", "rest", explode(bands).alias("band")
    )
    saturation_maps = _build_saturation_maps(saturations, k)
    episode_terms = saturation_maps.select(
        "*", explode("earned").alias("term", "saturation")
    )
    episode_terms = episode_terms.withColumn(
        "band", _saturation_band(col("saturation"))
    )
    if fits_broadcast(
        query_terms, (_SATURATION_BANDS + 1) * (96 + octet_length("term"))
    ):
        matches = episode_terms.join(broadcast(probes), ["term", "band"])
        pairs = matches.join(broadcast(queries), "search")
    else:
        matches = salted_left_join(
            probes,
            episode_terms.drop("earned"),
            ["term", "band"],
            "search",
            _SEARCHES_PER_TASK,
        )
        pairs = matches.join(saturation_maps, "episode_id").join(
            checkpoint(queries), "search"
        )

    def score_term(term: Column, position: Column) -> Column:
        return get("weights", position) * coalesce(
            try_element_at("earned", term), lit(0.0)
        )

    position = col("place")
    lead_score = get("weights", position) * col("saturation")
    second_score = when(
        position > 0, score_term(get("terms", position - 1), position - 1)
    ).otherwise(0.0)
    can_reach_threshold = lead_score + second_score + col("rest") >= col("bar")
    higher_ranked_terms = F.slice("terms", position + 2, size("terms"))
    is_lead_term = ~arrays_overlap(higher_ranked_terms, map_keys("earned"))
    candidates = pairs.filter(
        (col("saturation") >= col("cutoff")) & can_reach_threshold & is_lead_term
    )

    remaining_scores = transform(
        F.slice("terms", 1, greatest(position - 1, lit(0))), score_term
    )
    remaining_total = aggregate(remaining_scores, lit(0.0), lambda acc, x: acc + x)
    score = evaluate_once(remaining_total + col("second") + col("lead")).alias("score")
    partial_scores = candidates.withColumns(
        {"lead": lead_score, "second": second_score}
    )
    return partial_scores.select("search", "bar", "episode_id", score)


def _build_saturation_maps(saturations: DataFrame, k: int) -> DataFrame:
    """Build a term-to-saturation map, ``earned``, for each episode.

    Episodes with identical maps tie on every query, so only the first k can appear in results.
    Maps are compared by digest because sorting by the entries would make Spark rebuild both arrays
    with normalized floats on every comparison.
    """
    entries = sort_array(collect_list(struct("term", "saturation")))
    saturation_maps = saturations.groupBy("episode_id").agg(
        map_from_entries(entries).alias("earned")
    )
    hashed = saturation_maps.withColumn(
        "likeness", digest(col("earned").cast("string"))
    )
    candidates = top_per_key(hashed, "likeness", ["episode_id"], k).select(
        "episode_id", "earned"
    )
    return candidates.repartition(task_count(saturations.sparkSession), "episode_id")


def _saturation_band(saturation: Column) -> Column:
    return floor(saturation * _SATURATION_BANDS)


def _join_by_term(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Join on term, using a broadcast or salting to avoid skew from frequently queried terms."""
    if fits_broadcast(query_terms, 32 + octet_length("search") + octet_length("term")):
        return postings.join(broadcast(query_terms), "term")
    return salted_left_join(
        query_terms, postings, ["term"], "search", _SEARCHES_PER_TASK, bulky=True
    )


def count_hits(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Count the requests and matching episodes for each distinct set of query ``terms``.

    Each term's episodes are packed into bitmaps, so a query processes one row per term and shard
    instead of one per matching episode.
    """
    request_stats = requests.groupBy("q").agg(
        count_distinct("request_id").alias("n"), F.max("requested_at").alias("last")
    )
    normalized_query = array_join(sort_array(array_distinct(extract_terms("q"))), " ")
    queries = request_stats.groupBy(normalized_query.alias("search")).agg(
        F.sum("n").alias("n_requests"), F.max("last").alias("last_requested_at")
    )
    queries = checkpoint(queries.filter(col("search") != ""))
    tokenized = queries.select("search", split("search", " ").alias("terms"))
    query_terms = tokenized.select("search", explode("terms").alias("term"))
    match_counts = (
        _join_by_term(
            _build_episode_bitmaps(prefilter_postings(postings, tokenized)), query_terms
        )
        .groupBy("search", "shard", "bucket")
        .agg(bitmap_count(bitmap_or_agg("episodes")).alias("n"))
        .groupBy("search")
        .agg(F.sum("n").alias("n_episodes"))
    )
    query_stats = queries.join(match_counts, "search", "left").fillna(0, "n_episodes")
    return query_stats.withColumnRenamed("search", "terms")


def _build_episode_bitmaps(postings: DataFrame) -> DataFrame:
    """Build a bitmap of the episodes containing each term, per shard and bucket."""
    is_word = col("term") != EPISODE_TERM
    n_shards = postings.filter(~is_word).count() // _EPISODES_PER_SHARD + 1
    row_number = F.row_number().over(Window.partitionBy("shard").orderBy("episode_id"))
    return (
        postings.filter(is_word)
        .groupBy("episode_id")
        .agg(collect_list("term").alias("terms"))
        .withColumn("shard", pmod(xxhash64("episode_id"), lit(n_shards)))
        .withColumn("number", row_number)
        .select("shard", "number", explode("terms").alias("term"))
        .groupBy("term", "shard", bitmap_bucket_number("number").alias("bucket"))
        .agg(bitmap_construct_agg(bitmap_bit_position("number")).alias("episodes"))
    )
