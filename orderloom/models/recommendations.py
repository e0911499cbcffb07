"""Association-rule recommendations for products that a customer has not purchased yet.

The confidence of a rule A -> B is the probability of reaching B by sampling a buyer of A and then one of that
buyer's other products. All products in a purchase history are therefore weighted equally, and a reseller counts
as one buyer. A product's score for a customer is the total confidence of the rules that lead to it from their
history, plus a small popularity term. The top-k under this score is exact: a product with no matching rule can
only qualify if it is among the customer's most popular unpurchased products.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    every,
    explode,
    floor,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from orderloom.functions.numbers import total
from orderloom.functions.times import days_before
from orderloom.models.holdout import HOLDOUT_DAYS, checkpoint_with_latest_time
from orderloom.operators.frames import scalar_aggregate, sum_by, union_all
from orderloom.operators.joins import join_lookup
from orderloom.operators.ordered import SlicedWindow
from orderloom.reporting import facts
from orderloom.schema import PERSON_ID, PURCHASED_AT, Tables
from orderloom.sources.scratch import checkpoint, checkpoint_with_metrics, staged

MIN_CONFIDENCE = 0.02
POPULARITY_WEIGHT = 0.5

# Smoothing term added to each product's buyer count to down-weight rules from rarely sold products.
_PRIOR_BUYERS = 2
# Each buyer's vote is split into fixed-point integer weights, so sums do not depend on the order of addition.
_VOTE_SCALE = 10**9
# Candidates for longer histories, such as a reseller's, are salted across tasks. Does not affect results.
_HISTORY_PER_TASK = 10_000
# Number of best sellers to broadcast. They cover the popular candidates of nearly every customer.
_TOP_RANKS = 1_000
# Approximate maximum number of pairs or candidates aggregated per task. Does not affect results.
_VOTES_PER_TASK = 4_000_000


def _repartition_for_votes(df: DataFrame, max_votes: float, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to aggregate ``max_votes`` rows.

    Adaptive query execution (AQE) sizes partitions by shuffle bytes, far less than this aggregation's memory use.
    """
    num_partitions = math.ceil(max_votes / _VOTES_PER_TASK)
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(
            num_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        *keys,
    )


def _rank_products(history: DataFrame) -> DataFrame:
    """Rank products by distinct buyer count. Downstream steps use ``rank`` as the product's surrogate key."""
    window = SlicedWindow(order_by=[-col("count"), "product_id"])
    products = window.slice(history.groupBy("product_id").count())
    popularity = col("count") / scalar_aggregate(products, F.sum("count"))
    return window.scan(products, totals={"rank": lit(1)}).select(
        "product_id", "rank", popularity.alias("popularity")
    )


def _candidate_salt() -> Column:
    """Return a salt that splits a customer's candidates into buckets. Nearly all customers need only one."""
    return pmod(xxhash64("rank"), ceil(col("products") / _HISTORY_PER_TASK))


def _mine_association_rules(
    purchases: DataFrame, catalog: DataFrame, min_confidence: float, max_pairs: float
) -> DataFrame:
    """Return each product's rules with at least ``min_confidence``, including each consequent's popularity.

    Long histories are never expanded into pairs. Their weights are so small that together they contribute less than
    half the threshold, so short histories generate every candidate. Long ones are only probed for those candidates.
    """
    weighted = purchases.filter(col("products") > 1).withColumn(
        "votes", floor(_VOTE_SCALE / (col("products") - 1))
    )
    is_short = col("votes") >= _VOTE_SCALE * min_confidence / 2
    rank = col("rank")
    total_votes = (count("*") + _PRIOR_BUYERS) * _VOTE_SCALE
    confidence = col("votes") / col("all_votes")
    pairs = (
        _repartition_for_votes(weighted.filter(is_short), max_pairs, PERSON_ID)
        .groupBy(PERSON_ID, "votes")
        .agg(collect_list(rank).alias("ranks"))
        .withColumn("bought", explode("ranks"))
        .select("bought", explode("ranks").alias("rank"), "votes")
        .filter(col("bought") != rank)
    )
    antecedent_totals = weighted.groupBy(rank.alias("bought")).agg(
        total_votes.alias("all_votes")
    )
    candidates = join_lookup(
        sum_by(pairs, ["bought", "rank"]), antecedent_totals, "bought"
    )
    candidates = checkpoint(candidates.filter(confidence >= min_confidence / 2))

    # A product's confidences sum to less than 1, so each list has at most 2 / min_confidence entries.
    consequents = candidates.groupBy("bought").agg(collect_list(rank).alias("ranks"))
    long_histories = weighted.filter(~is_short).select(PERSON_ID, "rank", "votes")
    probes = join_lookup(
        long_histories.withColumnRenamed("rank", "bought"), consequents, "bought"
    ).withColumn("rank", explode("ranks"))
    matches = join_lookup(
        probes.drop("ranks"),
        long_histories.drop("votes"),
        [PERSON_ID, "rank"],
        "left_semi",
    ).drop(PERSON_ID)
    strong_rules = sum_by(union_all([candidates, matches]), ["bought", "rank"]).filter(
        confidence >= min_confidence
    )

    rules = collect_list(
        struct(rank, confidence.cast("decimal(8,7)").alias("confidence"), "popularity")
    )
    return (
        join_lookup(strong_rules, catalog, "rank")
        .groupBy("bought")
        .agg(rules)
        .toDF("rank", "rules")
    )


def _find_popular_candidates(
    purchases: DataFrame, customers: DataFrame, top_k: int
) -> DataFrame:
    """Return candidate ranks that include each customer's ``top_k`` most popular unpurchased products.

    With the ranking split into blocks of ``top_k``, each such product is in the first block or in one that follows
    a block with a purchased product. Using these blocks avoids scanning the ranking in a single task per customer.
    """
    top_purchases = purchases.filter(col("rank") < col("products") + top_k)
    block_ends = top_purchases.withColumn(
        "rank", ceil(col("rank") / top_k) * top_k
    ).distinct()
    block_offsets = customers.withColumn("rank", lit(0)).unionByName(block_ends)
    return block_offsets.withColumn(
        "rank", explode(sequence(col("rank") + 1, col("rank") + top_k))
    )


def _with_popularity(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    is_top = col("rank") <= _TOP_RANKS
    popularity = catalog.drop("product_id")
    top_candidates = candidates.join(broadcast(popularity.filter(is_top)), "rank")
    return top_candidates.unionByName(
        join_lookup(candidates.filter(~is_top), popularity, "rank")
    )


def _best(scored: DataFrame, keys: list[str], top_k: int) -> DataFrame:
    position = row_number().over(
        Window.partitionBy(keys).orderBy(desc("score"), "rank")
    )
    return scored.withColumn("position", position).filter(col("position") <= top_k)


def recommend(
    history: DataFrame, top_k: int = 10, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the ``top_k`` highest-scoring unpurchased products for each customer.

    ``history`` has one row per ``PERSON_ID`` and ``product_id``, and is read several times. Rules below
    ``min_confidence`` are mostly noise and are dropped; the cost per history row grows with ``1 / min_confidence``.
    """
    catalog = staged(_rank_products(history))
    customers = history.groupBy(PERSON_ID).agg(count("*").alias("products"))
    purchases = join_lookup(
        join_lookup(history, catalog, "product_id"), customers, PERSON_ID
    )
    purchases, metrics = checkpoint_with_metrics(
        purchases.select(PERSON_ID, "products", "rank"),
        rows=count("*"),
        ranks=F.max("rank"),
    )
    # Each history row yields at most max_rules rules, twice as many pairs, and two blocks of popular candidates.
    max_rules = 1 / max(min_confidence, 1 / (metrics["ranks"] or 1))
    max_pairs = metrics["rows"] * 2 * max_rules
    max_votes = metrics["rows"] * (max_rules + 2 * top_k + 1)

    rule_candidates = join_lookup(
        purchases,
        _mine_association_rules(purchases, catalog, min_confidence, max_pairs),
        "rank",
    )
    rule_candidates = rule_candidates.select(PERSON_ID, "products", inline("rules"))
    popular_candidates = _with_popularity(
        _find_popular_candidates(purchases, customers, top_k), catalog
    )
    # Purchased products have a null popularity, which lets the scoring aggregation also exclude them.
    votes = union_all([rule_candidates, popular_candidates, purchases])
    votes = votes.select(
        PERSON_ID, _candidate_salt().alias("strand"), "rank", "confidence", "popularity"
    )
    scored = (
        _repartition_for_votes(votes, max_votes, PERSON_ID, "strand")
        .groupBy(PERSON_ID, "strand", "rank")
        .agg(
            (total("confidence") + POPULARITY_WEIGHT * F.max("popularity")).alias(
                "score"
            ),
            every(col("popularity").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    top_products = _best(
        _best(scored, [PERSON_ID, "strand"], top_k), [PERSON_ID], top_k
    )
    return join_lookup(top_products, catalog, "rank").select(
        PERSON_ID, "position", "product_id", "score"
    )


def backtest_recommendations(tables: Tables, top_k: int = 10) -> DataFrame:
    """Return each customer's recommendations as of the start of the holdout period."""
    sales = facts.delivered_orders(facts.filter_dated_orders(tables.orders))
    orders = join_lookup(
        sales, facts.filter_known_customers(tables.customers), "customer_id"
    )
    purchases, latest_time = checkpoint_with_latest_time(
        join_lookup(tables.order_items, orders, "order_id")
        .groupBy(PERSON_ID, "product_id")
        .agg(
            F.min(PURCHASED_AT).alias("first_bought"),
            F.max(PURCHASED_AT).alias("last_bought"),
        ),
        "last_bought",
    )
    return recommend(
        purchases.filter(col("first_bought") < days_before(latest_time, HOLDOUT_DAYS)),
        top_k,
    )
