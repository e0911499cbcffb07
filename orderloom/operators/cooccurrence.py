"""Which items share baskets, exactly, without pairing up everything in a large basket.

``members`` is always a frame of distinct ``(basket, item)`` rows. A basket of k items holds k(k-1)/2
pairs, so listing them would let one bulk order outweigh all other data. No basket is capped or left
out here. Instead an item's largest baskets are consulted by lookup, items that lie in just the same large
baskets are treated as one, and what must be paired is cut into tiles that spread over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderloom.operators.frames import sum_by, union_all
from orderloom.operators.joins import join_lookup, broadcast_if_small
from orderloom.sources.scratch import checkpoint, checkpoint_with_metrics, staged

TILE_SIZE = 64

# How many of a class's largest baskets are searched once for all the classes that have the same ones.
_SHARED_SEARCHES = 4


def with_basket_size(members: DataFrame) -> DataFrame:
    """Add ``size``, the number of items in each row's basket."""
    return join_lookup(
        members, members.groupBy("basket").agg(F.count("*").alias("size")), "basket"
    )


def count_item_support(members: DataFrame) -> DataFrame:
    """Each item with its number of ``baskets``."""
    return members.groupBy("item").agg(F.count("*").alias("baskets"))


def _largest_baskets(sized: DataFrame, count: int) -> DataFrame:
    """Each item's ``count`` largest baskets. As a top-k, this is cut down in every task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    )
    return sized.withColumn("rank", rank).filter(col("rank") <= count)


def _tile_count(tile_size: int) -> Column:
    return ceil(col("size") / tile_size)


def _split_into_tiles(sized: DataFrame, tile_size: int) -> DataFrame:
    """Each basket dealt out by hash into lists of about ``tile_size`` items."""
    tile = pmod(xxhash64("item"), _tile_count(tile_size))
    return sized.groupBy("basket", tile.alias("tile")).agg(
        collect_list("item").alias("items")
    )


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    firsts = tiles.select("basket", "items", explode("items").alias("a"))
    return firsts.select("basket", "a", explode("items").alias("b")).filter(
        col("a") < col("b")
    )


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    earlier_tiles = explode(sequence(lit(0), col("tile") - 1)).alias("tile")
    visits = tiles.filter(col("tile") > 0).select(
        "basket", col("items").alias("guests"), earlier_tiles
    )
    return (
        join_lookup(visits, tiles, ["basket", "tile"])
        .select("basket", "items", explode("guests").alias("guest"))
        .select("basket", "guest", explode("items").alias("host"))
        .select(
            "basket",
            least("guest", "host").alias("a"),
            greatest("guest", "host").alias("b"),
        )
    )


def _generate_candidate_pairs(
    members: DataFrame, min_baskets: int, tile_size: int
) -> DataFrame:
    """Distinct ``(basket, a, b)`` with ``a < b``, complete for each pair that shares ``min_baskets``.

    Such a pair must also meet outside the ``min_baskets - 1`` largest baskets of either item: this is
    the prefix filter of Chaudhuri et al. (2006). So an item is set aside in that many of its large
    baskets, and pairs found elsewhere are then looked up in them.
    """
    sized, found = checkpoint_with_metrics(
        with_basket_size(members).filter(col("size") > 1), largest=F.max("size")
    )
    pairs = _pairs_within_tiles(
        _split_into_tiles(sized.filter(col("size") <= tile_size), tile_size)
    )
    if (found["largest"] or 0) <= tile_size:
        return pairs

    large = sized.filter(col("size") > tile_size)
    set_aside = checkpoint(
        _largest_baskets(large, min_baskets - 1).select("basket", "item")
    )
    tiles = _split_into_tiles(
        large.join(set_aside, ["basket", "item"], "left_anti"), tile_size
    )
    pairs = union_all([pairs, _pairs_within_tiles(tiles), _pairs_across_tiles(tiles)])

    skipped = set_aside.groupBy("item").agg(collect_list("basket").alias("baskets"))
    lookups = pairs.select("a", "b").distinct()
    for end in ("a", "b"):
        lookups = join_lookup(lookups, skipped.toDF(end, f"skipped_by_{end}"), end)
    lookups = lookups.select(
        explode(array_union("skipped_by_a", "skipped_by_b")).alias("basket"), "a", "b"
    )
    for end in ("a", "b"):
        lookups = join_lookup(
            lookups, large.withColumnRenamed("item", end), ["basket", end], "left_semi"
        )
    return pairs.unionByName(lookups)


def frequent_pairs(
    members: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """The pairs ``a < b`` that share ``min_baskets`` or more, with ``both``, ``baskets_a`` and ``baskets_b``.

    ``members`` is read twice.
    """
    frequent = checkpoint(
        count_item_support(members).filter(col("baskets") >= min_baskets)
    )
    pairs = (
        _generate_candidate_pairs(
            join_lookup(members, frequent, "item", "left_semi"), min_baskets, tile_size
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("both"))
        .filter(col("both") >= min_baskets)
    )
    for end in ("a", "b"):
        pairs = join_lookup(pairs, frequent.toDF(end, f"baskets_{end}"), end)
    return pairs


def frequent_itemsets(
    members: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Every set that ``min_baskets`` or more baskets contain, as a sorted array ``item`` with ``baskets``.

    Sets grow by one item per pass, as in Zaki's Eclat (2000): two frequent sets in the same basket
    that differ only in their last item make a candidate. That is the pair problem again, with the
    basket and the common items together in the role of the basket.
    """
    occurrences = members.withColumn("item", array("item"))
    levels = []
    while True:
        occurrences = staged(occurrences)
        frequent, found = checkpoint_with_metrics(
            count_item_support(occurrences).filter(col("baskets") >= min_baskets),
            sets=F.count("*"),
        )
        levels.append(frequent)
        # A frequent set of the next size would have that many frequent subsets of this size.
        if found["sets"] <= len(levels):
            return union_all(levels)
        pairs = _generate_candidate_pairs(
            join_lookup(occurrences, frequent, "item", "left_semi"),
            min_baskets,
            tile_size,
        )
        occurrences = pairs.select(
            struct("basket", element_at("a", -1).alias("last_common")).alias("basket"),
            concat("a", F.slice("b", -1, 1)).alias("item"),
        )


def _basket_set_hash(included: Column) -> Column:
    """An aggregate that names the set of a group's ``included`` baskets by 128 bits, however large it is."""
    halves = {
        f"half_{n}": bit_xor(when(included, xxhash64(lit(n), "basket")))
        for n in range(2)
    }
    return struct(*(half.alias(name) for name, half in halves.items()))


def build_spanning_edges(
    members: DataFrame, min_baskets: int, one_in: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Enough links ``(a, b)`` to connect the items as all links would.

    Two items are linked if they share ``min_baskets`` baskets and one in ``one_in`` of each one's. Items with the
    same large baskets, and enough of them, are all linked to each other. They become a star around the one that
    needs the fewest, which has every link through large baskets that any of them has. So only those
    leaders are paired there, and pairs that meet in a small basket look up the large ones that they lack.
    """
    sized = checkpoint(with_basket_size(members))
    is_large = col("size") > tile_size
    large = sized.filter(is_large).select("basket", "item")
    items = checkpoint(
        sized.groupBy("item").agg(
            greatest(lit(min_baskets), ceil(F.count("*") / one_in)).alias("needs"),
            count_if(is_large).alias("large"),
            _basket_set_hash(is_large).alias("class"),
        )
    )

    def with_needs(pairs: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            pairs = join_lookup(
                pairs,
                items.drop("class").toDF(end, f"needs_{end}", f"large_{end}"),
                end,
            )
        return pairs.withColumn("lacking", greatest("needs_a", "needs_b") - col("both"))

    core = items.filter("large >= needs")
    leaders = checkpoint(
        core.groupBy("class").agg(F.min(struct("needs", "item"))["item"].alias("b"))
    )
    stars = join_lookup(core.withColumnRenamed("item", "a"), leaders, "class")
    led = join_lookup(
        large, leaders.select(col("b").alias("item")), "item", "left_semi"
    )
    among_leaders = with_needs(frequent_pairs(led, min_baskets, tile_size)).filter(
        "lacking <= 0"
    )

    met = (
        _pairs_within_tiles(_split_into_tiles(sized.filter(~is_large), tile_size))
        .groupBy("a", "b")
        .agg(F.count("*").alias("both"))
    )
    met = checkpoint(
        with_needs(met).filter(col("lacking") <= least("large_a", "large_b"))
    )
    rarer_first = when(col("large_a") <= col("large_b"), array("a", "b")).otherwise(
        array("b", "a")
    )
    open_pairs = met.filter("lacking > 0").select(
        rarer_first[0].alias("a"), rarer_first[1].alias("b"), "lacking"
    )
    visits = join_lookup(open_pairs, large.toDF("basket", "a"), "a")
    shared = join_lookup(
        visits, large.toDF("basket", "b"), ["basket", "b"], "left_semi"
    )
    completed = shared.groupBy("a", "b", "lacking").count().filter("count >= lacking")
    return union_all(
        links.select("a", "b")
        for links in (stars, among_leaders, met.filter("lacking <= 0"), completed)
    )


def _build_equivalence_classes(large: DataFrame) -> DataFrame:
    """Each item's ``class``: the ``name`` of its set of large baskets, and how many ``items`` have just that set."""
    named = large.groupBy("item").agg(_basket_set_hash(lit(True)).alias("name"))
    sizes = named.groupBy("name").agg(F.count("*").alias("items"))
    return join_lookup(named, sizes, "name").select(
        "item", struct("name", "items").alias("class")
    )


def _find_large_basket_neighbours(
    cells: DataFrame, tile_size: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Whom each class meets in large baskets. ``cells`` has the classes in the role of sized items.

    Gives each class's ``homes``, its most crowded baskets; the classes that the further homes add to the first,
    searched once for all that have the same homes; and those that a class's remaining baskets add to these.
    """
    homes = checkpoint(
        _largest_baskets(cells, _SHARED_SEARCHES)
        .groupBy("item")
        .agg(
            sort_array(
                collect_list(struct("size", "basket", "items")), asc=False
            ).alias("homes")
        )
    )
    tiles = _split_into_tiles(cells, tile_size)
    residents = cells.select("basket", "item").toDF("first_home", "other")

    def search(visits: DataFrame, *searcher: str) -> DataFrame:
        every_tile = explode(sequence(lit(0), _tile_count(tile_size) - 1))
        met = join_lookup(
            visits.drop("items").withColumn("tile", every_tile),
            tiles,
            ["basket", "tile"],
        )
        met = met.select(*searcher, explode("items").alias("other")).distinct()
        met = met.withColumn("first_home", col("homes")[0]["basket"])
        return join_lookup(met, residents, ["first_home", "other"], "left_anti").drop(
            "first_home"
        )

    further_homes = (
        homes.select("homes")
        .distinct()
        .select("homes", inline(F.slice("homes", 2, _SHARED_SEARCHES)))
    )
    shared = checkpoint(search(further_homes, "homes"))
    remaining = join_lookup(cells, homes, "item").filter(
        ~array_contains("homes.basket", col("basket"))
    )
    own = join_lookup(
        search(remaining, "item", "homes"), shared, ["homes", "other"], "left_anti"
    )
    return homes, shared, checkpoint(own.drop("homes"))


def neighbour_counts(sized: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """For each item of ``with_basket_size``, the number of other items it shares any basket with.

    Items with the same set of large baskets have the same company in them, which is counted once for their
    class and in whole classes. So a long list that is ordered again and again costs no more than its lines.
    A pair from a small basket then counts unless its classes have met. ``sized`` is read several times.
    """
    large = sized.filter(col("size") > tile_size)
    small = sized.filter(col("size") <= tile_size)
    classes, counted = checkpoint_with_metrics(
        _build_equivalence_classes(large), rows=F.count("*")
    )
    cells = (
        join_lookup(large, classes, "item")
        .select("basket", "class", "size")
        .distinct()
        .toDF("basket", "item", "items")
    )
    cells = checkpoint(with_basket_size(cells))
    homes, shared, own = _find_large_basket_neighbours(cells, tile_size)

    added = F.sum("other.items").alias("count")
    per_class = [
        homes.select("item", (col("homes")[0]["items"] - 1).alias("count")),
        join_lookup(homes, shared.groupBy("homes").agg(added), "homes").drop("homes"),
        own.groupBy("item").agg(added),
    ]
    through_large = join_lookup(
        classes, sum_by(union_all(per_class), ["item"]).toDF("class", "count"), "class"
    )

    pairs = (
        _pairs_within_tiles(_split_into_tiles(small, tile_size))
        .select("a", "b")
        .distinct()
    )
    for end, name in (("a", "item"), ("b", "other")):
        pairs = join_lookup(
            pairs,
            broadcast_if_small(classes.toDF(end, name), counted["rows"]),
            end,
            "left",
        )
    pairs = checkpoint(pairs)
    may_have_met = col("item").isNotNull() & col("other").isNotNull()
    strangers = join_lookup(pairs.filter(may_have_met), homes, "item").withColumn(
        "basket", col("homes")[0]["basket"]
    )
    for company in (cells.select("basket", col("item").alias("other")), shared, own):
        strangers = join_lookup(strangers, company, company.columns, "left_anti")
    ends = explode(array("a", "b")).alias("item"), lit(1).alias("count")

    alone = small.filter(col("size") == 1).select("item", lit(0).alias("count"))
    counts = [
        through_large.drop("class"),
        pairs.filter(~may_have_met).select(*ends),
        strangers.select(*ends),
        alone,
    ]
    return union_all(counts).groupBy("item").agg(F.sum("count").alias("neighbours"))
