"""Recommendations of unseen products for each device.

The model is item-based nearest neighbours: each product has a co-view rule ("viewers of A view B shortly
before or after") for every neighbour, with no minimum support. The most popular products that a device
has not seen get a small score boost and backfill its list.

Joining every viewer of a popular product to all its rules would be quadratic. The strongest rules are
therefore applied first, and the rest only where they can still change a device's list or its scores.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    nth_value,
    size,
    sort_array,
    struct,
)

from shoptrail.functions.events import (
    EVENT_ORDER,
    is_product_view,
    is_tracked,
    with_event_order,
)
from shoptrail.functions.times import HOUR, period_index
from shoptrail.operators.ordering import (
    split_skewed_blocks,
    top_n_per_group,
    with_lag_lead,
    with_rank,
)
from shoptrail.operators.skew import explode_shard_salts, skew_join, shard_salt
from shoptrail.sources.datasets import read_events
from shoptrail.workspace import materialize

_MAX_VIEW_DISTANCE = 3
_MIN_PRODUCTS_TO_HOLD_OUT = 3

# Weights for a device's three most recent products, followed by the weight for all earlier ones.
_RECENCY_WEIGHTS = (1.0, 0.7, 0.5, 0.25)

# Maximum popularity boost. It is small enough to only break near ties and backfill short lists.
_POPULARITY_WEIGHT = 1e-4

_CHART_PLACES_PER_PAGE = 32

# Devices that have viewed more products than this have their candidates sharded across several tasks.
_VIEWS_PER_SHARD = 200

# Sum scores as decimals so that summation order cannot affect ties.
_SCORE_TYPE = "decimal(18, 15)"


def view_histories(events: DataFrame) -> DataFrame:
    """Return one row per device and product, sequenced by first view. The last of three or more is ``held_out``.

    ``following`` lists the device's next few products that are not held out, and ``is_tested``
    indicates whether the device has a held-out product.
    """
    first_views = (
        events.where(is_tracked() & is_product_view())
        .groupBy("device_id", "product_id")
        .agg(F.min(with_event_order()).alias("first"))
        .select(
            "device_id",
            "product_id",
            "first.*",
            period_index("first.time_stamp", HOUR).alias("hour"),
        )
    )
    first_views = split_skewed_blocks(
        materialize(first_views, "first-views"), ["device_id"], EVENT_ORDER, "hour"
    )
    lags = {
        f"behind_{offset}": -offset for offset in range(1, _MIN_PRODUCTS_TO_HOLD_OUT)
    }
    leads = {f"ahead_{offset}": offset for offset in range(1, _MAX_VIEW_DISTANCE + 2)}
    with_adjacent = with_lag_lead(
        first_views, ["device_id"], EVENT_ORDER, "hour", ["product_id"], **lags, **leads
    )
    next_products = array_compact(array(*leads))["product_id"]
    has_holdout = (
        size(array_compact(array(*lags, *leads))) + 1 >= _MIN_PRODUCTS_TO_HOLD_OUT
    )
    return with_adjacent.select(
        "device_id",
        "product_id",
        next_products.alias("later"),
        has_holdout.alias("is_tested"),
    ).selectExpr(
        "device_id",
        "product_id",
        "is_tested",
        "is_tested AND size(later) = 0 AS held_out",
        "if(is_tested, slice(later, 1, greatest(size(later) - 1, 0)), later) AS following",
    )


def view_rules(training: DataFrame) -> DataFrame:
    """Build one rule per product and neighbour, with ``confidence`` as its share of the product's ``co_views``.

    ``rows_before`` is the rule's zero-based rank, strongest first, among the product's ``group_size`` rules.
    """
    pairs = (
        training.selectExpr("product_id AS first", "explode(following) AS second")
        .selectExpr("stack(2, first, second, second, first) AS (product_id, candidate)")
        .groupBy("product_id", "candidate")
        .agg(count("*").alias("devices"))
    )
    pairs = materialize(pairs, "view-pairs")
    totals = materialize(
        pairs.groupBy("product_id").agg(F.sum("devices").alias("co_views")), "co-views"
    )
    ranked = with_rank(pairs, ["product_id"], [desc("devices"), "candidate"])
    return skew_join(ranked, totals, ["product_id"], "co_views").selectExpr(
        "*", "devices / co_views AS confidence"
    )


def recommend_products(
    events: DataFrame, top_n: int = 10, nearest: int = 50
) -> DataFrame:
    """Return the ``top_n`` unseen products for each device that has a ``held_out_product`` to evaluate against.

    The first pass uses each product's ``nearest`` neighbours. This affects only performance, not the result.
    """
    histories = materialize(view_histories(events), "view-histories")
    training = histories.where("NOT held_out")
    recency = lit(list(_RECENCY_WEIGHTS))[size("following")]
    devices = (
        histories.where("is_tested")
        .groupBy("device_id")
        .agg(
            expr("max(if(held_out, product_id, NULL)) AS held_out_product"),
            expr("count(*) - 1 AS seen_count"),
        )
    )
    # Use a numeric surrogate key in place of the device id to reduce shuffle size.
    devices = materialize(
        devices.withColumn("device", monotonically_increasing_id()), "devices"
    )
    seen = training.where("is_tested").select(
        "device_id", "product_id", recency.alias("recency")
    )
    seen = skew_join(
        seen, devices.drop("held_out_product"), ["device_id"], "seen_count"
    )
    seen = materialize(seen.drop("device_id"), "seen")

    rules = materialize(
        view_rules(training).withColumn("page", expr(f"rows_before DIV {nearest}")),
        "view-rules",
    )
    pages = materialize(
        _paginate_rules(rules, ["product_id", "page"], "co_views"), "rule-pages"
    )

    # A product's first deferred rule is an upper bound on what any of its later rules can add to a score.
    first_deferred = rules.where(col("rows_before") == nearest).select(
        "product_id", "confidence", "group_size", "co_views"
    )
    unfinished = skew_join(
        seen, materialize(first_deferred, "rules-put-off"), ["product_id"], "co_views"
    ).select(
        *seen.columns,
        _rule_score().alias("gain"),
        (col("group_size") - nearest).alias("rules_left"),
    )
    unfinished = materialize(unfinished, "unfinished-views")

    first_pages = _join_rule_pages(
        seen.withColumn("page", lit(0).cast("bigint")), pages.where("page = 0")
    )
    candidates = _select_candidates(
        first_pages.unionByName(_build_popularity_pages(training, devices, top_n)),
        seen,
        unfinished,
        top_n,
    )
    partial_scores = _complete_candidate_scores(
        materialize(candidates, "contenders"), unfinished, rules, pages, nearest
    )
    top_products = _top_products_per_device(
        _aggregate_scores(partial_scores, seen), top_n
    )
    return top_products.join(devices, "device").select(
        "device_id", "place", "product_id", "score", "held_out_product"
    )


def _select_candidates(
    device_pages: DataFrame, seen: DataFrame, unfinished: DataFrame, top_n: int
) -> DataFrame:
    """Return the products that can still reach a device's top N, with their partial ``score`` from ``device_pages``.

    Scores only increase after this first pass, by at most the ``gain`` of the device's ``unfinished`` views.
    A product is pruned if that upper bound is below ``bar``, the Nth highest score so far among the device's
    candidates in its shard. Pages are exploded only within the shard, so pruned scores are never shuffled.
    """
    shard_keys = ["device", "shard"]
    gains = unfinished.groupBy("device", "seen_count").agg(F.sum("gain").alias("gain"))
    slice_size = f"if(seen_count < {_VIEWS_PER_SHARD}, size(candidate), 1)"
    slices = {
        name: expr(f"slice({name}, first, {slice_size})")
        for name in ("candidate", "confidence")
    }
    seen_markers = seen.selectExpr(
        "*", "array(product_id) AS candidate", "array(double(NULL)) AS confidence"
    )
    sharded = (
        device_pages.withColumn(
            "first", expr(f"explode(sequence(1, size(candidate), {slice_size}))")
        )
        .withColumns(slices)
        .drop("first")
        .unionByName(seen_markers.drop("product_id"))
        .withColumn(
            "shard", shard_salt("seen_count", _VIEWS_PER_SHARD, col("candidate")[0])
        )
        .unionByName(
            gains.withColumn(
                "shard", explode_shard_salts("seen_count", _VIEWS_PER_SHARD)
            ),
            allowMissingColumns=True,
        )
        .repartition(*shard_keys)
    )
    scores = (
        sharded.select(
            *shard_keys, "recency", "gain", inline_outer(arrays_zip(*slices))
        )
        .withColumn("score", _rule_score())
        .groupBy(*shard_keys, col("candidate").alias("product_id"))
        .agg(_sum_score_if_unseen(), F.max("gain").alias("gain"))
    )
    unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
    window = (
        Window.partitionBy(*shard_keys)
        .orderBy(desc("score"))
        .rowsBetween(*unbounded_frame)
    )
    bounds = {
        "bar": nth_value(col("score").cast("double"), top_n),
        "gain": F.max("gain"),
    }
    with_bounds = scores.withColumns(
        {name: coalesce(bound.over(window), lit(0)) for name, bound in bounds.items()}
    )
    return with_bounds.where("double(score + gain) >= bar").selectExpr(
        "device", "product_id", "score", "gain >= bar AS is_open"
    )


def _complete_candidate_scores(
    candidates: DataFrame,
    unfinished: DataFrame,
    rules: DataFrame,
    pages: DataFrame,
    page_size: int,
) -> DataFrame:
    """Apply the deferred rules and return all partial scores of the products that can reach a device's top N."""
    candidate_stats = candidates.groupBy("device").agg(
        expr("count(*) AS contenders"), expr("every(is_open) AS is_open")
    )
    views = skew_join(
        unfinished.drop("gain"),
        materialize(candidate_stats, "races"),
        ["device"],
        "contenders",
    )

    # Apply all of a view's remaining rules if an unscored product can still reach the top N, or if they
    # do not outnumber the candidates. Otherwise look up only the rules for existing candidates.
    use_all_rules = expr("is_open OR rules_left <= contenders")
    deferred_pages = explode(
        expr(f"sequence(1L, (rules_left + {page_size - 1}) DIV {page_size})")
    )
    paged = (
        views.where(use_all_rules)
        .withColumn("page", deferred_pages)
        .repartition("device", "product_id", "page")
    )
    exploded_rules = _join_rule_pages(paged, pages).select(
        "device", "recency", inline(arrays_zip("candidate", "confidence"))
    )
    lookups = views.where(~use_all_rules).select("device", "product_id", "recency")
    lookups = lookups.join(
        candidates.selectExpr("device", "product_id AS candidate"), "device"
    )
    deferred_rules = rules.where("page > 0").select(
        "product_id", "candidate", "devices", "confidence"
    )
    matched_rules = skew_join(
        lookups, deferred_rules, ["product_id", "candidate"], "devices"
    )
    return (
        candidates.select("device", "product_id", "score")
        .union(exploded_rules.select("device", "candidate", _rule_score()))
        .union(matched_rules.select("device", "candidate", _rule_score()))
    )


def _rule_score() -> Column:
    return (col("recency") * col("confidence")).cast(_SCORE_TYPE)


def _paginate_rules(rules: DataFrame, keys: list[str], weight: str) -> DataFrame:
    """Return one row per page, with ``candidate`` and ``confidence`` collected into arrays in rank order."""
    sorted_rules = sort_array(
        collect_list(struct("rows_before", "candidate", "confidence"))
    )
    pages = rules.groupBy(*keys).agg(
        sorted_rules.alias("rules"), F.max(weight).alias(weight)
    )
    return pages.select(*keys, "rules.candidate", "rules.confidence", weight)


def _join_rule_pages(views: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each view to the requested ``page`` of its product's rules."""
    return skew_join(views, pages, ["product_id", "page"], "co_views").select(
        "device", "seen_count", "recency", "candidate", "confidence"
    )


def _build_popularity_pages(
    training: DataFrame, devices: DataFrame, top_n: int
) -> DataFrame:
    """Return the most popular products as rule pages, deep enough to include ``top_n`` unseen products per device."""
    popularity = training.groupBy(col("product_id").alias("candidate")).agg(
        count("*").alias("viewers")
    )
    page_size = _CHART_PLACES_PER_PAGE
    depth = f"seen_count + {top_n}"
    ranked = with_rank(popularity, [], [desc("viewers"), "candidate"]).withColumns(
        {
            "page": expr(f"rows_before DIV {page_size}"),
            "confidence": _POPULARITY_WEIGHT / (col("rows_before") + 1),
        }
    )
    required_pages = devices.selectExpr(
        "device",
        "seen_count",
        f"explode(sequence(0L, ({depth} - 1) DIV {page_size})) AS page",
    )
    pages = materialize(_paginate_rules(ranked, ["page"], "viewers"), "charts")
    slices = [
        f"slice({name}, 1, int({depth} - page * {page_size})) AS {name}"
        for name in ("candidate", "confidence")
    ]
    return skew_join(required_pages, pages, ["page"], "viewers").selectExpr(
        "device", "seen_count", "1D AS recency", *slices
    )


def _sum_score_if_unseen() -> Column:
    """Sum ``score``, or return null if the group contains a null score, which marks an already seen product."""
    return expr("if(count(score) = count(*), sum(score), NULL) AS score")


def _aggregate_scores(partial_scores: DataFrame, seen: DataFrame) -> DataFrame:
    """Sum the partial scores per device and product, excluding seen products."""
    with_seen_markers = partial_scores.union(
        seen.select("device", "product_id", lit(None))
    )
    return (
        with_seen_markers.groupBy("device", "product_id")
        .agg(_sum_score_if_unseen())
        .where("score IS NOT NULL")
    )


def _top_products_per_device(scores: DataFrame, top_n: int) -> DataFrame:
    double_scores = scores.withColumn("score", col("score").cast("double"))
    return top_n_per_group(
        double_scores, ["device"], [desc("score"), "product_id"], top_n
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per device, alongside its held-out last viewed product."""
    return recommend_products(read_events(spark, data_dir))
