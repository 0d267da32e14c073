"""Product-level jobs: specifications, brands, shared images, prices per category and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.prices import AMOUNT_TYPE, amount, stars
from vitrine.functions.text import title_words
from vitrine.functions.urls import product_id, split_product_url
from vitrine.plans.captures import latest_full_name, latest_per_product
from vitrine.session import cut_lineage

# Specification keys pivoted into columns: output column and the exact detail text.
SPEC_COLUMNS = (
    ("brand", "Brand"),
    ("colour", "Colour"),
    ("item_weight", "Item Weight"),
    ("model_name", "Model Name"),
)


def spec_key_frequencies(records: DataFrame) -> DataFrame:
    """Per category and technical detail key: products having it and total occurrences."""
    _, pid, _ = split_product_url(F.col("url"))
    r = records.where(F.col("technical_details").isNotNull()).select(
        "category", pid.alias("product_id"), F.explode("technical_details").alias("d")
    ).where(F.col("product_id").isNotNull())
    return r.groupBy("category", F.col("d.detail").alias("detail")).agg(
        F.count_distinct("product_id").alias("n_products"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def _detail_is(key: str):
    return lambda d: d["detail"] == F.lit(key)


def _specs() -> list:
    """The first value of each chosen specification."""
    return [F.get(F.filter("technical_details", _detail_is(key)), 0)["value"].alias(name) for name, key in SPEC_COLUMNS]


def spec_pivot(parsed: DataFrame) -> DataFrame:
    """Chosen specifications per product from its latest usable capture."""
    return latest_per_product(parsed, *_specs()).drop("captured_at")


def brand_summary(parsed: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and brand: products, price range and average overall rating."""
    typed = (amount(F.col("final_price")).alias("amount"), stars(F.col("total_rating")).alias("stars"))
    latest = latest_per_product(parsed, *_specs(), *typed).where(F.col("brand").isNotNull())
    j = latest.withColumn("brand", F.lower(F.trim("brand"))).join(categories, "product_id")
    return j.groupBy("category", "brand").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.min("amount").cast(AMOUNT_TYPE).alias("min_amount"),
        F.max("amount").cast(AMOUNT_TYPE).alias("max_amount"),
        F.avg("stars").cast("double").alias("avg_stars"),
    )


def product_images(parsed: DataFrame) -> DataFrame:
    """``snapshot_id, product_id, image`` for every image that a product's capture shows."""
    imgs = parsed.select("snapshot_id", product_id("url").alias("product_id"), F.explode("images").alias("image"))
    return imgs.where(F.col("product_id").isNotNull() & (F.col("image") != ""))


def shared_images(parsed: DataFrame) -> DataFrame:
    """Image URLs shown for two or more products."""
    imgs = product_images(parsed)
    # Pre-aggregate to (image, product) and (image, capture) before grouping by image.
    per_product = imgs.select("image", "product_id").distinct()
    prods = per_product.groupBy("image").agg(F.sort_array(F.collect_list("product_id")).alias("products"))
    caps = imgs.select("image", "snapshot_id").distinct().groupBy("image").agg(F.count(F.lit(1)).alias("n_captures"))
    return prods.where(F.size("products") >= 2).join(caps, "image")


def current_ok_products(records: DataFrame) -> DataFrame:
    """Per category and product: the latest ok record's amount, stars and title."""
    _, pid, _ = split_product_url(F.col("url"))
    ok = records.where(F.col("status") == "ok").select(
        "category",
        pid.alias("product_id"),
        "captured_at",
        "snapshot_id",
        amount(F.col("final_price")).alias("amount"),
        stars(F.col("total_rating")).alias("stars"),
        "full_name",
    ).where(F.col("product_id").isNotNull())
    best = F.max(F.struct("captured_at", "snapshot_id", "amount", "stars", "full_name"))
    return ok.groupBy("category", "product_id").agg(best.alias("b")).select("category", "product_id", "b.amount", "b.stars", "b.full_name")


def best_buys(records: DataFrame) -> DataFrame:
    """Products of each category that no other one beats on both price and stars.

    A price competes with the most stars it offers, so the running maximum walks a
    category's distinct prices, not its products."""
    current = current_ok_products(records).where("amount is not null and stars is not null")
    prices = current.groupBy("category", "amount").agg(F.max("stars").alias("stars"))
    cheaper = Window.partitionBy("category").orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)
    unbeaten = prices.withColumn("before", F.max("stars").over(cheaper)).where("before is null or stars > before")
    return current.join(unbeaten.drop("before"), ["category", "amount", "stars"]).select(
        "category", "product_id", F.col("amount").cast(AMOUNT_TYPE).alias("amount"), "stars", "full_name"
    )


def cheapest_per_category(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cheapest accepted products per category (a top-k report)."""
    cur = current_ok_products(records).where(F.col("amount").isNotNull())
    w = Window.partitionBy("category").orderBy("amount", "product_id")
    return (
        cur.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("category", "rank", "product_id", F.col("amount").cast(AMOUNT_TYPE).alias("amount"), "full_name")
    )


def approx_price_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of current selling prices per category."""
    cur = current_ok_products(records).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75], accuracy)
    return cur.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category",
        "n",
        *[F.col("q")[i].cast(AMOUNT_TYPE).alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
    )


# -- titles --------------------------------------------------------------------


def product_titles(parsed: DataFrame) -> DataFrame:
    """``product_id, full_name, words`` (distinct normalised words) of current titles."""
    t = latest_full_name(parsed)
    return t.withColumn("words", F.array_distinct(title_words("full_name")))


def title_search(parsed: DataFrame, query: str) -> DataFrame:
    """Products whose current title holds every word of ``query`` (case, accents and
    punctuation ignored)."""
    t = product_titles(parsed)
    q = F.array_distinct(title_words(F.lit(query)))
    return t.where(F.size(F.array_except(q, F.col("words"))) == 0).select("product_id", "full_name")


def title_token_index(parsed: DataFrame) -> DataFrame:
    """Inverted index: word -> sorted distinct products whose current title has it."""
    t = product_titles(parsed).select("product_id", F.explode("words").alias("word"))
    return t.groupBy("word").agg(
        F.sort_array(F.collect_list("product_id")).alias("products"),
        F.count(F.lit(1)).alias("n_products"),
    )


def _jaccard(a, b):
    inter = F.size(F.array_intersect(a, b))
    return (inter / (F.size(a) + F.size(b) - inter)).cast("double")


def _pairs_with_jaccard(t: DataFrame, cands: DataFrame, threshold: float) -> DataFrame:
    a = t.select(F.col("product_id").alias("product_a"), F.col("words").alias("wa"))
    b = t.select(F.col("product_id").alias("product_b"), F.col("words").alias("wb"))
    j = cands.join(a, "product_a").join(b, "product_b")
    return j.select("product_a", "product_b", _jaccard(F.col("wa"), F.col("wb")).alias("jaccard")).where(
        F.col("jaccard") >= threshold
    )


def title_sets(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``product_id, set_id`` of all products with a title, and the distinct word sets as ``product_id, words``.

    A set goes by its smallest product.  However many products share a title, it is compared once."""
    t = product_titles(parsed).where(F.size("words") > 0)
    t = cut_lineage(t.select("product_id", F.array_sort("words").alias("words")))
    sets = cut_lineage(t.groupBy("words").agg(F.min("product_id").alias("product_id")))
    members = t.join(sets.withColumnRenamed("product_id", "set_id"), "words")
    return members.select("product_id", "set_id"), sets.select("product_id", "words")


def _pairs_of_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of products from pairs of their title sets; products of one set are pairs too."""
    itself = members.select(F.col("set_id").alias("product_a"), F.col("set_id").alias("product_b"), F.lit(1.0).alias("jaccard")).distinct()
    sets = pairs.unionByName(itself).withColumnsRenamed({"product_a": "set_a", "product_b": "set_b"})
    a, b = (members.select(F.col("set_id").alias(f"set_{x}"), F.col("product_id").alias(x)) for x in "ab")
    both = sets.join(a, "set_a").join(b, "set_b").where("set_a != set_b or a < b")
    return both.select(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b"), "jaccard")


def title_near_duplicates(parsed: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Exact near-duplicate title pairs by word-set Jaccard."""
    members, sets = title_sets(parsed)
    return _pairs_of_members(similar_sets(sets, threshold), members)


def similar_sets(t: DataFrame, threshold: float) -> DataFrame:
    """Pairs of word sets (``product_id, words``) by their exact Jaccard, without comparing all pairs.

    Prefix filtering: order every title's words from rarest to most common;
    two sets with Jaccard >= t must share a word among the first
    ``n - ceil(t * n) + 1`` words of each, so only titles meeting on such a
    rare prefix word become candidates, and a length filter prunes the rest.
    Candidates are then checked exactly."""
    ex = t.select("product_id", F.explode("words").alias("word"))
    freq = ex.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ranked = ex.join(freq, "word").groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("df", "word"))).alias("ordered")
    )
    num, den = _fraction(threshold)
    n = F.size("ordered")
    prefix_len = n - F.floor((n * num + den - 1) / den) + 1
    prefixes = ranked.select(
        "product_id",
        n.alias("n"),
        F.explode(F.slice("ordered", 1, prefix_len)).alias("p"),
    ).select("product_id", "n", F.col("p.word").alias("word"))
    left = prefixes.select(F.col("product_id").alias("product_a"), F.col("n").alias("na"), "word")
    right = prefixes.select(F.col("product_id").alias("product_b"), F.col("n").alias("nb"), "word")
    cands = (
        left.join(right, "word")
        .where(
            (F.col("product_a") < F.col("product_b"))
            & (F.col("nb") * den >= F.col("na") * num)
            & (F.col("na") * den >= F.col("nb") * num)
        )
        .select("product_a", "product_b")
        .distinct()
    )
    return _pairs_with_jaccard(t, cands, threshold)


def _fraction(x: float) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(x).limit_denominator(1000)
    return f.numerator, f.denominator


def near_duplicate_titles_approx(
    parsed: DataFrame, threshold: float = 0.8, bands: int = 15, rows: int = 5
) -> DataFrame:
    """Near-duplicate title pairs by banded MinHash, then exact Jaccard on the candidates.

    ``bands * rows`` min-hashes per title are computed in the JVM from
    ``xxhash64``; titles sharing all ``rows`` hashes of some band become
    candidates.  With 15 bands of 5 a pair at Jaccard 0.8 is found with
    probability 1 - (1 - 0.8^5)^15 > 0.997.  Returned pairs always carry their
    exact Jaccard and always qualify."""
    members, t = title_sets(parsed)
    k = bands * rows
    mins = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.array_min(F.transform("words", lambda w: F.xxhash64(w, i))),
    )
    sig = t.select("product_id", mins.alias("m"))
    band_keys = sig.select(
        "product_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(bands - 1)),
                lambda b: F.xxhash64(F.slice("m", b * rows + 1, rows)),
            )
        ).alias("band", "key"),
    )
    left = band_keys.select(F.col("product_id").alias("product_a"), "band", "key")
    right = band_keys.select(F.col("product_id").alias("product_b"), "band", "key")
    cands = (
        left.join(right, ["band", "key"])
        .where(F.col("product_a") < F.col("product_b"))
        .select("product_a", "product_b")
        .distinct()
    )
    return _pairs_of_members(_pairs_with_jaccard(t, cands, threshold), members)


# -- product identity ------------------------------------------------------------


def identity_edges(parsed: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Undirected edges ``a < b`` between products sharing an image or a near-identical title.

    All products of an image or of one set of title words are linked to the smallest of them (a star),
    which keeps the component and never emits all pairs."""
    images = product_images(parsed).select("image", "product_id").distinct()
    hubs = images.groupBy("image").agg(F.min("product_id").alias("hub"))
    members, sets = title_sets(parsed)
    stars = images.join(hubs, "image").select("hub", "product_id").unionByName(members.select(F.col("set_id").alias("hub"), "product_id"))
    stars = stars.where("hub != product_id").select(F.col("hub").alias("a"), F.col("product_id").alias("b"))
    by_title = similar_sets(sets, threshold).select(F.col("product_a").alias("a"), F.col("product_b").alias("b"))
    return stars.unionByName(by_title).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node of its component) for every node on an edge.

    Rounds of the large-star / small-star operations: each round is two
    grouped joins, every node's label only decreases, and the number of rounds
    grows with the logarithm of the component size rather than its diameter.
    The grouped minimum combines map-side, so a hub node with a very large
    neighbourhood is reduced in many tasks.  Each round's edges are written to
    the shared checkpoint folder, which cuts the lineage."""
    e = edges.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct()
    e = cut_lineage(e)
    while True:
        both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # large star: link every larger neighbour of u to the smallest node of u's neighbourhood
        m = both.groupBy("u").agg(F.min("v").alias("m"))
        m = m.select("u", F.least("u", "m").alias("m"))
        large = both.join(m, "u").where(F.col("v") > F.col("u")).select(
            F.col("v").alias("u"), F.col("m").alias("v")
        )
        e1 = large.where(F.col("u") != F.col("v")).select(
            F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")
        ).distinct()
        # small star: link u and its smaller neighbours to the smallest of them
        small = e1.select(F.col("v").alias("u"), F.col("u").alias("v"))  # v < u
        m2 = small.groupBy("u").agg(F.min("v").alias("m"))
        e2 = (
            small.join(m2, "u")
            .select(F.col("v").alias("x"), F.col("m").alias("y"))
            .unionByName(m2.select(F.col("u").alias("x"), F.col("m").alias("y")))
            .where(F.col("x") != F.col("y"))
            .select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"))
            .distinct()
        )
        e2 = cut_lineage(e2)
        changed = (
            e2.join(e, ["u", "v"], "left_anti").limit(1).count()
            + e.join(e2, ["u", "v"], "left_anti").limit(1).count()
        )
        e = e2
        if changed == 0:
            break
    # At the fixed point every edge joins a node to its component's smallest node.
    labels = e.groupBy("v").agg(F.min("u").alias("component")).select(F.col("v").alias("node"), "component")
    roots = labels.select(F.col("component").alias("node"), "component").distinct()
    return labels.unionByName(roots).distinct()


def product_identity_clusters(parsed: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Products linked by shared images or near-identical titles, grouped into clusters."""
    comp = connected_components(identity_edges(parsed, threshold))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
