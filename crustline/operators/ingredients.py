"""Ingredients: popularity, revenue attribution and similar pizzas.

Sales are first reduced to one row per exact pizza name (lines, units,
revenue) and only then joined to the menu-sized ingredients table and
exploded, so the explode multiplies menu rows, not sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crustline.functions import sql_fragments as sqlf
from crustline.functions.sales import line_revenue, sales_lines
from crustline.functions.text import normal_ingredients
from crustline.operators.components import connected_components
from crustline.session import checkpoint_dir


def _per_pizza(sales: DataFrame) -> DataFrame:
    return (
        sales_lines(sales)
        .groupBy("pizza_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_revenue()).alias("revenue"),
        )
    )


def _entries(ingredients: DataFrame) -> DataFrame:
    """Each ingredients row with its distinct normal ingredients."""
    return ingredients.select("pizza_name", normal_ingredients("ingredients").alias("items"))


def ingredient_popularity(sales: DataFrame, ingredients: DataFrame) -> DataFrame:
    joined = _per_pizza(sales).join(_entries(ingredients), "pizza_name")
    exploded = joined.select("pizza_name", "lines", "units", F.explode("items").alias("ingredient"))
    return exploded.groupBy("ingredient").agg(
        F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.count_distinct("pizza_name").alias("pizzas"),
    )


def ingredient_revenue(sales: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Each line's revenue split equally among the distinct normal ingredients of each matching entry."""
    joined = _per_pizza(sales).join(_entries(ingredients), "pizza_name").where(F.size("items") > 0)
    share = (F.col("revenue") / F.size("items")).alias("share")
    exploded = joined.select(F.explode("items").alias("ingredient"), share)
    return exploded.groupBy("ingredient").agg(F.sum("share").alias("revenue"))


def ingredient_sets(ingredients: DataFrame) -> DataFrame:
    """Per non-NULL exact name: the sorted union of normal ingredients of its entries (non-empty only)."""
    tokens = (
        _entries(ingredients)
        .where(F.col("pizza_name").isNotNull())
        .select("pizza_name", F.explode("items").alias("token"))
        .distinct()
    )
    return tokens.groupBy("pizza_name").agg(F.sort_array(F.collect_list("token")).alias("items"))


def pizza_ingredient_similarity(ingredients: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All pairs of names whose ingredient sets have Jaccard similarity at least ``threshold``.

    Exact prefix filtering: tokens are ordered rarest first; two sets with
    Jaccard >= t must share a token among the first |x| - ceil(t*|x|) + 1
    tokens of each.  Candidates are generated only from those prefix tokens,
    so common ingredients (cheese on every pizza) never produce all pairs,
    and every candidate is then verified exactly.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    sets = ingredient_sets(ingredients)
    tokens = sets.select("pizza_name", F.explode("items").alias("token"))
    freq = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    ranked = tokens.join(freq, "token")
    n = F.count(F.lit(1)).over(Window.partitionBy("pizza_name"))
    pos = F.row_number().over(Window.partitionBy("pizza_name").orderBy("df", "token"))
    prefix_len = n - F.ceil(n * F.lit(threshold) - F.lit(1e-9)) + 1
    prefixes = ranked.select("pizza_name", "token", pos.alias("pos"), prefix_len.alias("plen")).where(
        F.col("pos") <= F.col("plen")
    )
    a = prefixes.select(F.col("token"), F.col("pizza_name").alias("pizza_a"))
    b = prefixes.select(F.col("token"), F.col("pizza_name").alias("pizza_b"))
    candidates = a.join(b, "token").where(F.col("pizza_a") < F.col("pizza_b")).select("pizza_a", "pizza_b").distinct()
    sa = sets.select(F.col("pizza_name").alias("pizza_a"), F.col("items").alias("ia"))
    sb = sets.select(F.col("pizza_name").alias("pizza_b"), F.col("items").alias("ib"))
    scored = candidates.join(sa, "pizza_a").join(sb, "pizza_b")
    shared = F.size(F.array_intersect("ia", "ib"))
    union = F.size(F.array_union("ia", "ib"))
    out = scored.select("pizza_a", "pizza_b", shared.cast("int").alias("shared"), (shared / union).alias("jaccard"))
    return out.where(F.col("jaccard") >= threshold)


def similar_pizza_groups(ingredients: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Connected groups of names linked by Jaccard similarity at least ``threshold``."""
    names = ingredient_sets(ingredients).select("pizza_name")
    checkpoint_dir(ingredients.sparkSession)
    roots = connected_components(pizza_ingredient_similarity(ingredients, threshold).select("pizza_a", "pizza_b"))
    labels = names.join(roots, names.pizza_name == roots.node, "left").select(
        F.col("pizza_name").alias("node"), F.coalesce("root", "pizza_name").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("pizza_name"), F.col("label").alias("group_id"), "group_size")


# Checking SQL (DuckDB) for the ingredient reports.
_NORMAL_ENTRIES = f"""(SELECT row_number() OVER () AS entry, pizza_name,
  list_distinct(list_filter(list_transform(coalesce(ingredients, []), lambda x: {sqlf.normal_form('x')}), lambda x: x IS NOT NULL AND x <> '')) AS items
  FROM pizza_ingredients)"""

INGREDIENT_POPULARITY_SQL = f"""
SELECT ingredient, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT pizza_name) AS pizzas FROM (
  SELECT l.pizza_name, l.quantity, unnest(e.items) AS ingredient
  FROM {sqlf.LINES} l JOIN {_NORMAL_ENTRIES} e ON l.pizza_name = e.pizza_name)
GROUP BY ingredient
"""

INGREDIENT_REVENUE_SQL = f"""
SELECT ingredient, sum(share) AS revenue FROM (
  SELECT unnest(e.items) AS ingredient, l.revenue / len(e.items) AS share
  FROM {sqlf.LINES} l JOIN {_NORMAL_ENTRIES} e ON l.pizza_name = e.pizza_name WHERE len(e.items) > 0)
GROUP BY ingredient
"""

PIZZA_INGREDIENT_SIMILARITY_SQL = f"""
WITH t AS (SELECT DISTINCT pizza_name, unnest(items) AS token FROM {_NORMAL_ENTRIES} WHERE pizza_name IS NOT NULL),
s AS (SELECT pizza_name, count(*) AS n FROM t GROUP BY 1),
p AS (SELECT a.pizza_name AS pizza_a, b.pizza_name AS pizza_b, count(*) AS shared
      FROM t a JOIN t b ON a.token = b.token AND a.pizza_name < b.pizza_name GROUP BY 1, 2)
SELECT pizza_a, pizza_b, CAST(shared AS INTEGER) AS shared, shared / (sa.n + sb.n - shared) AS jaccard
FROM p JOIN s sa ON sa.pizza_name = p.pizza_a JOIN s sb ON sb.pizza_name = p.pizza_b
WHERE shared / (sa.n + sb.n - shared) >= $threshold
"""

# Checking SQL: groups as the transitive closure of the similarity links.
SIMILAR_PIZZA_GROUPS_SQL = f"""
WITH RECURSIVE
sets AS (SELECT DISTINCT pizza_name FROM (SELECT pizza_name, unnest(items) AS t FROM {_NORMAL_ENTRIES}) WHERE pizza_name IS NOT NULL),
links AS (SELECT pizza_a AS src, pizza_b AS dst FROM ({PIZZA_INGREDIENT_SIMILARITY_SQL})
          UNION SELECT pizza_b, pizza_a FROM ({PIZZA_INGREDIENT_SIMILARITY_SQL})),
reach(src, dst) AS (SELECT pizza_name, pizza_name FROM sets
                    UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
SELECT src AS pizza_name, min(dst) AS group_id, CAST(count(*) AS INTEGER) AS group_size FROM reach GROUP BY src
"""
