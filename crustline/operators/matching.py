"""The menu item most likely meant by a misspelt name.

Two names within d edits share a part: when the menu name is cut into d + 1
parts, one of them stands unchanged in the other name, at most d places away.
So names are joined on such parts, and only then compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crustline.functions.text import normal_form


def _parts(names: DataFrame, distance: int) -> DataFrame:
    """Every menu name with the length, number and text of each of its parts."""
    size, parts = F.length("menu_name"), distance + 1
    start = F.floor(F.col("part") * size / parts)
    end = F.floor((F.col("part") + 1) * size / parts)
    rows = names.select("menu_name", F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("part"))
    return rows.select("menu_name", size.alias("size"), "part", F.substring("menu_name", start + 1, end - start).alias("text"))


def _possible_parts(names: DataFrame, distance: int) -> DataFrame:
    """The parts that a menu name within ``distance`` edits of ``unknown_name`` could share with it."""
    parts = distance + 1
    around = F.sequence(F.lit(-distance), F.lit(distance))
    rows = names.select("unknown_name", F.explode(around).alias("longer"))
    rows = rows.select("unknown_name", (F.length("unknown_name") + F.col("longer")).alias("size")).where("size > 0")
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("part"))
    start, end = F.floor(F.col("part") * F.col("size") / parts), F.floor((F.col("part") + 1) * F.col("size") / parts)
    rows = rows.select("*", start.alias("start"), (end - start).alias("length"), F.explode(around).alias("moved"))
    rows = rows.withColumn("start", F.col("start") + F.col("moved"))
    rows = rows.where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.length("unknown_name")))
    return rows.select("unknown_name", "size", "part", F.substring("unknown_name", F.col("start") + 1, F.col("length")).alias("text")).distinct()


def unknown_name_matches(sales: DataFrame, categories: DataFrame, ingredients: DataFrame, distance: int) -> DataFrame:
    """Each sold name that is not on the menu with the nearest menu name within ``distance`` edits.

    Names are compared in their normal form.  Ties go to the first name.
    """
    menu = categories.select("pizza_name").unionByName(ingredients.select("pizza_name"))
    menu = menu.select(normal_form("pizza_name").alias("menu_name")).where("menu_name != ''").distinct()
    sold = sales.groupBy("pizza_name").agg(F.count(F.lit(1)).alias("lines"))
    sold = sold.groupBy(normal_form("pizza_name").alias("unknown_name")).agg(F.sum("lines").alias("lines")).where("unknown_name != ''")
    unknown = sold.join(menu, F.col("unknown_name") == F.col("menu_name"), "left_anti")
    pairs = _possible_parts(unknown, distance).join(_parts(menu, distance), ["size", "part", "text"]).select("unknown_name", "menu_name").distinct()
    edits = F.levenshtein("unknown_name", "menu_name", distance)
    near = pairs.withColumn("edits", edits).where("edits >= 0").groupBy("unknown_name").agg(F.min(F.struct("edits", "menu_name")).alias("best"))
    return unknown.join(near, "unknown_name", "left").select(
        "unknown_name", "lines", F.col("best.menu_name").alias("menu_name"), F.col("best.edits").alias("distance")
    )
