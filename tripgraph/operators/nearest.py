"""Nearest place on the globe, found by way of a tree of cubes.

Places become points on the unit sphere, where neither the poles nor the date line are special. Space is
cut into cubes, each into 4 x 4 x 4 smaller ones, until a cube holds a few places. Positions of one such cube
are looked after together: the cube goes down the tree with those cubes that may still hold the nearest
place of any point in it; one is dropped when another surely has a nearer place. So a position is compared
with a few places only, however far away it is and however close together the places are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgraph.session import materialize

EARTH_RADIUS = 6_371_000.0  # metres
_SPLIT = 4  # parts of a cube's edge
_LEVELS = 9  # down to some fifty metres
_FEW = 4  # places in a cube that isn't cut any further, on average
_ROUNDING = 1e-12


def _point(latitude: Column, longitude: Column) -> Column:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))


def _apart(a: Column, b: Column, sign: int = -1) -> Column:
    """Length of ``a - b`` (or of their sum)."""
    return F.sqrt(sum((a[axis] + sign * b[axis]) ** 2 for axis in "xyz"))


def _cube(level: int) -> Column:
    """Number of the cube of this level that ``point`` lies in."""
    count = _SPLIT ** level
    x, y, z = (F.least(F.floor((F.col(f"point.{axis}") + 1) / 2 * count), F.lit(count - 1)) for axis in "xyz")
    return (x * count + y) * count + z


def _middle(cube: str, level: int) -> Column:
    """The point in the middle of a cube of this level."""
    count = _SPLIT ** level
    numbers = {"x": F.expr(f"{cube} div {count ** 2}"), "y": F.expr(f"{cube} div {count}") % count, "z": F.col(cube) % count}
    return F.struct(*(((n + 0.5) / count * 2 - 1).alias(axis) for axis, n in numbers.items()))


def _diagonal(level: int) -> float:
    return 2 / _SPLIT ** level * 3 ** 0.5 + _ROUNDING


def nearest_place(positions: DataFrame, places: DataFrame, key: list[str], place: str) -> DataFrame:
    """``key``, the nearest ``place`` and ``distance_m``, its great-circle distance, for every position.

    Both tables have ``latitude`` and ``longitude`` in degrees; ``key`` is unique among positions. Of places with
    equal coordinates the one with the smallest name counts. Without places there are no rows.
    """
    points = places.groupBy("latitude", "longitude").agg(F.min(place).alias(place)).select(
        F.col(place).alias("place"), _point(F.col("latitude"), F.col("longitude")).alias("point"))
    cubes = materialize(points.select("place", "point", *(_cube(level).alias(f"cube{level}") for level in range(_LEVELS + 1))), "places")
    total, *filled = cubes.agg(F.count("*"), *(F.approx_count_distinct(f"cube{level}") for level in range(1, _LEVELS + 1))).first()
    finest = next((level for level, n in enumerate(filled, start=1) if total <= _FEW * n), _LEVELS)
    spots = positions.select(*key, _point(F.col("latitude"), F.col("longitude")).alias("point")).withColumn("cell", _cube(finest))
    # Cubes are small but have much to compare, so they are spread out first.
    tasks = int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = spots.select("cell").repartition(tasks, "cell").distinct().withColumn("cube", F.lit(0).cast("long"))
    middle = _middle("cell", finest)
    # The place nearest to a point of the cell is at most this much farther from its middle than the middle's own.
    slack = _diagonal(finest)
    for level in range(1, finest + 1):
        # Any place of a cube stands for it: the others are within the cube's diagonal of it.
        tree = cubes.groupBy(F.col(f"cube{level - 1}").alias("cube"), F.col(f"cube{level}").alias("inner")).agg(F.min("point").alias("point"))
        around = left.join(tree, "cube").select("cell", "inner", _apart(middle, F.col("point")).alias("apart")).groupBy("cell").agg(
            F.min("apart").alias("least"), F.collect_list(F.struct("apart", "inner")).alias("inner"))
        reach = F.col("least") + _diagonal(level) + slack
        left = around.select("cell", F.explode(F.filter("inner", lambda c: c["apart"] <= reach)).alias("c")).select(
            "cell", F.col("c.inner").alias("cube"))
    near = left.join(cubes.select(F.col(f"cube{finest}").alias("cube"), "place", "point"), "cube").select(
        "cell", F.struct(_apart(middle, F.col("point")).alias("apart"), "place", "point").alias("known")).groupBy("cell").agg(
        F.min("known.apart").alias("least"), F.collect_list("known").alias("known"))
    near = near.select("cell", F.filter("known", lambda c: c["apart"] <= F.col("least") + slack).alias("known"))

    def measured(c: Column) -> Column:
        angle = 2 * F.atan2(_apart(F.col("point"), c["point"]), _apart(F.col("point"), c["point"], 1))
        return F.struct((angle * EARTH_RADIUS).alias("distance_m"), c["place"].alias("place"))

    return spots.join(near, "cell").select(*key, F.array_min(F.transform("known", measured)).alias("nearest")).select(
        *key, F.col("nearest.place").alias(place), "nearest.distance_m")
