"""Nearest-neighbor spatial join that uses an adaptive grid to avoid a cross join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from landfall.operators.frames import count_by, union_all
from landfall.operators.lookup import Lookup
from landfall.workspace import materialize

# A grid cell with more sites than this is subdivided instead of being searched directly.
MAX_SITES_PER_CELL = 64

_AXES = ("x", "y", "z")
_SUBCELLS_PER_AXIS = 4
_MIN_CELL_SIZE_KM = 1e-5

# Sites up to a metre farther than the nearest may still tie with it.
_TIE_MARGIN_KM = 0.0011


def find_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    crowd: int = MAX_SITES_PER_CELL,
) -> DataFrame:
    """Find the nearest site within ``radius_km`` of each distinct ``position`` in ``points``.

    ``sites`` has a ``position`` and a ``label``. The result has ``position``, ``label`` and
    ``distance_km``, and omits points with no site in range. Distances are compared to the nearest
    metre, with ties broken by the smallest label.

    Space is divided into cubic grid cells, and each point is joined with the eight that cover its
    radius. Dense cells are subdivided, and only subcells that could contain the nearest site are
    searched. This limits each point to ``crowd`` comparisons per cell, regardless of site density.
    """
    by_position = sites.where("position IS NOT NULL").groupBy(
        F.col("position").alias("site")
    )
    remaining_sites = Lookup.of(by_position.agg(F.min("label").alias("label")))
    cell_size = 2 * (radius_km + _TIE_MARGIN_KM)
    probes = _explode_neighbor_cells(
        points.select("position").dropna().distinct(), cell_size
    )

    pairs = []
    while True:
        site_index = remaining_sites.select(
            "site", "label", _grid_cell(F.col("site"), cell_size).alias("cube")
        )
        site_counts = count_by(site_index.table, "cube", name="sites")
        dense_cells = Lookup.of(
            site_counts.where(F.col("sites") > crowd).select("cube")
        )
        if not dense_cells.row_count or cell_size < _MIN_CELL_SIZE_KM:
            pairs.append(site_index.attach_to(probes, ["cube"], "inner"))
            break
        sparse_cell_probes = dense_cells.attach_to(probes, ["cube"], "anti")
        pairs.append(site_index.attach_to(sparse_cell_probes, ["cube"], "inner"))
        remaining_sites = Lookup.of(
            dense_cells.attach_to(site_index.table, ["cube"], "semi")
        )
        cell_size /= _SUBCELLS_PER_AXIS
        probes = materialize(
            _select_candidate_subcells(
                probes, remaining_sites.table, cell_size, radius_km
            )
        )

    # Prefilter on latitude distance, which eliminates half of the pairs without trigonometry.
    lat_distance_km = (
        F.radians(F.expr("abs(position.latitude - site.latitude)")) * EARTH_RADIUS_KM
    )
    candidates = union_all(pairs).where(lat_distance_km <= radius_km + _TIE_MARGIN_KM)
    distances = candidates.withColumn(
        "distance_km", great_circle_km(F.col("position"), F.col("site"))
    )
    sort_key = F.struct(F.round(F.col("distance_km") * 1000), "label", "distance_km")
    return (
        distances.where(F.col("distance_km") <= radius_km)
        .groupBy("position")
        .agg(F.min(sort_key).alias("nearest"))
        .select("position", "nearest.label", "nearest.distance_km")
    )


def _grid_cell(position: Column, cell_size: float, shift: float = 0.0) -> Column:
    coords = cartesian_km(position)
    return F.struct(
        *[F.floor(coords[axis] / cell_size + shift).alias(axis) for axis in _AXES]
    )


def _explode_neighbor_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Pair each position with the 2 x 2 x 2 grid cells within half a ``cell_size`` of it."""
    corners = points.select(
        "position",
        _grid_cell(F.col("position"), cell_size, shift=-0.5).alias("low"),
        F.explode(F.sequence(F.lit(0), F.lit(7))).alias("corner"),
    )
    fields = ", ".join(
        f"low.{a} + getbit(corner, {bit}) AS {a}" for bit, a in enumerate(_AXES)
    )
    return corners.selectExpr("position", f"struct({fields}) AS cube")


def _select_candidate_subcells(
    probes: DataFrame, sites: DataFrame, cell_size: float, radius_km: float
) -> DataFrame:
    """Map each probe in a dense cell to the subcells that may contain its nearest site.

    A subcell is pruned if the bounding box of its sites is farther away than some actual site.
    Euclidean distances suffice here, since they have the same ordering as great-circle distances.
    """
    indexed_sites = sites.withColumns(
        {**cartesian_km(F.col("site")), "part": _grid_cell(F.col("site"), cell_size)}
    )
    subcells = indexed_sites.groupBy("cube", "part").agg(
        F.struct(*[F.min(axis).alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(axis).alias(axis) for axis in _AXES]).alias("high"),
        F.min(F.struct(*_AXES)).alias("member"),
    )
    bbox_dist_sq = " + ".join(
        f"pow(greatest(low.{a} - {a}, {a} - high.{a}, 0), 2)" for a in _AXES
    )
    site_dist_sq = " + ".join(f"pow(member.{a} - {a}, 2)" for a in _AXES)
    upper_bound = F.min(F.sqrt(F.expr(site_dist_sq))).over(
        Window.partitionBy("position")
    )
    return (
        Lookup.of(subcells)
        .attach_to(
            probes.withColumns(cartesian_km(F.col("position"))), ["cube"], "inner"
        )
        .withColumn("reach", F.least(upper_bound, F.lit(radius_km)) + _TIE_MARGIN_KM)
        .where(F.sqrt(F.expr(bbox_dist_sq)) <= F.col("reach"))
        .select("position", F.col("part").alias("cube"))
    )
