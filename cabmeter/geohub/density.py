"""Density clustering of trip end points into geohubs, on a grid.

Points are snapped to square cells of side ``cell`` degrees and counted. A
cell is *core* when its own and its eight neighbours' points number at least
``min_samples``, or a fixed share of all points where that is more. Adjacent core cells are joined into components by iterative
minimum-label propagation; a component with fewer than ``min_cluster_size``
points is noise. Repeating this on cells twice, four times, ... as wide gives
a tree of components over falling density, and clusters are chosen from that
tree by excess of mass, in the manner of hierarchical density clustering
(Campello, Moulavi and Sander, 2013), with the base cell as the distance below
which clusters are not split. A non-core cell next to a clustered core cell
borders that cluster. Every point in an unclustered cell is noise, -1.

All work is on cells: each cell emits its count to nine neighbours (a fixed
fan-out, never pairs of points), so a hub holding a third of all trips is one
partial aggregate per cell, and the cell graph is as large as the occupied
area, not the number of trips. Labels reach trips through an equi-join on the
cell key. Each propagation round is checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor recomputes one round;
pointer jumping keeps the number of rounds near the log of a hub's diameter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.functions.geo import nan_to_null

NOISE = -1


@dataclass(frozen=True)
class GridParams:
    """Cell size in degrees, number of levels, and what is dense or large enough.

    Both limits are a number of points or a share of all points of a side, whichever is
    more. The shares keep the hubs apart however many trips there are, and bound the
    number of clusters.
    """

    cell: float = 0.001
    min_samples: int = 50
    min_cluster_size: int = 500
    levels: int = 3
    sample_share: float = 0.0003
    cluster_share: float = 0.003


def cell_of(lon: Column, lat: Column, cell: float) -> tuple[Column, Column]:
    return (
        F.floor(nan_to_null(lon) / F.lit(cell)).cast("bigint"),
        F.floor(nan_to_null(lat) / F.lit(cell)).cast("bigint"),
    )


def _offsets() -> Column:
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def _key(cx: Column, cy: Column) -> Column:
    return cx * F.lit(1 << 31) + cy


def _components(counts: DataFrame, min_samples: Column | int, graph: list[str]) -> tuple[DataFrame, DataFrame]:
    """Core flags of occupied cells and the component label of every core cell.

    ``counts`` holds (graph..., cx, cy, n); each distinct value of the ``graph`` columns
    is a separate grid, and all grids are solved in the same rounds. A cell is core if
    ``min_samples`` points, a number or a column of ``counts``, lie in it and around it.
    Returns ``cells`` (graph..., cx, cy, n, core) and ``labels``
    (graph..., cx, cy, n, label), where a label is the packed key of the
    component's smallest cell.
    """
    g = list(graph)
    spread = counts.select(*g, "cx", "cy", "n", F.inline(_offsets()))
    hood = spread.groupBy(*g, (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy")).agg(
        F.sum("n").alias("hood")
    )
    cells = counts.join(hood, [*g, "cx", "cy"], "left").withColumn("core", F.col("hood") >= min_samples)
    cells = cells.select(*g, "cx", "cy", "n", "core").checkpoint(eager=True)
    core = cells.where("core").select(*g, "cx", "cy", "n")
    labels = core.select(*g, "cx", "cy", _key(F.col("cx"), F.col("cy")).alias("label")).checkpoint(eager=True)
    edges = (
        core.select(*g, "cx", "cy", F.inline(_offsets()))
        .select(*g, "cx", "cy", (F.col("cx") + F.col("dx")).alias("nx"), (F.col("cy") + F.col("dy")).alias("ny"))
        .join(core.select(*g, F.col("cx").alias("nx"), F.col("cy").alias("ny")), [*g, "nx", "ny"])
        .checkpoint(eager=True)
    )
    # Labels only decrease, so their sum is unchanged exactly when no label changed. It
    # outgrows a bigint on a city-sized grid.
    label_sum = F.sum(F.col("label").cast("decimal(20,0)"))
    total = labels.agg(label_sum).first()[0]
    while True:
        theirs = labels.select(*g, F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("label").alias("nl"))
        best = edges.join(theirs, [*g, "nx", "ny"]).groupBy(*g, "cx", "cy").agg(F.min("nl").alias("nl"))
        hopped = labels.join(best, [*g, "cx", "cy"], "left").select(
            *g, "cx", "cy", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a label names a cell; take that cell's label too, which
        # halves the remaining distance to the component minimum each round.
        ref = hopped.select(*g, _key(F.col("cx"), F.col("cy")).alias("label"), F.col("label").alias("jl"))
        labels = (
            hopped.join(ref, [*g, "label"], "left")
            .select(*g, "cx", "cy", F.least(F.col("label"), F.coalesce(F.col("jl"), F.col("label"))).alias("label"))
            .checkpoint(eager=True)
        )
        new_total = labels.agg(label_sum).first()[0]
        if new_total == total:
            break
        total = new_total
    return cells, labels.join(core, [*g, "cx", "cy"])


def _with_border(cells: DataFrame, core_cluster: DataFrame, graph: list[str]) -> DataFrame:
    """(graph..., cx, cy, cluster) for the core cells of clusters and the non-core cells next to them."""
    g = list(graph)
    border = (
        core_cluster.select(*g, "cluster", "cx", "cy", F.inline(_offsets()))
        .select(*g, (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"), "cluster")
        .groupBy(*g, "cx", "cy")
        .agg(F.min("cluster").alias("border_cluster"))
    )
    out = cells.join(core_cluster, [*g, "cx", "cy"], "left").join(border, [*g, "cx", "cy"], "left")
    label = F.when(F.col("core"), F.col("cluster")).otherwise(F.col("border_cluster"))
    return out.select(*g, "cx", "cy", label.cast("int").alias("cluster")).where(F.col("cluster").isNotNull())


def select_clusters(nodes: DataFrame, levels: int) -> DataFrame:
    """Picks clusters from the level trees by excess of mass.

    ``nodes`` are components of at least the minimum size: ``side`` (one tree each),
    ``level``, ``label``, ``size`` and ``parent``, the label of the enclosing component
    one level up, null at the top. A node whose parent has no other child continues the
    parent's cluster; a split starts new clusters. The mass of a cluster is the sum over
    its levels of size times density, which doubles with each finer level. A cluster is
    kept when its own mass is at least the kept mass of its descendants, unless one
    around it is kept. A lone top component spans all clusters and is never kept by
    itself. Returns the (side, level, label, size) of the first node of every kept
    cluster.

    Masses are added up from the finest level and choices passed down from the coarsest,
    with one join between each level and the next.
    """
    at = [nodes.where(F.col("level") == level) for level in range(levels)]
    solved: list[DataFrame] = []
    for level, here in enumerate(at):
        own = F.col("size") * F.lit(1 << (levels - 1 - level))
        if not solved:
            solved.append(here.withColumns({"own": own, "below": F.lit(0).cast("bigint"), "kids": F.lit(0).cast("bigint")}))
            continue
        kids = solved[-1].groupBy("side", F.col("parent").alias("label")).agg(
            F.count(F.lit(1)).alias("kids"), F.sum("own").alias("kid_own"), F.sum("below").alias("kid_below"), F.sum(F.greatest("own", "below")).alias("kept")
        )
        single = F.col("kids") == 1
        here = here.join(kids, ["side", "label"], "left").withColumns(
            {
                "own": own + F.when(single, F.col("kid_own")).otherwise(0),
                "below": F.when(single, F.col("kid_below")).otherwise(F.coalesce("kept", F.lit(0))),
                "kids": F.coalesce("kids", F.lit(0)),
            }
        )
        solved.append(here.drop("kid_own", "kid_below", "kept"))
    tops = solved[-1].groupBy("side").agg((F.count(F.lit(1)) > 1).alias("starts"))
    row = solved[-1].join(tops, "side").withColumn("open", F.lit(True))
    picked = None
    for level in reversed(range(levels)):
        row = row.withColumn("picked", F.col("open") & F.col("starts") & (F.col("own") >= F.col("below")))
        found = row.where("picked").select("side", "level", "label", "size")
        picked = found if picked is None else picked.unionByName(found)
        if level:
            above = row.select("side", F.col("label").alias("parent"), (F.col("open") & ~F.col("picked")).alias("open"), (F.col("kids") > 1).alias("starts"))
            row = solved[level - 1].join(above, ["side", "parent"])
    return picked


def cell_clusters(points: DataFrame, params: GridParams = GridParams()) -> DataFrame:
    """(side, cx, cy, cluster) for every occupied base cell; -1 is noise.

    ``points`` holds (side, cx, cy) rows in base cells; each side (pickups,
    dropoffs, ...) is clustered on its own. Level ``l`` uses cells ``2**l`` base
    cells wide, so density thresholds fall by half per level and the components
    of a level nest inside those of the next. All sides and levels go through
    the same propagation rounds. Clusters are numbered 0, 1, ... per side by
    decreasing size, ties by position.
    """
    base = points.where(F.col("cx").isNotNull() & F.col("cy").isNotNull()).groupBy("side", "cx", "cy").agg(
        F.count(F.lit(1)).alias("n")
    )
    base = base.checkpoint(eager=True)
    graph = ["side", "level"]
    per_level = [
        base.groupBy(
            "side",
            F.lit(level).alias("level"),
            F.floor(F.col("cx") / F.lit(1 << level)).cast("bigint").alias("cx"),
            F.floor(F.col("cy") / F.lit(1 << level)).cast("bigint").alias("cy"),
        ).agg(F.sum("n").alias("n"))
        for level in range(params.levels)
    ]
    counts = per_level[0]
    for more in per_level[1:]:
        counts = counts.unionByName(more)
    total = F.sum("n")
    limits = base.groupBy("side").agg(
        F.greatest(F.lit(params.min_samples), total * params.sample_share).alias("min_samples"),
        F.greatest(F.lit(params.min_cluster_size), total * params.cluster_share).alias("min_size"),
    )
    cells, labels = _components(counts.join(limits.drop("min_size"), "side"), F.col("min_samples"), graph)
    sizes = labels.groupBy(*graph, "label").agg(F.sum("n").alias("size"), F.min(F.struct("cx", "cy")).alias("cell"))
    sizes = sizes.join(limits, "side").where("size >= min_size")
    up = labels.select(
        "side", (F.col("level") - 1).alias("level"), F.col("cx").alias("px"), F.col("cy").alias("py"), F.col("label").alias("parent")
    )
    keyed = sizes.withColumns(
        {"px": F.floor(F.col("cell.cx") / 2).cast("bigint"), "py": F.floor(F.col("cell.cy") / 2).cast("bigint")}
    )
    linked = keyed.join(up, ["side", "level", "px", "py"], "left").select("side", "level", "label", "size", "parent")
    picked = select_clusters(linked.checkpoint(eager=True), params.levels)
    # Disjoint clusters that each hold a share of the points: at most 1 / cluster_share a side.
    rank = F.row_number().over(Window.partitionBy("side").orderBy(F.desc("size"), "label", "level"))
    picked = picked.select(*graph, "label", (rank - 1).alias("cluster")).checkpoint(eager=True)
    core_cluster = labels.join(F.broadcast(picked), [*graph, "label"]).select(*graph, "cx", "cy", "cluster")
    table = _with_border(cells, core_cluster, graph)
    out = base.select("side", "cx", "cy")
    for level in range(params.levels):
        w = 1 << level
        mine = table.where(F.col("level") == level).select(
            F.col("side").alias("side"), F.col("cx").alias("lx"), F.col("cy").alias("ly"), F.col("cluster").alias(f"c{level}")
        )
        keyed = out.withColumns(
            {"lx": F.floor(F.col("cx") / F.lit(w)).cast("bigint"), "ly": F.floor(F.col("cy") / F.lit(w)).cast("bigint")}
        )
        out = keyed.join(mine, ["side", "lx", "ly"], "left").drop("lx", "ly")
    found = F.least(*[F.col(f"c{level}") for level in range(params.levels)]) if params.levels > 1 else F.col("c0")
    result = out.select("side", "cx", "cy", F.coalesce(found, F.lit(NOISE)).cast("int").alias("cluster"))
    return result.checkpoint(eager=True)


def label_points(df: DataFrame, lon: str, lat: str, cells: DataFrame, out_col: str, cell: float) -> DataFrame:
    """Adds ``out_col``: the cluster of each row's cell, -1 for noise, unknown cells or bad coordinates."""
    cx, cy = cell_of(F.col(lon), F.col(lat), cell)
    keyed = df.withColumns({"_cx": cx, "_cy": cy})
    lookup = cells.select(F.col("cx").alias("_cx"), F.col("cy").alias("_cy"), F.col("cluster").alias(out_col))
    out = keyed.join(lookup, ["_cx", "_cy"], "left").drop("_cx", "_cy")
    return out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(NOISE)).cast("int"))


def fit_geohubs(trips: DataFrame, params: GridParams = GridParams()) -> tuple[DataFrame, DataFrame]:
    """Cell-to-cluster tables for pickups and for dropoffs, learned separately in one pass."""
    sides = []
    for side in ("pickup", "dropoff"):
        cx, cy = cell_of(F.col(f"{side}_longitude"), F.col(f"{side}_latitude"), params.cell)
        sides.append(trips.select(F.lit(side).alias("side"), cx.alias("cx"), cy.alias("cy")))
    cells = cell_clusters(sides[0].unionByName(sides[1]), params)
    return (
        cells.where(F.col("side") == "pickup").select("cx", "cy", "cluster"),
        cells.where(F.col("side") == "dropoff").select("cx", "cy", "cluster"),
    )


def label_trips(trips: DataFrame, pickup_cells: DataFrame, dropoff_cells: DataFrame, cell: float) -> DataFrame:
    out = label_points(trips, "pickup_longitude", "pickup_latitude", pickup_cells, "pickup_cluster", cell)
    return label_points(out, "dropoff_longitude", "dropoff_latitude", dropoff_cells, "dropoff_cluster", cell)


def hub_map(labelled: DataFrame) -> DataFrame:
    """Per side and cluster: trips, centroid and bounding box (noise left out)."""
    parts = []
    for side in ("pickup", "dropoff"):
        lon, lat, c = F.col(f"{side}_longitude"), F.col(f"{side}_latitude"), F.col(f"{side}_cluster")
        parts.append(
            labelled.where(c != NOISE)
            .groupBy(c.alias("cluster"))
            .agg(
                F.count(F.lit(1)).alias("trips"),
                F.avg(lon).alias("centroid_longitude"),
                F.avg(lat).alias("centroid_latitude"),
                F.min(lon).alias("min_longitude"),
                F.max(lon).alias("max_longitude"),
                F.min(lat).alias("min_latitude"),
                F.max(lat).alias("max_latitude"),
            )
            .select(F.lit(side).alias("side"), "*")
        )
    return parts[0].unionByName(parts[1])
