"""Conversions between points, lattice coordinates (``i``, ``j``) and H3 cell ids. None of them requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from tripgap.functions import hexgrid
from tripgap.functions.geometry import close_ring, in_box
from tripgap.runtime import add_columns_without_pushdown
from tripgap.settings import CITY_BBOX, RESOLUTION, BoundingBox


def lookup_cells(lookup: DataFrame) -> DataFrame:
    """Return the distinct cells of a lookup table as ``h3_cell``."""
    return lookup.selectExpr("h3_res8 AS h3_cell").distinct()


def add_lattice_coords(cells: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Add the lattice coordinates ``i`` and ``j`` of each ``h3_cell``."""
    with_cell_number = cells.withColumn(
        "cell_number", hexgrid.hex_to_cell_id(col("h3_cell"))
    )
    i, j = hexgrid.cell_id_to_lattice(col("cell_number"), resolution)
    return add_columns_without_pushdown(with_cell_number, i=i, j=j).drop("cell_number")


def add_grid_distance(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
    """Add ``steps_apart``, the grid distance between the cells in two columns; null if either cell is null."""
    with_start = add_lattice_coords(
        df.withColumn("h3_cell", col(start_column))
    ).withColumnsRenamed({"i": "start_i", "j": "start_j"})
    distance = hexgrid.grid_distance(expr("i - start_i"), expr("j - start_j")).cast(
        "int"
    )
    return add_lattice_coords(with_start.withColumn("h3_cell", col(end_column))).select(
        *df.columns, distance.alias("steps_apart")
    )


def add_cell_id(
    df: DataFrame, output_column: str = "h3_cell", resolution: int = RESOLUTION
) -> DataFrame:
    """Add the H3 id of the cell at ``i`` and ``j``.

    Each ancestor gets its own columns, because nesting the steps would multiply the expression size at every level.
    """
    with_ancestors = df
    lineage = [(col("i"), col("j"))]
    for level in range(resolution, 0, -1):
        ancestor_columns = (f"ancestor_i{level - 1}", f"ancestor_j{level - 1}")
        with_ancestors = with_ancestors.withColumns(
            dict(zip(ancestor_columns, hexgrid.lattice_parent(*lineage[0], level)))
        )
        lineage.insert(0, tuple(map(col, ancestor_columns)))
    return add_columns_without_pushdown(
        with_ancestors,
        **{output_column: hexgrid.cell_id_to_hex(hexgrid.lineage_to_cell_id(lineage))},
    ).select(*df.columns, output_column)


def index_points(
    points: DataFrame,
    lng: Column,
    lat: Column,
    output_column: str = "h3_cell",
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Add the H3 id of the cell containing each point; null for null coordinates."""
    projected = points.withColumns(
        dict(
            zip(("exact_i", "exact_j"), hexgrid.lattice_position(lng, lat, resolution))
        )
    )
    snapped = projected.withColumns(
        dict(zip("ij", hexgrid.nearest_centre(col("exact_i"), col("exact_j"))))
    )
    return add_cell_id(snapped, output_column, resolution).select(
        *points.columns, output_column
    )


def parent_cell(cell_column: str, resolution: int = RESOLUTION - 1) -> Column:
    """Return the H3 id of the ancestor at ``resolution`` of the cell in ``cell_column``."""
    return hexgrid.cell_id_to_hex(
        hexgrid.cell_id_to_parent(hexgrid.hex_to_cell_id(col(cell_column)), resolution)
    )


def index_nodes(nodes: DataFrame, bbox: BoundingBox = CITY_BBOX) -> DataFrame:
    """Return each map node with its H3 cell and parent cell; both are null outside ``bbox``."""
    lng, lat = col("lng"), col("lat")
    masked = nodes.withColumn("lng", when(in_box(lng, lat, bbox), lng))
    indexed = index_points(masked, lng, lat, "h3_res8")
    return indexed.select(
        "node_id", "h3_res8", parent_cell("h3_res8").alias("h3_parent_res7")
    )


def lattice_centre(resolution: int = RESOLUTION) -> dict[str, Column]:
    """Return ``lng`` and ``lat`` expressions for the centre of the cell at ``i`` and ``j``."""
    return dict(
        zip(("lng", "lat"), hexgrid.lattice_to_lng_lat(col("i"), col("j"), resolution))
    )


def add_lattice_ring(df: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Add ``ring``, the closed anticlockwise boundary of the cell at ``i`` and ``j``."""
    with_vertices = add_columns_without_pushdown(
        df, ring=hexgrid.cell_vertices(col("i"), col("j"), resolution)
    )
    return with_vertices.withColumn("ring", close_ring(col("ring")))


def add_centres(cells: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Add ``i``, ``j`` and the centre (``lng``, ``lat``) of each ``h3_cell``."""
    return add_columns_without_pushdown(
        add_lattice_coords(cells, resolution), **lattice_centre(resolution)
    )


def add_rings(cells: DataFrame, resolution: int = RESOLUTION) -> DataFrame:
    """Add ``i``, ``j`` and the ``ring`` of each ``h3_cell``."""
    return add_lattice_ring(add_lattice_coords(cells, resolution), resolution)


def cell_corners(cells: DataFrame) -> DataFrame:
    """Explode each ``h3_cell`` into six corners with its centre, numbered anticlockwise from the northernmost."""
    with_geometry = add_lattice_ring(add_centres(cells))
    return with_geometry.selectExpr(
        "*", "posexplode(slice(ring, 1, 6)) AS (position, corner)"
    ).selectExpr(
        "h3_cell",
        "int(pmod(position + 1 - array_position(ring.lat, array_max(ring.lat)), 6)) AS corner_no",
        "corner.lng AS corner_lng",
        "corner.lat AS corner_lat",
        "lng AS centre_lng",
        "lat AS centre_lat",
    )
