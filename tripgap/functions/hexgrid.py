"""H3 indexing as column expressions, following the public H3 specification.

The globe is projected onto a face of an icosahedron, on which the cell centres of each resolution form a lattice
(i, j). Spatial jobs work in lattice coordinates, where neighbour and range lookups are simple additions, and convert
64-bit IDs only on input and output. An ID encodes, for each resolution, the cell's offset from its parent's centre.

Only the base cell containing the city is supported, an area about 2,000 km across. Points and IDs outside it raise
an error rather than return an incorrect cell.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    concat,
    conv,
    degrees,
    expr,
    floor,
    get,
    greatest,
    hypot,
    lit,
    lower,
    pmod,
    raise_error,
    shiftleft,
    shiftright,
    transform,
    when,
)

from tripgap.functions.geometry import point, unit_vector
from tripgap.settings import RESOLUTION

# H3 constants: centre and axis azimuth of icosahedron face 2 in radians, and base cell 21 with its position on that face.
FACE_LAT = 1.054751253523952054
FACE_LNG = -1.347517358900396623
FACE_AZIMUTH = 0.780213654393430055
BASE_CELL = 21
BASE_POSITION = (-1, -1)

# Lattice offsets for ID digits 0 to 6, and a cell's vertex offsets, anticlockwise, in thirds of a lattice unit.
DIGIT_STEPS = ((0, 0), (-1, -1), (0, 1), (-1, 0), (1, 0), (0, -1), (1, 1))
CORNER_THIRDS = ((2, 1), (1, 2), (-1, 1), (-2, -1), (-1, -2), (1, -1))

_MAX_RESOLUTION = 15
_BASE_CELL_SHIFT = 45
_RESOLUTION_SHIFT = 52
_CELL_MODE = 1 << 59


def _lattice_basis(resolution: int) -> np.ndarray:
    """Return the matrix mapping (i, j, 1) to a vector from the Earth's centre through that lattice position."""
    east = np.array([-math.sin(FACE_LNG), math.cos(FACE_LNG), 0.0])
    up = np.array(
        [
            math.cos(FACE_LAT) * east[1],
            -math.cos(FACE_LAT) * east[0],
            math.sin(FACE_LAT),
        ]
    )
    north = np.cross(up, east)
    spacing = (3 - math.sqrt(5)) / 2 / 7 ** (resolution / 2)
    i_bearing = FACE_AZIMUTH - (resolution % 2) * math.asin(math.sqrt(3 / 28))
    axes = [
        north * math.cos(angle) + east * math.sin(angle)
        for angle in (i_bearing, i_bearing - math.tau / 3)
    ]
    return np.column_stack([axes[0] * spacing, axes[1] * spacing, up])


def _matrix_vector_product(
    matrix: np.ndarray, x: Column, y: Column, z: Column | float
) -> list[Column]:
    return [x * a + y * b + z * c for a, b, c in matrix.tolist()]


def lattice_position(
    lng: Column, lat: Column, resolution: int = RESOLUTION
) -> tuple[Column, Column]:
    """Project longitude and latitude to fractional lattice coordinates."""
    i, j, depth = _matrix_vector_product(
        np.linalg.inv(_lattice_basis(resolution)), *unit_vector(lng, lat)
    )
    # The opposite hemisphere would project onto the same plane, so map distant points outside the base cell instead.
    out_of_range_coord = when(depth < 0.5, 2.0 * 7 ** (resolution / 2))
    return coalesce(out_of_range_coord, i / depth), coalesce(
        out_of_range_coord, j / depth
    )


def nearest_centre(i: Column, j: Column) -> tuple[Column, Column]:
    """Return the integer lattice coordinates of the cell containing a fractional position.

    Cell boundaries lie on the lines where 2i - j, 2j - i or i + j is an integer, so counting them identifies the cell.
    """
    diagonal = floor(i + j) + 2
    return floor((floor(i * 2 - j) + diagonal) / 3), floor(
        (floor(j * 2 - i) + diagonal) / 3
    )


def lattice_to_lng_lat(
    i: Column, j: Column, resolution: int = RESOLUTION
) -> tuple[Column, Column]:
    """Convert a lattice position to longitude and latitude. Integer coordinates give the cell centre."""
    x, y, z = _matrix_vector_product(_lattice_basis(resolution), i, j, 1.0)
    return degrees(atan2(y, x)), degrees(atan2(z, hypot(x, y)))


def step_array(offsets) -> Column:
    """Build a literal ``array<struct<di, dj>>`` of lattice offsets."""
    return expr(
        "array({})".format(
            ", ".join(f"struct({di} AS di, {dj} AS dj)" for di, dj in offsets)
        )
    )


def cell_vertices(i: Column, j: Column, resolution: int = RESOLUTION) -> Column:
    """Return a cell's six vertices in anticlockwise order. Vertices shared by adjacent cells are bit-identical."""
    return transform(
        step_array(CORNER_THIRDS),
        lambda offset: point(
            *lattice_to_lng_lat(
                (i * 3 + offset["di"]) / 3, (j * 3 + offset["dj"]) / 3, resolution
            )
        ),
    )


def grid_distance(di: Column, dj: Column) -> Column:
    """Return the grid distance of a lattice offset, in hops between adjacent cells."""
    return greatest(F.abs(di), F.abs(dj), F.abs(di - dj))


def grid_disk_offsets(radius: int) -> list[tuple[int, int]]:
    """Return the lattice offsets of all cells within grid distance ``radius``, including the origin cell."""
    offset_range = range(-radius, radius + 1)
    return [
        (di, dj) for di in offset_range for dj in offset_range if abs(di - dj) <= radius
    ]


def _centre_child(i, j, level: int):
    """Return a cell's centre child on the next finer lattice, at resolution ``level``. Accepts numbers or columns."""
    return (i * 2 + j, j * 3 - i) if level % 2 else (i * 3 - j, j * 2 + i)


def lattice_parent(i: Column, j: Column, level: int) -> tuple[Column, Column]:
    """Return the parent of a cell at resolution ``level``, in the parent's lattice coordinates."""
    scaled_parent = _centre_child(i, j, level + 1)
    return floor((scaled_parent[0] + 3) / 7), floor((scaled_parent[1] + 3) / 7)


def _digit_shift(level: int) -> int:
    return 3 * (_MAX_RESOLUTION - level)


def _centre_child_id(resolution: int) -> int:
    """Return the ID of the base cell's centre child at ``resolution``: used digits are 0 and unused digits are 7."""
    unused_digits = (1 << _digit_shift(resolution)) - 1
    return (
        _CELL_MODE
        | resolution << _RESOLUTION_SHIFT
        | BASE_CELL << _BASE_CELL_SHIFT
        | unused_digits
    )


def lineage_to_cell_id(lineage: list[tuple[Column, Column]]) -> Column:
    """Encode a 64-bit ID from the lattice coordinates of a cell's ancestors (resolution 0 first) and the cell itself."""
    cell_id = lit(_centre_child_id(len(lineage) - 1))
    for level, (i, j) in enumerate(lineage[1:], start=1):
        centre_i, centre_j = _centre_child(*lineage[level - 1], level)
        cell_id = cell_id + shiftleft(
            pmod((i - centre_i) * 4 + (j - centre_j) * 2, 7), _digit_shift(level)
        )
    is_outside_base_cell = (lineage[0][0] != BASE_POSITION[0]) | (
        lineage[0][1] != BASE_POSITION[1]
    )
    return when(
        is_outside_base_cell,
        raise_error(f"A place lies outside H3 base cell {BASE_CELL}."),
    ).otherwise(cell_id)


def cell_id_to_lattice(
    cell_id: Column, resolution: int = RESOLUTION
) -> tuple[Column, Column]:
    """Decode a 64-bit cell ID to lattice coordinates: the base cell's position plus one offset per digit."""

    def to_target_resolution(position: tuple[int, int], level: int) -> tuple[int, int]:
        for child_level in range(level + 1, resolution + 1):
            position = _centre_child(*position, child_level)
        return position

    i, j = map(lit, to_target_resolution(BASE_POSITION, 0))
    for level in range(1, resolution + 1):
        digit = shiftright(cell_id, _digit_shift(level)).bitwiseAND(7).cast("int")
        offset = get(
            step_array(to_target_resolution(offset, level) for offset in DIGIT_STEPS),
            digit,
        )
        i, j = offset["di"] + i, offset["dj"] + j
    is_unsupported = (
        shiftright(cell_id, _BASE_CELL_SHIFT)
        != _centre_child_id(resolution) >> _BASE_CELL_SHIFT
    )
    error_message = concat(
        cell_id_to_hex(cell_id),
        lit(f" is not a resolution-{resolution} cell of H3 base cell {BASE_CELL}."),
    )
    return when(is_unsupported, raise_error(error_message)).otherwise(
        i.cast("long")
    ), j.cast("long")


def cell_id_to_parent(cell_id: Column, resolution: int) -> Column:
    """Return the 64-bit ID of a cell's ancestor at a coarser resolution. Works for any base cell."""
    with_resolution = cell_id.bitwiseAND(~(0xF << _RESOLUTION_SHIFT)).bitwiseOR(
        resolution << _RESOLUTION_SHIFT
    )
    return with_resolution.bitwiseOR((1 << _digit_shift(resolution)) - 1)


def cell_id_to_hex(cell_id: Column) -> Column:
    """Format a 64-bit cell ID as 15 lowercase hex digits."""
    return lower(F.hex(cell_id))


def hex_to_cell_id(hex_string: Column) -> Column:
    """Parse a hex string into a 64-bit cell ID."""
    return conv(hex_string, 16, 10).cast("long")
