"""HEALPix NESTED indexing in native column expressions (Gorski et al. 2005, ApJ 622, 759).

Longitude is defined here as 360 - ra, so cell IDs differ from those of tools that use ra directly
as the longitude.
"""

from pyspark.sql import DataFrame

from starloom.plans.steps import (
    Sql,
    add_columns,
    add_columns_with_barrier,
    repartition_across_cores,
)

LAYOUT_ORDER = 10
LAST_LAYOUT_CELL = 12 * 4**LAYOUT_ORDER - 1
MAX_ORDER = 16

# Every point in a cell is within CELL_RADIUS_SCALE / 2**order degrees of the cell's centre.
CELL_RADIUS_SCALE = 61.3

# Shifts and masks for Morton encoding. Applied in order, they interleave a 16-bit integer with zero bits.
SPREAD_MASKS = {
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


def with_cell(
    df: DataFrame,
    ra: Sql = "ra",
    dec: Sql = "dec",
    name: str = "hid",
    order: int | Sql = LAYOUT_ORDER,
) -> DataFrame:
    """Add the ID of the cell containing each position. `order` may be an expression that varies by row."""
    if isinstance(order, int) and not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}, not {order}.")
    return add_columns(
        df,
        _turn=_wrap_longitude(f"((360 - {ra}) / 90)"),
        _z=f"cos(radians(90 - {dec}))",
        _from_pole=f"sqrt(6) * sin(radians(90 - abs({dec})) / 2)",
        **_cell_id_expressions(name, order, "_turn", "_z", "_from_pole"),
    )


def ancestor_cell(cell_id: Sql, order: int | Sql, coarser_order: int | Sql) -> Sql:
    """Return the ID of the cell at `coarser_order` that contains the given cell at `order`."""
    return f"shiftright({cell_id}, 2 * ({order} - {coarser_order}))"


def compute_disc_cover(discs: DataFrame, order: int | Sql = LAYOUT_ORDER) -> DataFrame:
    """Explode each disc (center_ra, center_dec, search_radius) into one row per cell that it may intersect.

    Adds hid and the cell's centre (cell_ra, cell_dec). Centres lie on rings of equal declination, so
    the cover is one arc per ring: the centres within the search radius plus the cell radius.
    """
    arcs = _with_ring_arcs(
        _explode_rings(repartition_across_cores(discs), _nside(order)), _nside(order)
    )
    cells = add_columns(
        add_columns(
            arcs, slot="explode(if(n_cells > 0, sequence(0, int(n_cells) - 1), NULL))"
        ),
        _turn=_wrap_longitude("((first_place + slot) / per_quarter)"),
        cell_ra="360 - 90 * _turn",
        cell_dec="degrees(asin(ring_z))",
        **_cell_id_expressions(
            "hid", order, "_turn", "ring_z", f"(per_quarter / {_nside(order)})"
        ),
    )
    return cells.drop(
        "top",
        "bottom",
        "reach",
        "ring",
        "ring_z",
        "per_quarter",
        "first_place",
        "n_cells",
        "slot",
    )


def _explode_rings(discs: DataFrame, nside: Sql) -> DataFrame:
    """Explode each disc into one row per candidate `ring`, numbered from the north.

    `reach` is the search radius plus the cell radius.
    """
    padded_radius = f"least(search_radius + {CELL_RADIUS_SCALE}D / {nside}, 180)"
    max_dec = f"least(center_dec + {padded_radius}, 90)"
    min_dec = f"greatest(center_dec - {padded_radius}, -90)"
    first_ring = f"greatest(floor({_dec_to_ring('top', nside)}), 1)"
    last_ring = f"least(ceil({_dec_to_ring('bottom', nside)}), 4 * {nside} - 1)"
    return add_columns(
        add_columns(discs, top=max_dec, bottom=min_dec, reach=padded_radius),
        ring=f"explode(sequence({first_ring}, {last_ring}))",
    )


def _with_ring_arcs(rings: DataFrame, nside: Sql) -> DataFrame:
    """Add each ring's arc of cell centres within `reach`: `n_cells` centres starting at offset `first_place`.

    Also adds the ring's z coordinate (ring_z) and its number of cells per quadrant (per_quarter).
    """
    cells_per_quadrant = f"least(ring, {nside}, 4 * {nside} - ring)"
    in_polar_cap = f"{cells_per_quadrant} < {nside}"
    n_cells_in_arc = "floor(_middle + _half_arc) - ceil(_middle - _half_arc) + 1"
    return add_columns_with_barrier(
        rings,
        _z=f"""if({in_polar_cap}, sign(2 * {nside} - ring) * (1 - pow({cells_per_quadrant} / {nside}, 2) / 3),
                  (2 * {nside} - ring) / (1.5D * {nside}))""",
        _phase=f"if({in_polar_cap} OR (ring - {nside}) % 2 = 0, 0.5D, 0)",
        _middle=f"pmod(360 - center_ra, 360) / 90 * {cells_per_quadrant} - _phase",
        _cosine="""(cos(radians(reach)) - _z * sin(radians(center_dec)))
                   / (sqrt(1 - _z * _z) * cos(radians(center_dec)))""",
        # NaN if the ring does not intersect the disc.
        _half_arc=f"if(reach = 180, 2, degrees(acos(greatest(_cosine, -1))) / 90) * {cells_per_quadrant}",
        ring_z="_z",
        per_quarter=cells_per_quadrant,
        first_place="ceil(_middle - _half_arc) + _phase",
        n_cells=f"if(isnan(_half_arc), 0, least({n_cells_in_arc}, 4 * {cells_per_quadrant}))",
    )


def _cell_id_expressions(
    name: str, order: int | Sql, quarter_turns: Sql, z: Sql, pole_distance: Sql
) -> dict[str, Sql]:
    """Build the expressions that compute a cell ID from longitude in quarter turns, z, and sqrt(3 * (1 - |z|))."""
    nside = _nside(order)
    is_equatorial = f"abs({z}) <= 2 / 3"
    quadrant = f"least(floor({quarter_turns}), 3)"
    face = f"""CASE WHEN NOT {is_equatorial} THEN {quadrant} + if({z} > 0, 0, 8)
                    WHEN _rising >> {order} = _falling >> {order} THEN (_rising >> {order}) | 4
                    WHEN _rising < _falling THEN _rising >> {order}
                    ELSE (_falling >> {order}) + 8 END"""
    ix = f"CASE WHEN {is_equatorial} THEN _falling & ({nside} - 1) WHEN {z} > 0 THEN {nside} - 1 - _falling ELSE _rising END"
    iy = f"if({is_equatorial} OR {z} > 0, {nside} - 1 - (_rising & ({nside} - 1)), _falling)"
    return {
        # Indices of the ascending and descending cell edge lines at the position.
        "_rising": f"""floor(if({is_equatorial}, {nside} * (0.5D + {quarter_turns}) - {nside} * 0.75D * {z},
                                least({nside} * ({quarter_turns} - {quadrant}) * {pole_distance}, {nside} - 1)))""",
        "_falling": f"""floor(if({is_equatorial}, {nside} * (0.5D + {quarter_turns}) + {nside} * 0.75D * {z},
                                 least({nside} * (1 - ({quarter_turns} - {quadrant})) * {pole_distance}, {nside} - 1)))""",
        # Pack both base-cell coordinates into one word to spread their bits for interleaving in a single pass.
        "_both": f"({ix}) | ({iy} << 32)",
        "_nibbles": _spread_bits(_spread_bits("_both", 8), 4),
        "_bits": _spread_bits(_spread_bits("_nibbles", 2), 1),
        # Make the ID non-nullable; otherwise a join on it would re-evaluate the whole expression as a null check.
        name: f"coalesce((({face}) << 2 * {order}) | ((_bits | (_bits >> 31)) & {0xFFFFFFFF}), -1)",
    }


def _spread_bits(word: Sql, shift: int) -> Sql:
    return f"(({word} | ({word} << {shift})) & {SPREAD_MASKS[shift]})"


def _nside(order: int | Sql) -> Sql:
    """Return the number of cells along one side of a base cell."""
    return f"{2**order}L" if isinstance(order, int) else f"shiftleft(1L, {order})"


def _wrap_longitude(quarter_turns: Sql) -> Sql:
    """Wrap a longitude in quarter turns to [0, 4). Avoids the JVM's remainder on doubles, which is several times slower."""
    return f"{quarter_turns} - 4 * floor({quarter_turns} / 4)"


def _dec_to_ring(dec: Sql, nside: Sql) -> Sql:
    """Convert a declination to a fractional ring index, where 0 is the north pole."""
    z = f"sin(radians({dec}))"
    return f"{nside} * (2 - if(abs({z}) <= 2 / 3, 1.5D * {z}, sign({dec}) * (2 - sqrt(3 * (1 - abs({z}))))))"
