"""DuckDB formulas for the `plain_sql` modules, which provide unoptimised reference queries.

These are deliberately independent of the Spark formulas, so that the tests compare two separate derivations.
"""


def distance(ra1: str, dec1: str, ra2: str, dec2: str) -> str:
    """Compute the great-circle distance in degrees using the arctangent (Vincenty) formula."""
    delta_ra = f"radians({ra2} - {ra1})"
    lat1 = f"radians({dec1})"
    lat2 = f"radians({dec2})"
    return f"""degrees(atan2(
        sqrt(pow(cos({lat2}) * sin({delta_ra}), 2) + pow(cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_ra}), 2)),
        sin({lat1}) * sin({lat2}) + cos({lat1}) * cos({lat2}) * cos({delta_ra})))"""


def to_sky(u: str, v: str, ra_col: str, dec_col: str) -> str:
    """Build SELECT expressions for a plane point's sky position, using its bearing and angle from (crval1, crval2)."""
    plane_radius = f"radians(sqrt(pow({u}, 2) + pow({v}, 2)))"
    angle = f"CASE WHEN is_tan THEN atan({plane_radius}) WHEN {plane_radius} <= 1 THEN asin({plane_radius}) END"
    bearing = f"atan2({u}, {v})"
    ref_lat = "radians(crval2)"
    vy = f"sin({angle}) * sin({bearing})"
    vx = f"(cos({angle}) * cos({ref_lat}) - sin({angle}) * cos({bearing}) * sin({ref_lat}))"
    vz = f"cos({angle}) * sin({ref_lat}) + sin({angle}) * cos({bearing}) * cos({ref_lat})"
    return f"""fmod(fmod(crval1 + degrees(atan2({vy}, {vx})), 360), 360) AS {ra_col},
               degrees(atan2({vz}, sqrt(pow({vy}, 2) + pow({vx}, 2)))) AS {dec_col}"""


def pixel_plane(x: str, y: str) -> tuple[str, str]:
    """Convert pixel coordinates to plane coordinates."""
    return tuple(
        f"(cd{row}_1 * ({x} - crpix1) + cd{row}_2 * ({y} - crpix2))" for row in (1, 2)
    )


def sky_plane(ra: str, dec: str) -> tuple[str, str]:
    """Project a sky position to plane coordinates; null on the far hemisphere."""
    delta_ra = f"radians({ra} - crval1)"
    lat = f"radians({dec})"
    ref_lat = "radians(crval2)"
    cos_angle = (
        f"(sin({lat}) * sin({ref_lat}) + cos({lat}) * cos({ref_lat}) * cos({delta_ra}))"
    )
    divisor = (
        f"CASE WHEN {cos_angle} <= 0 THEN NULL WHEN is_tan THEN {cos_angle} ELSE 1 END"
    )
    return (
        f"(degrees(cos({lat}) * sin({delta_ra})) / {divisor})",
        f"(degrees(sin({lat}) * cos({ref_lat}) - cos({lat}) * sin({ref_lat}) * cos({delta_ra})) / {divisor})",
    )


def with_hid(relation: str) -> str:
    """Build a subquery that adds the order-10 cell ID of (ra, dec), interleaving one bit at a time."""
    interleaved_bits = " + ".join(
        f"(ix // {2**bit} % 2 + 2 * (iy // {2**bit} % 2)) * {4**bit}"
        for bit in range(10)
    )
    return f"""(
        WITH angles AS (SELECT *, fmod(360 - ra, 360) / 90 AS t, cos(radians(90 - dec)) AS z FROM {relation}),
        edges AS (
            SELECT *, abs(z) <= 2 / 3 AS belt,
                floor(1024 * if(belt, 0.5 + t - 0.75 * z, (t - floor(t)) * sqrt(3 - 3 * abs(z))))::BIGINT AS jp,
                floor(1024 * if(belt, 0.5 + t + 0.75 * z, (1 - t + floor(t)) * sqrt(3 - 3 * abs(z))))::BIGINT AS jm
            FROM angles),
        faces AS (
            SELECT *,
                CASE WHEN NOT belt THEN floor(t)::BIGINT + if(z > 0, 0, 8)
                     WHEN jp // 1024 = jm // 1024 THEN jp // 1024 % 4 + 4
                     WHEN jp < jm THEN jp // 1024 ELSE jm // 1024 + 8 END AS face,
                CASE WHEN belt THEN jm % 1024 WHEN z > 0 THEN 1023 - jm ELSE jp END AS ix,
                CASE WHEN belt THEN 1023 - jp % 1024 WHEN z > 0 THEN 1023 - jp ELSE jm END AS iy
            FROM edges)
        SELECT * EXCLUDE (t, z, belt, jp, jm, face, ix, iy), face * 1048576 + {interleaved_bits} AS hid FROM faces)"""


def connected_components_sql(nodes: str, edges: str) -> str:
    """Build a subquery (node, root) mapping each of `nodes` (node) to the smallest node connected by `edges` (a, b)."""
    return f"""(
        WITH RECURSIVE reach(node, root) AS (
            SELECT node, node FROM {nodes}
            UNION SELECT b, root FROM reach JOIN {edges} ON a = node WHERE root < b)
        SELECT node, min(root) AS root FROM reach GROUP BY node)"""
