"""Remove spurious detections caused by the wings of a brighter neighbour.

A source's flux extends beyond its detected pixels, making nearby noise more likely to exceed the
detection threshold. Each source's wings are modelled as an elliptical Moffat profile with its
measured flux and shape. A fainter source is spurious if too few of its pixels would exceed the
threshold after subtracting that profile.
"""

from pyspark.sql import DataFrame

from starloom.imaging.photometry import elliptical_radius_squared
from starloom.imaging.segmentation import merge_fragments, source_fragments
from starloom.imaging.settings import DEFAULT_SETTINGS
from starloom.imaging.strips import MESH_SIZE
from starloom.operators.components import with_component
from starloom.plans.joins import hint_sort_merge
from starloom.plans.lineage import checkpoint
from starloom.plans.steps import add_columns, aggregate_by

# A Moffat profile is amplitude * (1 + r**2 / WING_CORE) ** -WING_POWER. With r in units of the source's
# ellipse, this value of WING_CORE makes the profile match the measured second moments.
WING_POWER = 3
WING_CORE = 2 * (WING_POWER - 2)

# Wings fainter than this fraction of the sky noise are treated as background.
NEGLIGIBLE_SIGMAS = 0.01


def clean_sources(strips: DataFrame) -> DataFrame:
    """Merge each spurious detection into the source that caused it, and return the remaining sources.

    Size, centroid, flux and peak cover the merged pixels, so pixel count and flux are conserved.
    n_merged is the number of detections merged into each source.
    """
    pixel_margins_expr = f"sort_array(transform(pixels, pixel -> pixel.excess - {DEFAULT_SETTINGS.sigmas}D * pixel.sigma), false)"
    sources = merge_fragments(
        source_fragments(strips),
        clearest=f"slice({pixel_margins_expr}, 1, {DEFAULT_SETTINGS.min_pixels})",
    )
    margin_expr = f"sort_array(clearest, false)[{DEFAULT_SETTINGS.min_pixels - 1}]"
    return aggregate_by(
        with_merge_component(add_columns(sources, margin=margin_expr)),
        ["path", "component"],
        source_no="max_by(source_no, flux)",
        n_merged="count(*) - 1",
        n_pixels="sum(n_pixels)",
        x="sum(weight * x) / sum(weight)",
        y="sum(weight * y) / sum(weight)",
        flux="sum(flux)",
        flux_error="sqrt(sum(flux_error * flux_error))",
        peak="max(peak)",
    ).drop("component")


def with_merge_component(sources: DataFrame) -> DataFrame:
    """Add a `component` ID that groups each retained source with the fainter sources to merge into it.

    A source's `margin` is how much the background could increase before too few of its pixels exceed the threshold.
    """
    nodes = checkpoint(add_columns(sources, node="monotonically_increasing_id()"))
    # Each source has at most one host, which is brighter, so each component is a tree rooted at its brightest source.
    return with_component(nodes, "node", _find_host_edges(nodes))


def _find_host_edges(sources: DataFrame) -> DataFrame:
    """Return edges from each spurious source (a) to the brighter neighbour (b) whose wings contribute most to it."""
    wings = add_columns(
        sources,
        amplitude=f"flux * {WING_POWER - 1} / (pi() * {WING_CORE} * semi_major * semi_minor)",
        faintest=f"{NEGLIGIBLE_SIGMAS}D * flux_error / sqrt(n_pixels)",
        reach=f"sqrt({WING_CORE} * pow(amplitude / faintest, 1 / {WING_POWER}))",
    )
    for axis in "xy":
        first_cell, last_cell = (
            f"floor(greatest({axis} {sign} reach * sqrt({axis}2), 0) / {MESH_SIZE})"
            for sign in "-+"
        )
        wings = add_columns(
            wings, **{f"cell_{axis}": f"explode(sequence({first_cell}, {last_cell}))"}
        )
    candidates = sources.selectExpr(
        "path",
        f"floor(x / {MESH_SIZE}) AS cell_x",
        f"floor(y / {MESH_SIZE}) AS cell_y",
        "node AS a",
        "struct(x, y, flux, margin) AS suspect",
    )
    pairs = candidates.join(
        hint_sort_merge(wings), ["path", "cell_x", "cell_y"]
    ).filter("suspect.flux < flux")
    radius_squared_expr = elliptical_radius_squared(
        "(suspect.x - x)", "(suspect.y - y)"
    )
    pairs_with_wing = add_columns(
        pairs,
        wing=f"amplitude * pow(1 + {radius_squared_expr} / {WING_CORE}, -{WING_POWER})",
    )
    spurious_pairs = pairs_with_wing.filter(
        "wing >= greatest(suspect.margin, faintest)"
    )
    return aggregate_by(
        spurious_pairs, ["a"], b="max_by(node, struct(wing, -source_no))"
    )
