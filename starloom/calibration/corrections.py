"""Apply tangent-plane corrections to a frame's WCS. The reference pixel is never changed."""

from itertools import product

from pyspark.sql import DataFrame

from starloom.calibration.distortion import N_AFFINE, TERMS
from starloom.calibration.matching import with_sky_position
from starloom.functions.sphere import ARCSEC_PER_DEGREE
from starloom.functions.wcs import DETERMINANT
from starloom.plans.steps import Sql, add_columns, replace_columns

NONLINEAR_TERMS = TERMS[N_AFFINE:]


def rotate_and_scale_matrix(
    frames: DataFrame, radians: Sql, scale: Sql = "1"
) -> DataFrame:
    """Rotate the CD matrix from u toward v and scale it."""
    scaled_cos, scaled_sin = (
        f"{scale} * {trig_func}({radians})" for trig_func in ("cos", "sin")
    )
    return replace_columns(
        frames,
        **{
            f"cd1_{axis}": f"{scaled_cos} * cd1_{axis} - {scaled_sin} * cd2_{axis}"
            for axis in (1, 2)
        },
        **{
            f"cd2_{axis}": f"{scaled_sin} * cd1_{axis} + {scaled_cos} * cd2_{axis}"
            for axis in (1, 2)
        },
    )


def apply_pointing_shift(frames: DataFrame) -> DataFrame:
    """Shift the pointing by (shift_u, shift_v) arcseconds and rotate the CD matrix for the change in local north."""
    # Meridian convergence between the old and new pointing, from Napier's analogies.
    convergence = """2 * atan2(sin(radians(ra - crval1) / 2) * sin(radians(dec + crval2) / 2),
                               cos(radians(ra - crval1) / 2) * cos(radians(dec - crval2) / 2))"""
    rotated = rotate_and_scale_matrix(
        add_columns(with_sky_position(frames, "shift_u", "shift_v"), tilt=convergence),
        "-tilt",
    )
    return replace_columns(rotated, crval1="ra", crval2="dec").drop("ra", "dec", "tilt")


def with_model_applied(frames: DataFrame) -> DataFrame:
    """Apply each frame's `model` of its residuals (du, dv) to its WCS. All results are null if the model is null.

    Constant terms become shift_u and shift_v and shift the pointing. Linear terms are added to the CD matrix.
    Nonlinear terms become the SIP coefficients `sip_a` and `sip_b` (Shupe et al. 2005), ordered as in `TERMS`.
    The SIP correction is added to the offsets from the reference pixel before the matrix is applied.
    """

    def per_pixel_coefficient(plane_axis: int, term_index: int) -> Sql:
        i, j = TERMS[term_index]
        divisor = f"{ARCSEC_PER_DEGREE} * pow(naxis1, {i}) * pow(naxis2, {j})"
        return f"try_divide(get(model, {(plane_axis - 1) * len(TERMS) + term_index}), {divisor})"

    def sip_coefficients(u_factor: Sql, v_factor: Sql) -> Sql:
        terms = (
            f"{u_factor} * {per_pixel_coefficient(1, n)} + {v_factor} * {per_pixel_coefficient(2, n)}"
            for n in range(N_AFFINE, len(TERMS))
        )
        return f"if(model IS NULL, NULL, transform(array({', '.join(terms)}), term -> term / {DETERMINANT}))"

    matrix_updates = {
        f"cd{row}_{axis}": f"cd{row}_{axis} + {per_pixel_coefficient(row, axis)}"
        for row in (1, 2)
        for axis in (1, 2)
    }
    corrected = add_columns(
        replace_columns(frames, **matrix_updates),
        shift_u="get(model, 0)",
        shift_v=f"get(model, {len(TERMS)})",
        sip_a=sip_coefficients("cd2_2", "-cd1_2"),
        sip_b=sip_coefficients("-cd2_1", "cd1_1"),
    )
    return apply_pointing_shift(corrected)


def undistorted(x: Sql, y: Sql) -> tuple[Sql, Sql]:
    """Return SQL expressions for the pixel position corrected by the row's `sip_a` and `sip_b` coefficients."""
    terms = [
        " * ".join([f"({x} - crpix1)"] * i + [f"({y} - crpix2)"] * j)
        for i, j in NONLINEAR_TERMS
    ]
    correction_x, correction_y = (
        " + ".join(f"sip_{name}[{n}] * {term}" for n, term in enumerate(terms))
        for name in "ab"
    )
    return f"({x} + {correction_x})", f"({y} + {correction_y})"


def with_plane_distortion(frames: DataFrame) -> DataFrame:
    """Add `pv1` and `pv2`, the `sip_a` and `sip_b` distortion expressed as a tangent-plane polynomial in degrees.

    Following the TPV convention, pv1 holds the coefficients of u^2, u v, v^2, u^3, u^2 v, u v^2 and v^3 added to u,
    and pv2 the same with u and v swapped. The conversion is exact because pixel offsets are linear in u and v.
    """
    adjugate = {"_x_u": "cd2_2", "_x_v": "-cd1_2", "_y_u": "-cd2_1", "_y_v": "cd1_1"}

    def pv_coefficient(row: int, primary_axis: str, i: int, j: int) -> Sql:
        contributions = (
            " * ".join((f"_term_{row}_{n}", *factors))
            for n, (power_x, power_y) in enumerate(NONLINEAR_TERMS)
            for factors in product(
                *[("_x_u", "_x_v")] * power_x, *[("_y_u", "_y_v")] * power_y
            )
            if len(factors) == i + j
            and sum(factor.endswith(primary_axis) for factor in factors) == i
        )
        return " + ".join(contributions)

    return add_columns(
        frames,
        **{
            name: f"try_divide({entry}, {DETERMINANT})"
            for name, entry in adjugate.items()
        },
        **{
            f"_term_{row}_{n}": f"cd{row}_1 * sip_a[{n}] + cd{row}_2 * sip_b[{n}]"
            for row, n in product((1, 2), range(len(NONLINEAR_TERMS)))
        },
        **{
            f"pv{row}": f"array({', '.join(pv_coefficient(row, primary_axis, *term) for term in NONLINEAR_TERMS)})"
            for row, primary_axis in enumerate("uv", 1)
        },
    )
