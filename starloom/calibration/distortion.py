"""Optical distortion, modelled as a cubic polynomial over the detector shared by all exposures of an instrument."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.calibration.observations import EXPOSURE_KEY, Observations
from starloom.operators.least_squares import (
    as_lists,
    as_matrices,
    solve_normal_equations,
    solve_systems,
)
from starloom.plans.lineage import checkpoint, delete_materialised, stash
from starloom.plans.steps import (
    Sql,
    add_columns,
    add_columns_with_barrier,
    aggregate_by,
)

INSTRUMENT_KEYS = ("band", "qrunid")
DEGREE = 3
MIN_PAIRS = 30
N_ZONES = 8

# A detection's offset from the reference pixel, as a fraction of the frame size.
NORMALIZED_DETECTOR_COORDS = {
    "p": "(xwin_image - crpix1) / naxis1",
    "q": "(ywin_image - crpix2) / naxis2",
}

# Exponents (i, j) of the terms p**i * q**j, by increasing degree: three affine terms, then the nonlinear ones.
TERMS = [(degree - j, j) for degree in range(DEGREE + 1) for j in range(degree + 1)]
N_AFFINE = 3
N_NONLINEAR = len(TERMS) - N_AFFINE


def fit_distortion(observations: Observations) -> DataFrame:
    """Fit each instrument's distortion to the residuals after subtracting each exposure's mean shift.

    The shift is subtracted from the per-exposure aggregates rather than from each row, so the pairs are scanned once.
    """
    equations = build_normal_equations(
        add_columns(_get_instrument_pairs(observations), **NORMALIZED_DETECTOR_COORDS),
        "du",
        "dv",
    )
    n = len(TERMS)
    # Term 0 is the constant: its moment divided by n_pairs is the shift, and its Gram row holds the sum of each term.
    centred_moments = f"transform(moments, (moment, i) -> moment - moments[i - i % {n}] / n_pairs * gram[i % {n}])"
    fits = _solve_per_instrument(
        equations.withColumn("moments", F.expr(centred_moments)), n
    )
    term_structs = ", ".join(
        f"struct({i} AS power_x, {j} AS power_y, n_pairs, fit[{index}] AS coef_u, fit[{index + n}] AS coef_v)"
        for index, (i, j) in enumerate(TERMS)
    )
    return fits.selectExpr(
        *INSTRUMENT_KEYS, f"inline(if(fit IS NULL, NULL, array({term_structs})))"
    )


def fit_models(pairs: DataFrame, u: Sql, v: Sql) -> DataFrame:
    """Fit each exposure's `model` of u and v over (p, q): per-exposure affine and per-instrument nonlinear terms.

    This is the exact joint least-squares fit. Eliminating each exposure's affine terms leaves equations
    that can be summed per instrument. Exposures with collinear points are omitted, and the nonlinear
    terms are zero for unknown or underdetermined instruments.
    """
    return solve_models(build_normal_equations(pairs, u, v))


def solve_models(equations: DataFrame) -> DataFrame:
    """Solve for the models described in `fit_models`, given the per-exposure output of `build_normal_equations`."""
    eliminate_udf = F.arrow_udf(
        _eliminate_affine,
        "gram array<double>, moments array<double>, affine array<double>",
    )
    reduced = checkpoint(
        equations.select(
            EXPOSURE_KEY,
            *INSTRUMENT_KEYS,
            "n_pairs",
            eliminate_udf("gram", "moments").alias("rest"),
        )
    )
    solvable = reduced.select("*", "rest.*").filter("NOT isnan(affine[0])")
    # Materialise so that the planner knows this table is small and avoids shuffling the exposures by instrument.
    fits = stash(_solve_per_instrument(solvable, N_NONLINEAR).drop("n_pairs"))
    substitute_udf = F.arrow_udf(_back_substitute_nonlinear, "array<double>")
    nonlinear = F.expr(f"coalesce(fit, array_repeat(0D, {2 * N_NONLINEAR}))")
    modelled = solvable.join(fits, list(INSTRUMENT_KEYS), "left").select(
        EXPOSURE_KEY, substitute_udf("affine", nonlinear).alias("model")
    )
    models = stash(modelled)
    delete_materialised(reduced, fits)
    return models


def evaluate_model(value: int) -> Sql:
    """Return SQL that evaluates the first (0) or second (1) component of a row's `model` at its (p, q)."""
    start = value * len(TERMS)
    return (
        "("
        + " + ".join(
            f"get(model, {n}) * {_monomial(*term)}"
            for n, term in enumerate(TERMS, start)
        )
        + ")"
    )


def build_residual_map(observations: Observations) -> DataFrame:
    """Compute the mean and RMS residual per instrument and detector zone, after subtracting each exposure's shift."""

    def zone_index(pixel: Sql, length: Sql) -> Sql:
        return f"int(least(greatest(floor({N_ZONES} * ({pixel} - 0.5D) / {length}), 0), {N_ZONES - 1}))"

    zones = {
        "zone_x": zone_index("xwin_image", "naxis1"),
        "zone_y": zone_index("ywin_image", "naxis2"),
    }
    zone_stats = aggregate_by(
        add_columns(_get_instrument_pairs(observations), **zones),
        [*INSTRUMENT_KEYS, EXPOSURE_KEY, *zones],
        n="count(*)",
        du="avg(du)",
        dv="avg(dv)",
        scatter="var_pop(du) + var_pop(dv)",
    )
    exposure_window = f"OVER (PARTITION BY {EXPOSURE_KEY})"
    residuals = {
        f"left_{axis}": f"d{axis} - sum(n * d{axis}) {exposure_window} / sum(n) {exposure_window}"
        for axis in "uv"
    }
    return aggregate_by(
        add_columns(zone_stats, **residuals),
        [*INSTRUMENT_KEYS, *zones],
        n_pairs="sum(n)",
        mean_u="sum(n * left_u) / sum(n)",
        mean_v="sum(n * left_v) / sum(n)",
        rms="sqrt(sum(n * (scatter + left_u * left_u + left_v * left_v)) / sum(n))",
    )


def build_normal_equations(
    pairs: DataFrame,
    u: Sql,
    v: Sql,
    keys: Sequence[str] = (EXPOSURE_KEY, *INSTRUMENT_KEYS),
    weight: Sql = "1D",
) -> DataFrame:
    """Aggregate n_pairs, the `gram` matrix of the terms and their `moments` (with u, then v) per exposure."""
    product_exponents = [(i + k, j + m) for i, j in TERMS for k, m in TERMS]
    distinct_exponents = sorted(set(product_exponents))
    sums = aggregate_by(
        pairs.selectExpr(
            *keys, "p", "q", f"{u} AS u", f"{v} AS v", f"{weight} AS weight"
        ),
        keys,
        n_pairs="count(*)",
        powers=_array_of_sums(
            [f"weight * {_monomial(*exponents)}" for exponents in distinct_exponents]
        ),
        moments=_array_of_sums(
            [f"weight * {_monomial(*term)} * {axis}" for axis in "uv" for term in TERMS]
        ),
    )
    indices = ", ".join(
        str(distinct_exponents.index(exponents)) for exponents in product_exponents
    )
    # Without the optimiser barrier, the array of sums would be rebuilt for every element lookup.
    return add_columns_with_barrier(
        add_columns_with_barrier(sums, totals="powers"),
        gram=f"transform(array({indices}), place -> totals[place])",
    )


def _get_instrument_pairs(observations: Observations) -> DataFrame:
    return observations.of_exposures("band IS NOT NULL AND qrunid IS NOT NULL").pairs


def _monomial(i: int, j: int) -> Sql:
    return " * ".join(["p"] * i + ["q"] * j) or "1D"


def _array_of_sums(values: Sequence[Sql]) -> Sql:
    return f"array({', '.join(f'sum({value})' for value in values)})"


def _solve_per_instrument(equations: DataFrame, n_terms: int) -> DataFrame:
    """Sum the exposures' normal equations element-wise per instrument and return the solution as `fit`."""
    entries = equations.selectExpr(
        *INSTRUMENT_KEYS,
        "n_pairs",
        "posexplode(concat(gram, moments)) AS (place, entry)",
    )
    totals = aggregate_by(
        entries, [*INSTRUMENT_KEYS, "place"], n_pairs="sum(n_pairs)", entry="sum(entry)"
    )
    systems = aggregate_by(
        totals,
        [*INSTRUMENT_KEYS, "n_pairs"],
        entries="sort_array(collect_list(struct(place, entry))).entry",
    )
    gram = F.slice("entries", 1, n_terms**2)
    moments = F.slice("entries", n_terms**2 + 1, 2 * n_terms)
    fit = solve_normal_equations(gram, moments).alias("fit")
    return systems.filter(f"n_pairs >= {MIN_PAIRS}").select(
        *INSTRUMENT_KEYS, "n_pairs", fit
    )


def _eliminate_affine(grams: pa.Array, moments: pa.Array) -> pa.Array:
    """Return each exposure's `affine` fits to the nonlinear terms, u and v, and its reduced normal equations."""
    products = np.concatenate(
        [as_matrices(grams, len(TERMS)), as_matrices(moments, len(TERMS))], axis=1
    )
    affine_rows = products[:, :N_AFFINE]
    remaining_rows = products[:, N_AFFINE:]
    affine = solve_systems(
        affine_rows[:, :, :N_AFFINE], remaining_rows[:, :, :N_AFFINE]
    )
    reduced = remaining_rows[:, :, N_AFFINE:] - affine @ affine_rows[:, :, N_AFFINE:]
    fields = {
        "gram": reduced[:, :N_NONLINEAR],
        "moments": reduced[:, N_NONLINEAR:],
        "affine": affine,
    }
    return pa.StructArray.from_arrays(
        [as_lists(field) for field in fields.values()], list(fields)
    )


def _back_substitute_nonlinear(
    affine_fits: pa.Array, curved_fits: pa.Array
) -> pa.Array:
    """Back-substitute the nonlinear coefficients to get each exposure's full set of u and v coefficients."""
    affine = as_matrices(affine_fits, N_AFFINE)
    nonlinear = as_matrices(curved_fits, N_NONLINEAR)
    return as_lists(
        np.concatenate(
            [affine[:, N_NONLINEAR:] - nonlinear @ affine[:, :N_NONLINEAR], nonlinear],
            axis=2,
        )
    )
