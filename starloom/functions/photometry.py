"""SQL expressions for fluxes, magnitudes and bands."""

from starloom.plans.steps import Sql

# 2.5 / ln(10), to the customary five digits: magnitudes per unit of relative flux error.
MAG_PER_RELATIVE_ERROR = 1.0857

BAND_OR_UNKNOWN = "coalesce(band, 'unknown')"


def instrumental_mag(flux: Sql) -> Sql:
    """Convert a flux to a magnitude with zero point 0; null unless the flux is positive."""
    return f"(-2.5D * log10({flux}))"


def mag_error(flux: Sql, flux_error: Sql) -> Sql:
    """Compute the magnitude error from a flux and its error."""
    return f"try_divide({MAG_PER_RELATIVE_ERROR}D * {flux_error}, {flux})"


def within_mag_limits(mag: Sql, min_mag: float = -99, max_mag: float = 99) -> Sql:
    """Check that a magnitude is within the limits (inclusive); false for null and NaN."""
    return f"coalesce({mag} >= {min_mag} AND {mag} <= {max_mag}, false)"
