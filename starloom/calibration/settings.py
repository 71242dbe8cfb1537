"""Configuration for matching detections to reference stars."""

from dataclasses import dataclass

from starloom.calibration.astrometry import MAX_SHIFT_ARCSEC
from starloom.calibration.matching import MATCH_ARCSEC, MIN_SNR


@dataclass(frozen=True)
class MatchSettings:
    """Detection threshold, match radius and tolerances for header errors.

    A detection with a signal-to-noise ratio of at least `min_snr` is matched to the nearest star within `match_arcsec`.
    The pattern search covers headers that are shifted by up to `max_shift_arcsec`, rotated by up to `max_angle`
    degrees, and scaled up or down by a factor of at most `max_scale`.
    """

    match_arcsec: float = MATCH_ARCSEC
    min_snr: float = MIN_SNR
    max_shift_arcsec: float = MAX_SHIFT_ARCSEC
    max_angle: float = 5
    max_scale: float = 1.2

    def __post_init__(self) -> None:
        if min(self.match_arcsec, self.min_snr, self.max_shift_arcsec) <= 0:
            raise ValueError(
                "The match radius, signal-to-noise cut and largest shift must be positive."
            )
        if not 0 <= self.max_angle <= 45 or self.max_scale < 1:
            raise ValueError(
                "The largest angle must be from 0 to 45 degrees, and the largest scale at least 1."
            )


DEFAULTS = MatchSettings()
