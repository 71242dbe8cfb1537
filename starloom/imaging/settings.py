"""Configuration for source extraction."""

from dataclasses import dataclass


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for detection, deblending and Kron photometry.

    Attributes:
        sigmas: Detection threshold above the background, in multiples of the background noise.
        min_pixels: Minimum number of connected above-threshold pixels in a source.
        mesh_size: Side length, in pixels, of the square meshes used to estimate the background.
        n_levels: Number of brightness thresholds used for deblending.
        min_contrast: Fraction of a source's flux that a branch must exceed to become a separate object.
        kron_factor: Size of the Kron ellipse as a multiple of the flux-weighted mean radius.
        min_kron_radius: Minimum radius of the Kron ellipse.
        saturation: Fallback saturation level for images without a SATURATE card.
    """

    sigmas: float = 1.5
    min_pixels: int = 5
    mesh_size: int = 64
    n_levels: int = 32
    min_contrast: float = 0.005
    kron_factor: float = 2.5
    min_kron_radius: float = 3.5
    saturation: float = 50_000

    def __post_init__(self) -> None:
        if (
            min(
                self.sigmas,
                self.min_pixels,
                self.mesh_size,
                self.kron_factor,
                self.min_kron_radius,
            )
            <= 0
        ):
            raise ValueError(
                "The threshold, minimum area, mesh size and Kron settings must be positive."
            )
        if self.n_levels < 2 or self.min_contrast < 0:
            raise ValueError(
                "Deblending needs two or more levels and a contrast that is not negative."
            )


DEFAULT_SETTINGS = ExtractionSettings()
