"""Brute-force reference extraction of an image's complete source catalogue."""

import math
from collections import defaultdict

import numpy as np

from tests.support.extraction import Source


def extract_expected_catalog(image):
    """Return the expected catalogue rows for an image, ordered by source number."""
    detections = [
        (source, len(children) > 1)
        for children in map(_deblend_source, image.sources)
        for source in children
        if source.flux > 0
    ]
    hosts = {
        source: _find_host_source(source, [other for other, _ in detections])
        for source, _ in detections
    }
    pixels_by_root = defaultdict(list)
    for source in hosts:
        root = source
        while hosts[root]:
            root = hosts[root]
        pixels_by_root[root] += source.pixels
    merged = sorted(
        (sorted(pixels_by_root[source]), blended)
        for source, blended in detections
        if source in pixels_by_root
    )
    segmentation_map = {
        pixel: source_no
        for source_no, (pixels, _) in enumerate(merged, 1)
        for pixel in pixels
    }
    return [
        _build_catalog_row(Source(image, source_no, pixels), blended, segmentation_map)
        for source_no, (pixels, blended) in enumerate(merged, 1)
    ]


def _deblend_source(source):
    peaks = source.leaf_peaks()
    if len(peaks) < 2:
        return [source]
    pixels_by_peak = defaultdict(list)
    for row, column in source.pixels:
        pixels_by_peak[
            min(
                peaks,
                key=lambda peak: ((peak[0] - row) ** 2 + (peak[1] - column) ** 2, peak),
            )
        ] += [(row, column)]
    return [Source(source.image, 0, pixels) for pixels in pixels_by_peak.values()]


def _find_host_source(source, candidates):
    image = source.image
    min_pixels = source.image.settings.min_pixels
    threshold_margins = np.sort(
        (image.excess - image.settings.sigmas * image.sigma)[source.index]
    )
    margin = (
        threshold_margins[-min_pixels] if len(threshold_margins) >= min_pixels else 0
    )
    wing_fluxes = {}
    for candidate in candidates:
        amplitude = candidate.flux / (
            math.pi * math.sqrt(np.linalg.det(candidate.moments))
        )
        wing_flux = amplitude * (1 + candidate.radii(source.centroid) ** 2 / 2) ** -3
        if candidate.flux > source.flux and wing_flux >= max(
            margin, 0.01 * candidate.flux_error / math.sqrt(len(candidate.pixels))
        ):
            wing_fluxes[candidate] = wing_flux
    return max(wing_fluxes, key=wing_fluxes.get, default=None)


def _build_catalog_row(source, blended, segmentation_map):
    image, settings, (x, y) = source.image, source.image.settings, source.centroid
    height, width = image.values.shape
    masked_pixels = {
        pixel
        for pixel, source_no in segmentation_map.items()
        if source_no != source.key["source_no"]
    }
    signal = image.signal.copy()
    for row, column in masked_pixels:
        mirror = (
            math.floor(2 * y - (row + 1) + 0.5) - 1,
            math.floor(2 * x - (column + 1) + 0.5) - 1,
        )
        is_valid = (
            0 <= mirror[0] < height
            and 0 <= mirror[1] < width
            and mirror not in masked_pixels
            and image.present[mirror]
        )
        signal[row, column] = image.signal[mirror] if is_valid else 0
    r = source.radii(np.stack([image.x, image.y], -1))
    kron_mask = (r <= 6) & (signal > 0)
    radius = max(
        settings.kron_factor * np.average(r[kron_mask], weights=signal[kron_mask]),
        settings.min_kron_radius,
    )
    aperture_mask = (r <= radius) & image.present
    flux = signal[aperture_mask].sum()
    flux_error = math.sqrt(
        (image.sigma[aperture_mask] ** 2).sum() + max(flux, 0) / image.gain
    )
    on_edge = any(
        row in (0, height - 1) or column in (0, width - 1)
        for row, column in source.pixels
    )
    flags = (
        2 * blended
        + 4 * bool(image.values[source.index].max() >= image.saturation)
        + 8 * on_edge
    )
    column_names = (
        "x_image y_image xwin_image ywin_image flux_auto fluxerr_auto".split()
    )
    return (
        dict(zip(column_names, (x, y, *source.windowed(), flux, flux_error)))
        | source.error_ellipse()
        | dict(flags=flags)
    )
