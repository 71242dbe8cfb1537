"""Brute-force reference source extraction on whole images, one pixel and one source at a time."""

import math
from functools import cache, cached_property
from itertools import product

import numpy as np

from starloom.imaging.settings import ExtractionSettings
from tests.support import fits
from tests.support.compare import read_table_rows
from tests.support.sky import Wcs

NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))
DEFAULT_SETTINGS = ExtractionSettings(
    sigmas=1.5,
    min_pixels=5,
    mesh_size=64,
    n_levels=32,
    min_contrast=0.005,
    kron_factor=2.5,
    min_kron_radius=3.5,
)


@cache
def images_of(data_dir):
    files = (
        row
        for row in read_table_rows(data_dir, "image_files")
        if row["path"].endswith(".fits")
    )
    return [
        Image(row["path"], row["content"])
        for row in files
        if fits.image_status(row["content"]) == "ok"
    ]


def find_pixel_components(pixels):
    """Return the 8-connected components of (row, column) pairs using flood fill, ordered by first pixel."""
    unvisited, components = set(pixels), []
    for start in sorted(pixels):
        if start in unvisited:
            unvisited.remove(start)
            component = [start]
            for row, column in component:
                neighbours = {
                    (row + i, column + j) for i, j in NEIGHBOUR_OFFSETS
                } & unvisited
                unvisited -= neighbours
                component.extend(neighbours)
            components.append(sorted(component))
    return components


class Image:
    def __init__(self, path, content, settings=DEFAULT_SETTINGS):
        self.path, self.settings = path, settings
        gain, saturate = (
            fits.parse_number(dict(fits.read_primary_cards(content)).get(name))
            for name in ("GAIN", "SATURATE")
        )
        self.gain = gain if gain and gain > 0 else math.inf
        self.saturation = (
            50_000 if saturate is None or math.isinf(saturate) else saturate
        )
        self.header = fits.parse_typed_header(fits.read_primary_cards(content))
        self.wcs = Wcs(self.header)
        self.values = fits.read_pixels(content)
        self.present = ~np.isnan(self.values)
        self.y, self.x = np.indices(self.values.shape) + 1
        self.background, self.sigma = np.full((2, *self.values.shape), np.nan)
        for mask in self.meshes.values():
            self.background[mask] = np.median(self.values[mask])
            self.sigma[mask] = 1.4826 * np.median(
                abs(self.values - self.background)[mask]
            )
        self.signal = self.values - self.background
        self.excess = self.smoothed - self.background
        self.bright = (self.excess > settings.sigmas * self.sigma) & (self.sigma > 0)

    @cached_property
    def meshes(self):
        mesh_x = (self.x - 1) // self.settings.mesh_size
        mesh_y = (self.y - 1) // self.settings.mesh_size
        nonempty_meshes = set(
            zip(mesh_x[self.present].tolist(), mesh_y[self.present].tolist())
        )
        return {
            (i, j): self.present & (mesh_x == i) & (mesh_y == j)
            for i, j in nonempty_meshes
        }

    @cached_property
    def smoothed(self):
        padded = np.pad(self.values, 1, constant_values=np.nan)
        shifted = np.array(
            [
                np.roll(padded, offset, (0, 1))[1:-1, 1:-1]
                for offset in NEIGHBOUR_OFFSETS
            ]
        )
        weights = np.array([1, 2, 1, 2, 4, 2, 1, 2, 1])[:, None, None] * ~np.isnan(
            shifted
        )
        return np.nansum(weights * shifted, 0) / np.where(
            self.present, weights.sum(0), np.nan
        )

    @cached_property
    def segments(self):
        components = find_pixel_components(list(zip(*np.nonzero(self.bright))))
        large_components = (
            component
            for component in components
            if len(component) >= self.settings.min_pixels
        )
        return [
            Source(self, source_no, component)
            for source_no, component in enumerate(large_components, 1)
        ]

    @property
    def sources(self):
        return [source for source in self.segments if source.flux > 0]

    def light(self, mask):
        mask = mask & self.present
        return (
            int(mask.sum()),
            float(self.signal[mask].sum()),
            math.sqrt((self.sigma[mask] ** 2).sum()),
        )

    def circle(self, x, y):
        return dict(
            zip(
                ("n_pixels", "flux", "flux_error"),
                self.light(np.hypot(self.x - x, self.y - y) <= 2.5),
            )
        )


class Source:
    def __init__(self, image, source_no, pixels):
        self.image = image
        self.pixels = pixels
        self.key = dict(path=image.path, source_no=source_no)
        self.index = tuple(np.transpose(pixels))
        self.places = np.array([image.x[self.index], image.y[self.index]])
        self.signal = image.signal[self.index]
        self.flux, self.flux_error = self.signal.sum(), np.linalg.norm(
            image.sigma[self.index]
        )
        self.weights = self.signal.clip(0)

    @cached_property
    def centroid(self):
        return np.average(self.places, 1, self.weights)

    @cached_property
    def moments(self):
        return np.cov(self.places, aweights=self.weights, bias=True) + np.eye(2) / 12

    def windowed(self):
        position = self.centroid
        window_variance = math.sqrt(np.linalg.det(self.moments))
        for _ in range(16):
            weights = self.weights * np.exp(
                -((self.places.T - position) ** 2).sum(1) / (2 * window_variance)
            )
            position = (
                np.average(self.places, 1, weights) if weights.sum() else position
            )
        return position

    def error_ellipse(self):
        offsets = self.places.T - self.windowed()
        window = np.exp(
            -(offsets**2).sum(1) / (2 * math.sqrt(np.linalg.det(self.moments)))
        )
        variance = self.image.sigma[self.index] ** 2 + self.weights / self.image.gain
        covariance = (
            4
            * (offsets.T * window**2 * variance)
            @ offsets
            / (window @ self.weights) ** 2
        )
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        minor, major = np.sqrt(eigenvalues.clip(0))
        angle = (
            math.degrees(math.atan2(eigenvectors[1, 1], eigenvectors[0, 1])) + 90
        ) % 180 - 90
        return dict(
            errawin_image=major,
            errbwin_image=minor,
            errthetawin_image=angle * (minor < 0.999 * major),
        )

    def radii(self, positions):
        offsets = positions - self.centroid
        return np.sqrt((offsets @ np.linalg.inv(self.moments) * offsets).sum(-1))

    def kron(self):
        r = self.radii(np.stack([self.image.x, self.image.y], -1))
        kron_mask = (r <= 6) & (self.image.signal > 0)
        radius = max(
            2.5 * np.average(r[kron_mask], weights=self.image.signal[kron_mask]), 3.5
        )
        return radius, *self.image.light(r <= radius)

    def leaf_peaks(self):
        excess = {pixel: self.image.excess[pixel] for pixel in self.pixels}
        low = min(excess.values())
        high = max(excess.values())
        total = sum(excess.values())
        significant, settings = [], self.image.settings
        for k in range(1, settings.n_levels):
            threshold = low * (high / low) ** (k / settings.n_levels)
            for branch in find_pixel_components(
                [pixel for pixel in excess if excess[pixel] > threshold]
            ):
                branch_flux = sum(excess[pixel] - threshold for pixel in branch)
                if (
                    len(branch) >= settings.min_pixels
                    and branch_flux > settings.min_contrast * total
                ):
                    significant.append((k, set(branch)))
        leaves = [
            branch
            for k, branch in significant
            if not any(j > k and inner <= branch for j, inner in significant)
        ]
        return [min(leaf, key=lambda pixel: (-excess[pixel], pixel)) for leaf in leaves]
