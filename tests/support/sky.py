"""NumPy reference sky geometry, using rotation matrices and the HEALPix projection instead of the library's formulas."""

import numpy as np


def vectors(ra, dec):
    ra, dec = np.broadcast_arrays(np.radians(ra), np.radians(dec))
    return np.stack(
        [np.cos(dec) * np.cos(ra), np.cos(dec) * np.sin(ra), np.sin(dec)], axis=-1
    )


def vectors_to_radec(points):
    x, y, z = np.moveaxis(points, -1, 0)
    return np.degrees(np.arctan2(y, x)) % 360 % 360, np.degrees(
        np.arctan2(z, np.hypot(x, y))
    )


def angular_distance(ra1, dec1, ra2, dec2):
    a, b = vectors(ra1, dec1), vectors(ra2, dec2)
    return np.degrees(
        2 * np.arctan2(np.linalg.norm(a - b, axis=-1), np.linalg.norm(a + b, axis=-1))
    )


def label_connected_components(n_nodes, edges):
    """Label each node with the smallest node ID in its connected component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


class Wcs:
    def __init__(self, header):
        self.tan = header["ctype1"].strip() == "RA---TAN"
        self.size = np.array([header["naxis1"], header["naxis2"]])
        self.crpix = np.array([header["crpix1"], header["crpix2"]])
        self.matrix = np.array(
            [[header["cd1_1"], header["cd1_2"]], [header["cd2_1"], header["cd2_2"]]]
        )
        centre = vectors(header["crval1"], header["crval2"])
        east = vectors(header["crval1"] + 90, 0)
        self.axes = np.array([east, np.cross(centre, east), centre])

    def pixel_plane(self, pixels):
        return (np.asarray(pixels, float) - self.crpix) @ self.matrix.T

    def undistorted(self, pixels, sip_a, sip_b):
        x, y = (pixels - self.crpix).T
        terms = np.stack(
            [x * x, x * y, y * y, x**3, x * x * y, x * y * y, y**3], axis=1
        )
        return pixels + terms @ np.array([sip_a, sip_b]).T

    def plane_sky(self, plane):
        plane_rad = np.radians(plane)
        with np.errstate(invalid="ignore"):
            depth = np.sqrt(
                1 - (0 if self.tan else 1) * (plane_rad**2).sum(axis=-1, keepdims=True)
            )
        return vectors_to_radec(np.concatenate([plane_rad, depth], axis=-1) @ self.axes)

    def pixel_sky(self, pixels):
        return self.plane_sky(self.pixel_plane(pixels))

    def sky_plane(self, ra, dec):
        local = vectors(ra, dec) @ self.axes.T
        depth = np.where(local[..., 2:] > 0, local[..., 2:] if self.tan else 1, np.nan)
        return np.degrees(local[..., :2] / depth)

    def sky_pixel(self, ra, dec):
        return self.sky_plane(ra, dec) @ np.linalg.inv(self.matrix).T + self.crpix

    def on_frame(self, pixels):
        return ((pixels >= 0.5) & (pixels < self.size + 0.5)).all(axis=-1)

    def disc(self):
        centre = self.pixel_sky((self.size + 1) / 2)
        return (
            float(centre[0]),
            float(centre[1]),
            float(angular_distance(*centre, *self.pixel_sky([0, 0]))),
        )


def offsets_to_radec(ra, dec, east, north):
    """Convert gnomonic offsets from (ra, dec), in degrees, to sky coordinates."""
    header = dict(
        ctype1="RA---TAN",
        naxis1=1,
        naxis2=1,
        crpix1=0,
        crpix2=0,
        cd1_1=1,
        cd1_2=0,
        cd2_1=0,
        cd2_2=1,
    )
    return Wcs(dict(header, crval1=ra, crval2=dec)).plane_sky(
        np.stack(np.broadcast_arrays(east, north), axis=-1)
    )


# The centres of the twelve base cells in the HEALPix projection, in units of 45 degrees.
FACE_X = np.array([1, 3, 5, 7, 0, 2, 4, 6, 1, 3, 5, 7])
FACE_Y = np.array([1, 1, 1, 1, 0, 0, 0, 0, -1, -1, -1, -1])


def radec_to_cell(ra, dec, order=10):
    """Return NESTED HEALPix IDs by projecting each position and indexing along the nearest base cell's edges."""
    x = np.atleast_1d((360 - np.asarray(ra)) % 360 / 45)
    z = np.atleast_1d(np.sin(np.radians(dec)))
    polar_scale = np.clip(
        np.sqrt(6) * np.sin(np.radians(90 - np.abs(dec)) / 2), 1e-12, 1
    )
    centre_x = x // 2 * 2 + 1
    x = centre_x + (x - centre_x) * polar_scale
    y = np.where(polar_scale < 1, np.sign(z) * (2 - polar_scale), 1.5 * z)
    dx, dy = (x[:, None] + 1e-14 - FACE_X + 4) % 8 - 4, y[:, None] - FACE_Y
    face = np.argmin(np.abs(dx) + np.abs(dy), axis=1)
    dx, dy = dx[np.arange(len(x)), face], dy[np.arange(len(x)), face]
    ix, iy = (
        np.clip(
            np.floor((1 + dy + sign * dx) / 2 * 2**order), 0, 2**order - 1
        ).astype(np.int64)
        for sign in (1, -1)
    )
    return face * 4**order + sum(
        ((ix >> bit & 1) + 2 * (iy >> bit & 1)) << 2 * bit for bit in range(order)
    )


def cell_centre(cells, order=10):
    face, index_in_face = np.divmod(np.asarray(cells), 4**order)
    ix, iy = (
        sum((index_in_face >> (2 * bit + axis) & 1) << bit for bit in range(order))
        for axis in (0, 1)
    )
    x = FACE_X[face] + (ix - iy) / 2**order
    y = FACE_Y[face] + (ix + iy + 1) / 2**order - 1
    polar_scale = np.minimum(2 - np.abs(y), 1)
    z = np.where(polar_scale < 1, np.sign(y) * (1 - polar_scale**2 / 3), y / 1.5)
    return -45 * (FACE_X[face] + (x - FACE_X[face]) / polar_scale) % 360, np.degrees(
        np.arcsin(z)
    )


def find_cells_within_radius(ra, dec, radius):
    """Return the order-10 cells whose centres are within the radius, searching the HEALPix hierarchy top-down."""
    cells = np.arange(12)
    for order in range(1, 11):
        cells = (4 * cells[:, None] + np.arange(4)).ravel()
        margin = 70 / 2**order if order < 10 else 0
        cells = cells[
            angular_distance(ra, dec, *cell_centre(cells, order)) <= radius + margin
        ]
    return cells
