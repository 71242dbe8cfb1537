"""Brute-force reference calibration of image and catalogue files, comparing every detection with every star."""

import math
from functools import cache

import numpy as np

from tests.support import fits
from tests.support.compare import read_table_rows
from tests.support.extraction import images_of
from tests.support.sky import Wcs, angular_distance


@cache
def star_positions(data_dir):
    """Return arrays of source IDs, right ascensions and declinations, sorted by source ID."""
    stars = sorted(
        (row["source_id"], row["ra"], row["dec"])
        for row in read_table_rows(data_dir, "stars")
    )
    return tuple(np.array(column) for column in zip(*stars))


def base_name(path):
    return path.rpartition("/")[2]


def parse_region_name(path):
    """Parse (stem, ra, dec, radius) from a catalogue file name, or return None if the name is invalid."""
    stem, *fields = base_name(path).removesuffix(".ldac").rsplit("#", 3)
    numbers = [fits.parse_number(field) for field in fields if "d" not in field.lower()]
    if not (
        path.endswith(".ldac") and stem and len(numbers) == 3 and None not in numbers
    ):
        return None
    return (
        (stem, *numbers)
        if all(map(math.isfinite, numbers))
        and abs(numbers[1]) <= 90
        and numbers[2] >= 0
        else None
    )


def catalog_status(file):
    catalog = fits.read_catalog(file["content"])
    if not parse_region_name(file["path"]):
        return "bad_name"
    if not catalog:
        return "bad_file"
    return "ok" if fits.image_status(catalog[0]) in ("ok", "bad_data") else "bad_wcs"


def make_unsolved_result(status, n_reference=0):
    counts = dict(status=status, n_reference=n_reference, n_matched=0)
    return counts | dict(
        crval1=-1, crval2=-1, astrrms1=-1, astrrms2=-1, shift_u=None, shift_v=None
    )


def solve(data_dir, wcs, disc, pixels):
    _, ra, dec = star_positions(data_dir)
    in_disc = angular_distance(disc[0], disc[1], ra, dec) < disc[2] + 1 / 60
    if not in_disc.any():
        return make_unsolved_result("no_reference")
    ra, dec, residuals = ra[in_disc], dec[in_disc], []
    for pixel in pixels:
        separations = angular_distance(*wcs.pixel_sky(pixel), ra, dec) * 3600
        nearest = separations.argmin()
        if separations[nearest] <= 2:
            residuals.append(
                wcs.sky_plane(ra[nearest], dec[nearest]) - wcs.pixel_plane(pixel)
            )
    if not residuals:
        return make_unsolved_result("no_match", len(ra))
    mean_shift = np.mean(residuals, 0)
    values = (
        "ok",
        len(ra),
        len(residuals),
        *wcs.plane_sky(mean_shift),
        *np.std(residuals, 0),
        *(mean_shift * 3600),
    )
    return dict(zip(make_unsolved_result("ok"), values))


def solve_image(data_dir, image, center):
    disc = image.wcs.disc()
    if center == "crval":
        disc = image.header["crval1"], image.header["crval2"], disc[2]
    high_snr = [
        source.centroid
        for source in image.sources
        if source.flux >= 10 * source.flux_error
    ]
    return solve(data_dir, image.wcs, disc, high_snr)


def solve_all_images(data_dir, center="crval"):
    """Return one solution row per FITS file, including its modified_at timestamp."""
    solutions = {
        image.path: solve_image(data_dir, image, center)
        for image in images_of(data_dir)
    }
    return [
        dict(image=base_name(file["path"]), modified_at=file["modified_at"])
        | (
            solutions.get(file["path"])
            or make_unsolved_result(fits.image_status(file["content"]))
        )
        for file in read_table_rows(data_dir, "image_files")
        if file["path"].endswith(".fits")
    ]


def solve_catalog(data_dir, file):
    region = parse_region_name(file["path"])
    status = catalog_status(file)
    identifiers = dict(path=file["path"], image=region and region[0] + ".fits")
    if status != "ok":
        return identifiers | make_unsolved_result(status)
    header, rows = fits.read_catalog(file["content"])
    measurements = (
        [
            row[name]
            for name in ("XWIN_IMAGE", "YWIN_IMAGE", "FLUX_AUTO", "FLUXERR_AUTO")
        ]
        for row in rows
    )
    high_snr = [
        (x, y)
        for x, y, flux, error in measurements
        if math.isfinite(x + y + flux) and 0 < 10 * error <= flux
    ]
    return identifiers | solve(
        data_dir,
        Wcs(fits.parse_typed_header(fits.read_primary_cards(header))),
        region[1:],
        high_snr,
    )
