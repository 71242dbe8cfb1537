"""End-to-end extraction and calibration tests on a synthetic image with a misaligned header and blended sources."""

import numpy as np
import pytest

from starloom.catalog.layout import build_scratch_layout
from starloom.cli import main
from starloom.imaging.extraction import BLENDED_FLAG
from starloom.jobs import astrometry
from tests.support import fits, sky
from tests.support.odd_sky import make_frame_header, image, make_star, write_table

IMAGE_SIZE = 256
TRUE_HEADER = make_frame_header(200, 60, (IMAGE_SIZE, IMAGE_SIZE), angle=2.0)
MISALIGNED_HEADER = make_frame_header(
    200 + 64 / 3600, 60 - 24 / 3600, (IMAGE_SIZE, IMAGE_SIZE)
)
GRID = np.stack(np.meshgrid(*[np.arange(28.0, IMAGE_SIZE, 40)] * 2), axis=-1).reshape(
    -1, 2
)
ISOLATED_POSITIONS = GRID[1:] + np.random.default_rng(1).uniform(
    -9, 9, (len(GRID) - 1, 2)
)
BLENDED_POSITIONS = np.array([[24.0, 28.0], [31.0, 28.0]])
PEAK, WIDTH = 900, 1.5


@pytest.fixture(scope="module")
def scene(spark, tmp_path_factory):
    scene_dir = tmp_path_factory.mktemp("scene")
    positions = np.vstack([ISOLATED_POSITIONS, BLENDED_POSITIONS])
    y, x = np.mgrid[1 : IMAGE_SIZE + 1, 1 : IMAGE_SIZE + 1]
    pixels = sum(
        PEAK * np.exp(-((x - x0) ** 2 + (y - y0) ** 2) / (2 * WIDTH**2))
        for x0, y0 in positions
    )
    (scene_dir / "field.fits").write_bytes(
        image(
            MISALIGNED_HEADER, pixels + np.random.default_rng(2).normal(100, 3, x.shape)
        )
    )
    (scene_dir / "broken.fits").write_bytes(b"")
    stars = [
        make_star(i, *pos)
        for i, pos in enumerate(zip(*sky.Wcs(TRUE_HEADER).pixel_sky(positions)))
    ]
    layout = build_scratch_layout(spark, write_table(scene_dir, "stars", stars))
    return str(scene_dir), layout.table_path, layout.bounds_path


def assert_recovers_true_wcs(head_dir):
    (file,) = head_dir.glob("*/*.head")
    cards = {
        line[:8].strip(): line[10:].partition("/")[0].strip(" '")
        for line in file.read_text().splitlines()[:-1]
    }
    assert (cards.pop("CTYPE1"), cards.pop("CTYPE2")) == (
        "RA---TAN-SIP",
        "DEC--TAN-SIP",
    )
    values = {name.lower(): float(text) for name, text in cards.items()}
    powers = ("2_0", "1_1", "0_2", "3_0", "2_1", "1_2", "0_3")
    solved_wcs = sky.Wcs(TRUE_HEADER | values)
    positions = solved_wcs.undistorted(
        GRID, *([values[f"{prefix}_{power}"] for power in powers] for prefix in "ab")
    )
    assert (
        3600
        * sky.angular_distance(
            *solved_wcs.pixel_sky(positions), *sky.Wcs(TRUE_HEADER).pixel_sky(GRID)
        ).max()
        < 0.05
    )


def test_solves_shifted_and_rotated_image(spark, scene, tmp_path):
    solutions_df = astrometry.solve_image_headers(
        spark, *scene, f"{tmp_path}/solutions", f"{tmp_path}/heads"
    )
    assert sorted((row.status, row.n_stars) for row in solutions_df.collect()) == [
        ("no_header", 0),
        ("ok", len(ISOLATED_POSITIONS)),
    ]
    assert_recovers_true_wcs(tmp_path / "heads")


def test_deblending_yields_two_flagged_rows_used_in_calibration(spark, scene, tmp_path):
    catalog_dir = tmp_path / "catalogs"
    main(
        [
            "extract-full-catalogs",
            scene[0],
            str(catalog_dir),
            "--sigmas",
            "2",
            "--min-pixels",
            "9",
        ]
    )
    _, rows = fits.read_catalog(next(catalog_dir.glob("*/*.ldac")).read_bytes())
    blended = sorted(
        (row["XWIN_IMAGE"], row["YWIN_IMAGE"])
        for row in rows
        if row["FLAGS"] & BLENDED_FLAG
    )
    assert np.array(blended) == pytest.approx(BLENDED_POSITIONS, abs=0.05)
    assert [row["FLUX_AUTO"] for row in rows] == pytest.approx(
        [2 * np.pi * PEAK * WIDTH**2] * 37, rel=0.04
    )
    paths = (*scene[1:], f"{tmp_path}/solutions", f"{tmp_path}/heads")
    assert astrometry.solve_catalog_headers(
        spark, str(catalog_dir), *paths
    ).first().n_stars == len(rows)
    assert_recovers_true_wcs(tmp_path / "heads")
