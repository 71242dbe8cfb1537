"""Tests for exporting the joint solution as header files and computing sky positions from those files alone."""

from pathlib import Path

import numpy as np

from starloom.jobs import astrometry
from tests.support import sky
from tests.support.odd_sky import (
    make_detection,
    make_frame_header,
    project_stars,
    make_star,
    write_table,
)


def test_exported_solution_corrects_distortion_without_reference_catalog(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    stars = []
    exposures = []
    detections = []
    ground_truth = {}
    for exposure_id, (ra, dec, projection) in enumerate(
        [(0, 89.99, "TAN"), (359.99, 0, "SIN")]
    ):
        header = make_frame_header(
            ra,
            dec,
            (400, 400),
            angle=30,
            projection=projection,
            band="r",
            qrunid=projection,
        )
        exposures.append(header | dict(exposure_id=exposure_id))
        positions = zip(
            *sky.offsets_to_radec(ra, dec, *rng.uniform(-0.08, 0.08, (2, 300)))
        )
        field_stars = [
            make_star(1000 * exposure_id + n, *position)
            for n, position in enumerate(positions)
        ]
        stars += field_stars[:250]
        for star, *pixel in project_stars(header, field_stars, (0.5, -0.3)):
            offset = (np.array(pixel) - 200.5) / 400
            x, y = pixel + 3 * offset * (offset @ offset)
            detections.append(
                make_detection(
                    star["source_id"],
                    exposure_id,
                    x,
                    y,
                    flux=rng.choice([5000.0, 5000.0, 5.0]),
                )
            )
            ground_truth[star["source_id"]] = star
    exposures.append(make_frame_header(100, 0) | dict(exposure_id=2))
    # Edge cases: a duplicate row, an exposure with no reference stars, an unknown exposure and a null pixel coordinate.
    detections += [
        detections[0],
        make_detection(-1, 2, 5.0, 5.0),
        make_detection(-2, 9, 5.0, 5.0),
        make_detection(-3, 0, None, 5.0),
    ]
    for folder in (tmp_path / "survey", tmp_path / "starless"):
        folder.mkdir()
        write_table(folder, "exposures", exposures)
        write_table(folder, "detections", detections)
    write_table(tmp_path / "survey", "stars", stars)

    heads_dir = f"{tmp_path}/heads"
    astrometry.export_joint_solution(spark, f"{tmp_path}/survey", heads_dir)
    assert sorted(file.name for file in Path(heads_dir).glob("*/*.head")) == [
        "0.head",
        "1.head",
    ]
    for _ in range(2):
        calibrated_rows = astrometry.place_detections(
            spark, f"{tmp_path}/starless", heads_dir, f"{tmp_path}/positions"
        ).collect()
        assert sorted(row.detection_id for row in calibrated_rows) == sorted(
            ground_truth
        )
    for row in calibrated_rows:
        star = ground_truth[row.detection_id]
        assert (
            0 <= row.ra < 360
            and 3600 * sky.angular_distance(row.ra, row.dec, star["ra"], star["dec"])
            < 0.01
        )
