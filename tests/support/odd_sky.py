"""A small sky dataset of edge-case rows. All test data here, including the malformed files, is synthetic."""

from datetime import datetime, timedelta, timezone
from itertools import count
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.tables import SCHEMAS, table_path
from tests.support import fits
from tests.support.sky import Wcs, offsets_to_radec

# Both poles, the wraparound at RA 0, the corner where three HEALPix base cells meet, and a typical field.
FIELD_CENTRES = [
    (12.0, 89.99),
    (200.0, -89.995),
    (0.003, -0.002),
    (90.001, 41.81),
    (251.3, -33.2),
]
START_TIME = datetime(2020, 3, 1, 11, 45, tzinfo=timezone.utc)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def write_table(data_dir, name, rows):
    """Write rows to Parquet with the table's declared schema and return the path. Missing columns are null."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), table_path(data_dir, name))
    return table_path(data_dir, name)


def write_edge_case_dataset(data_dir):
    rng = np.random.default_rng(7)
    stars = _make_stars(rng)
    exposures, detections = _make_observations(rng, stars)
    tables = dict(
        stars=stars,
        star_updates=_make_updates(stars),
        sky_ranges=[
            dict(
                pid=pid,
                first_hid=pid * 400_000,
                last_hid=pid * 400_000 + 10 ** (pid % 6) * 3,
            )
            for pid in range(31)
        ],
        sky_regions=_make_regions(),
        exposures=exposures,
        detections=detections,
        source_profiles=_make_profiles(),
        image_files=make_file_rows("images", _make_images(rng, stars)),
        catalog_files=make_file_rows("catalogs", _make_catalogs(rng, stars)),
        csv_files=make_file_rows("lists", STAR_LISTS),
        ascii_files=make_file_rows("lists", DETECTION_LISTS),
        head_files=make_file_rows("heads", HEADS),
    )
    for name, rows in tables.items():
        write_table(data_dir, name, rows)


def make_file_rows(folder, contents):
    timestamps = (START_TIME + timedelta(hours=hour) for hour in count())
    return [
        dict(path=f"{folder}/{name}", modified_at=next(timestamps), content=data)
        for name, data in contents.items()
    ]


def make_star(source_id, ra, dec, mag=15.0, **overrides):
    flux = 10 ** (0.4 * (25.7 - mag))
    position = dict(
        source_id=source_id,
        ra=float(ra),
        dec=float(dec),
        ra_error=0.3,
        dec_error=0.2,
        ref_epoch=2015.5,
    )
    return (
        position
        | dict(
            phot_g_mean_flux=flux, phot_g_mean_flux_error=flux / 90, phot_g_mean_mag=mag
        )
        | overrides
    )


def make_frame_header(
    ra, dec, size=(300, 260), arcsec=1.0, angle=0.0, projection="TAN", **overrides
):
    cos, sin = (
        arcsec / 3600 * float(trig_fn(np.radians(angle)))
        for trig_fn in (np.cos, np.sin)
    )
    geometry = dict(
        naxis1=size[0],
        naxis2=size[1],
        crpix1=(size[0] + 1) / 2,
        crpix2=(size[1] + 1) / 2,
    )
    pointing = dict(
        ctype1=f"RA---{projection}",
        ctype2=f"DEC--{projection}",
        crval1=float(ra),
        crval2=float(dec),
    )
    return (
        geometry
        | pointing
        | dict(cd1_1=-cos, cd1_2=sin, cd2_1=sin, cd2_2=cos)
        | overrides
    )


def project_stars(header, stars, shift=(0.0, 0.0), rotation_scale=1.0):
    """Return (star, x, y) for stars in the frame, given the header's shift (arcsec) and complex rotation/scale error."""
    wcs = Wcs(header)
    plane = (
        wcs.sky_plane([row["ra"] for row in stars], [row["dec"] for row in stars])
        - np.array(shift) / 3600
    )
    plane = (plane[:, 0] + 1j * plane[:, 1]) * (1 / rotation_scale)
    pixels = (
        np.stack([plane.real, plane.imag], axis=1) @ np.linalg.inv(wcs.matrix).T
        + wcs.crpix
    )
    return [
        (row, *pixel)
        for row, pixel, in_frame in zip(stars, pixels, wcs.on_frame(pixels))
        if in_frame
    ]


def make_detection(detection_id, exposure_id, x, y, flux=5000.0, **overrides):
    measurements = dict(
        x_image=x,
        y_image=y,
        xwin_image=x,
        ywin_image=y,
        flux_auto=flux,
        fluxerr_auto=30.0,
        flags=0,
    )
    return (
        dict(
            detection_id=detection_id, exposure_id=exposure_id, extracted_at=START_TIME
        )
        | measurements
        | overrides
    )


def image_header(wcs, bitpix=-32, extra_cards=(), **overrides):
    wcs_cards = {
        name.upper(): f"'{value}'" if isinstance(value, str) else repr(value)
        for name, value in wcs.items()
    }
    return fits.header(
        dict(SIMPLE="T", BITPIX=bitpix, NAXIS=2) | wcs_cards | overrides, extra_cards
    )


def image(wcs, pixels, bitpix=-32, extra_cards=(), **overrides):
    data = np.asarray(pixels).astype(">" + fits.PIXEL_CODES[bitpix]).tobytes()
    return image_header(wcs, bitpix, extra_cards, **overrides) + fits.blocks(data)


def make_gaussian_source(size, x, y, peak, sigma=1.3):
    rows, columns = np.mgrid[1 : size[1] + 1, 1 : size[0] + 1]
    return peak * np.exp(-((columns - x) ** 2 + (rows - y) ** 2) / (2 * sigma**2))


def _make_stars(rng):
    positions = [
        (33.0, 90.0),
        (271.0, -90.0),
        (0.0, 0.013),
        (359.9999999, 0.013),
        (140.0, 10.0),
    ]
    for ra, dec in FIELD_CENTRES:
        positions += zip(*offsets_to_radec(ra, dec, *rng.uniform(-0.06, 0.06, (2, 90))))
        chain_offsets = np.cumsum(rng.uniform(1.2, 1.9, 60)) / 3600 - 0.014
        positions += zip(*offsets_to_radec(ra, dec, chain_offsets / 50, chain_offsets))
    positions += [positions[10]] * 40 + [positions[330]] * 2
    ids = rng.permutation(len(positions)) + 100
    stars = [
        make_star(int(star_id), *pos, mag=round(rng.uniform(13, 19), 1))
        for star_id, pos in zip(ids, positions)
    ]
    edge_cases = [dict(phot_g_mean_flux=value) for value in (None, 0.0, -3.0, nan, inf)]
    edge_cases += [
        dict(phot_g_mean_mag=value) for value in (None, nan, -inf, 99.0, 120.0)
    ]
    edge_cases += [
        dict(ra_error=None),
        dict(dec_error=nan),
        dict(phot_g_mean_flux_error=None),
    ]
    for i, row in enumerate(stars[::11]):
        row.update(edge_cases[i % len(edge_cases)])
    return stars


def _make_updates(stars):
    def make_update(update_id, source_id, kind, ra=None, dec=None, days=0):
        change = dict(
            update_id=update_id,
            source_id=source_id,
            change_kind=kind,
            ra=ra,
            dec=dec,
            ref_epoch=2016.0,
        )
        return change | dict(issued_at=START_TIME + timedelta(days))

    existing_ids = [row["source_id"] for row in stars]
    updates = [
        make_update(1, existing_ids[0], "upsert", 300.0, -60.0),
        make_update(2, existing_ids[1], "delete"),
        make_update(3, existing_ids[1], "upsert", 10.0, 10.0),
        make_update(5, existing_ids[2], "upsert", 11.0, 10.0),
        make_update(4, existing_ids[2], "delete", days=1),
        make_update(6, existing_ids[3], "upsert", 12.0, 10.0),
        make_update(7, existing_ids[3], "upsert", 360.0, 10.0, days=1),
        make_update(8, existing_ids[4], "UPSERT", 12.0, 10.0),
        make_update(9, existing_ids[5], None, 12.0, 10.0),
        make_update(10, existing_ids[6], "upsert", nan, 10.0),
        make_update(11, existing_ids[7], "upsert", 5.0, None),
        make_update(12, 1, "delete"),
        make_update(13, 2, "upsert", 315.0, 0.05),
        make_update(14, 3, "upsert", 45.0, -0.05),
    ]
    return updates + updates[:8]


def _make_regions():
    discs = [(ra, dec, radius) for ra, dec in FIELD_CENTRES for radius in (0.0, 0.04)]
    discs += [
        (0.0, 90.0, 0.02),
        (360.0, -90.0, 0.5),
        (-0.004, 0.01, 0.01),
        (720.01, 0.0, 0.01),
        (250.0, -30.0, 9.0),
    ]
    discs += [
        (251.3, -33.2, 0.04),
        (100.0, -20.0, 0.1),
        (nan, 0.0, 1.0),
        (1.0, None, 1.0),
        (1.0, 90.5, 1.0),
    ]
    discs += [(1.0, 1.0, -0.001), (1.0, 1.0, inf), (1.0, nan, 1.0), (1.0, 1.0, nan)]
    regions = [
        dict(
            path=f"tiles/{i % 2}/é tile#{i // 2}.fits",
            center_ra=ra,
            center_dec=dec,
            radius=radius,
            requested_at=START_TIME,
        )
        for i, (ra, dec, radius) in enumerate(discs)
    ]
    return regions + regions[::3]


def _make_observations(rng, stars):
    exposures, detections, ids = [], [], count(1)
    # Cover gaps of exactly 30 minutes, just over 30 minutes, zero, and years.
    delays = [
        timedelta(minutes=m, microseconds=us)
        for m, us in ((0, 0), (30, 0), (60, 1), (60, 1))
    ]
    delays += [timedelta(days) for days in (200, 500, 900)]
    for field_id, (ra, dec) in enumerate(FIELD_CENTRES):
        uncataloged = [
            make_star(0, *pos)
            for pos in zip(
                *offsets_to_radec(ra, dec, *rng.uniform(-0.03, 0.03, (2, 8)))
            )
        ]
        for visit, delay in enumerate(delays):
            exposure_id = 10 * field_id + visit
            observed_at = START_TIME + delay
            header = make_frame_header(
                *offsets_to_radec(ra, dec, *rng.uniform(-0.01, 0.01, 2)),
                angle=50.0 * visit,
                projection=("TAN", "SIN")[visit % 2],
            )
            header["crpix1"] -= 40 * (visit == 2)
            metadata = dict(
                exposure_id=exposure_id,
                path=f"frames/e{exposure_id}.fits",
                field_id=field_id,
                exptime=30.0,
            )
            metadata |= dict(
                band="ggrggrg"[visit],
                qrunid="run",
                airmass=rng.uniform(1, 2),
                photflag=True,
                observed_at=observed_at,
            )
            exposures.append(header | metadata)
            shift = (31.3, -17.6) if exposure_id == 45 else rng.normal(0, 0.3, 2)
            sources = project_stars(header, stars + uncataloged, shift) + [
                (make_star(0, 0, 0, 12), *rng.uniform(100, 160, 2))
            ]
            for source, x, y in sources:
                mag = (
                    source["phot_g_mean_mag"]
                    if 0 < (source["phot_g_mean_mag"] or 0) < 30
                    else 15
                )
                flux = 10 ** (
                    0.4
                    * (
                        24.5
                        - mag
                        - 0.2 * metadata["airmass"]
                        + rng.normal(0, 0.02)
                        + (rng.random() < 0.02)
                    )
                )
                noise = rng.normal(0, 0.05 if rng.random() < 0.95 else 0.8, 2)
                extracted_at = observed_at + timedelta(
                    minutes=int(rng.choice([-1, 0, 60, 61, 4000])) + 100 * (visit == 4)
                )
                overrides = dict(
                    extracted_at=extracted_at,
                    flags=(0, 4, 7, None)[len(detections) % 4],
                    is_artifact=None,
                )
                detections.append(
                    make_detection(
                        next(ids),
                        exposure_id,
                        x + noise[0],
                        y + noise[1],
                        flux,
                        **overrides,
                    )
                )

    for i, override in enumerate(
        [dict(band=None), dict(qrunid=None), dict(observed_at=None), dict(exptime=0.0)]
    ):
        exposures[8 * i + 1].update(override)
    exposures[6].update(ctype1=" RA---TAN ", airmass=nan, exptime=inf, band="unknown")
    edge_cases = [
        dict(ctype1=None),
        dict(ctype2="DEC--SIN"),
        dict(ctype1="ra---tan"),
        dict(crval1=nan),
        dict(crval2=90.5),
    ]
    edge_cases += [
        dict(crpix2=inf),
        dict(cd1_1=0.0, cd1_2=0.0),
        dict(naxis1=0),
        dict(naxis2=None),
        dict(cd2_2=None),
    ]
    edge_cases += [
        make_frame_header(20, 20, arcsec=2000, projection="SIN"),
        make_frame_header(100, -20),
        make_frame_header(140, 10),
        make_frame_header(140, 10.0001, projection="SIN"),
    ]
    for exposure_id, override in enumerate(edge_cases, 100):
        exposures.append(
            exposures[0]
            | dict(exposure_id=exposure_id, path=f"e{exposure_id}.FITS")
            | override
        )
        detections.append(
            make_detection(
                next(ids), exposure_id, 150.5, 130.5 + 20 * (exposure_id == 112)
            )
        )
    edge_cases = [
        dict(xwin_image=None),
        dict(ywin_image=nan),
        dict(xwin_image=inf),
        dict(xwin_image=3e5),
        dict(flux_auto=nan),
    ]
    edge_cases += [
        dict(fluxerr_auto=0.0),
        dict(fluxerr_auto=None),
        dict(flux_auto=-900.0, fluxerr_auto=-3.0),
        dict(flux_auto=inf),
    ]
    edge_cases += [
        dict(flux_auto=300.0),
        dict(flux_auto=3000.0),
        dict(exposure_id=999),
        dict(is_artifact=1),
        dict(is_artifact=2),
    ]
    detections += [
        make_detection(next(ids), 1, 20.0 + 5 * i, 20.0) | override
        for i, override in enumerate(edge_cases)
    ]
    return exposures, detections + detections[::17] + detections[:1] * 50


def _make_profiles():
    iso_areas = [[9, 8, 7, 6, 5, 4, 3, 2], None, [], [0] * 8, [5, None, 3]]
    measurements = [(4.0, 2.0), (None, nan), (1.0, 0.0), (-1.0, inf)]
    return [
        dict(
            profile_id=n,
            iso_areas=iso_areas[n % 5],
            peak_ratio=measurements[n % 4][0],
            seeing=measurements[n % 4][1],
            is_star=(0, 1, None)[n % 3],
        )
        for n in range(20)
    ]


def _make_images(rng, stars):
    def simulate_exposure(field_id, size=(100, 90), **options):
        wcs = make_frame_header(
            *FIELD_CENTRES[field_id], size=size, arcsec=2.5, **options
        )
        signal = sum(
            make_gaussian_source(size, x, y, 90)
            for _, x, y in project_stars(wcs, stars[:-42], (0.4, -0.3))[:25]
        )
        return wcs, rng.normal(100, 2, size[::-1]) + signal

    wcs, pixels = simulate_exposure(4)
    defective = pixels + 400
    defective[:64, 64:], defective[:, 30], defective[70, 70], defective[80, 10] = (
        nan,
        nan,
        inf,
        60000,
    )
    tall_wcs, streaked = simulate_exposure(2, (70, 270), angle=20.0)
    streaked[5:265, [10, 20, 30]] += 40
    streaked[264, 10:21] += 40
    streaked[5, 20:31] += 40
    streaked[np.arange(110, 135), np.arange(40, 65)] += 40
    rows, columns = np.mgrid[:90, :100]
    blended = pixels + 50 * (abs(np.hypot(rows - 64, columns - 64) - 15) < 1)
    blended += (
        make_gaussian_source((100, 90), 20, 20, 900)
        + make_gaussian_source((100, 90), 26, 21, 500)
        + make_gaussian_source((100, 90), 23, 27, 300)
    )
    valid_image = image(wcs, pixels)
    no_cd_matrix = dict.fromkeys(("CD1_1", "CD1_2", "CD2_1", "CD2_2"))
    edge_case_cards = [
        "OBJECT  = 'it''s a/b  ' / note",
        "OPEN    = 'never''",
        "EMPTY   = ''",
        "NOVALUE =  / none",
        "",
        "TIGHT   =5",
    ]
    edge_case_cards += [
        "COMMENT = 3",
        "ENDTIME = 5",
        "lower   = ' \xe9 '",
        "CRVAL2  = -3.32D1",
        *["HISTORY END     "] * 300,
    ]
    return {
        "north 12:30.fits": image(*simulate_exposure(0, angle=30.0), FILTER="'g  '"),
        "south v1.2#b.fits": image(
            *simulate_exposure(1, projection="SIN", crpix1=20.0), -64, FILTER="' r'"
        ),
        "_seam 100%.fits": image(
            *simulate_exposure(2), 16, BZERO=32768, BSCALE=0.5, FILTER="''"
        ),
        "bytes.fits.fits": image(
            wcs,
            np.minimum(pixels, 255),
            8,
            BSCALE="'big'",
            FILTER="'g'",
            CD1_2=None,
            CD2_1=None,
        ),
        "longs.fits": image(
            wcs,
            pixels,
            64,
            **no_cd_matrix,
            CDELT1=wcs["cd1_1"],
            CDELT2=wcs["cd2_2"],
            PC1_2="0d0",
            FILTER="'g'",
        ),
        "cards.fits": image(
            wcs, pixels, 32, edge_case_cards, CRVAL2=5, EXPTIME="1.5e1/s"
        )
        + valid_image,
        "holed.fits": image(wcs, defective),
        "snake.fits": image(tall_wcs, streaked),
        "blend.fits": image(wcs, blended),
        "constant.fits": image(wcs, np.full((90, 100), 0.1), -64),
        "blank.fits": image(wcs, np.full((90, 100), nan)),
        "starless.fits": image(make_frame_header(100, -20, (1, 3)), [[1], [5], [2]]),
        "unpadded.fits": valid_image[: 2880 + 36000],
        "cut.fits": valid_image[: 2880 + 35999],
        "cut header.fits": valid_image[: valid_image.index(b"END     ") + 79],
        "empty.fits": b"",
        "junk.fits": bytes(range(256)) * 20,
        "upper.FITS": valid_image,
        "draft.fits.tmp": valid_image,
        **{
            f"no {name}.fits": image(wcs, pixels, **{name: None})
            for name in ("CTYPE2", "CRVAL1", "CRPIX2", "NAXIS1")
        },
        **{
            f"bad {name}.fits": image(wcs, pixels, **{name: value})
            for name, value in dict(
                CTYPE1="'RA---AIT'",
                CRVAL1="1e999",
                CRVAL2=91,
                CRPIX1="x",
                CD1_1="",
                CD2_2=0,
                NAXIS=3,
                NAXIS2=2.5,
                BITPIX=12,
            ).items()
        },
    }


def _make_catalogs(rng, stars):
    default_formats = dict.fromkeys(fits.EXTRACTOR_NAMES, "1E") | dict(
        XWIN_IMAGE="1D", YWIN_IMAGE="1D", FLAGS="1I", FLAGS_WEIGHT="1I"
    )

    def make_catalog(
        field_id, formats=default_formats, row_slice=slice(None), **overrides
    ):
        wcs = make_frame_header(*FIELD_CENTRES[field_id], angle=70.0 * field_id)
        base_row = dict.fromkeys(fits.EXTRACTOR_NAMES, 1) | dict(
            NOTE=b"abc", FLUXERR_AUTO=10
        )
        rows = [
            base_row
            | dict(
                XWIN_IMAGE=x + rng.normal(0, 0.1),
                YWIN_IMAGE=y,
                FLUX_AUTO=rng.choice([99, 100, 4000, nan]),
            )
            for _, x, y in project_stars(wcs, stars, (0.5, 0.2))
        ]
        return fits.encode_ldac(
            image_header(wcs, **overrides), formats, (rows + rows[:9])[row_slice]
        )

    valid_catalog = make_catalog(4)
    return {
        "north#12#89.99#0.05.ldac": make_catalog(0),
        "south v1.2#b#2.0E2#-8.9995e+1#.05.ldac": make_catalog(
            1,
            dict(NOTE="3A")
            | dict.fromkeys(reversed(default_formats), "D")
            | dict(FLAGS="1J"),
        ),
        "seam#-0.003#+0#0..ldac": make_catalog(2),
        "twin#251.3#-33.2#0.05.ldac": valid_catalog,
        "twin#251.3#-33.2#0.01.ldac": valid_catalog,
        "elsewhere#100#-20#0.05.ldac": valid_catalog,
        "no rows#251.3#-33.2#0.05.ldac": make_catalog(4, row_slice=slice(0)),
        "no wcs#251.3#-33.2#0.05.ldac": make_catalog(4, CRPIX1=None),
        "no column#251.3#-33.2#0.05.ldac": make_catalog(
            4, dict(list(default_formats.items())[:-1])
        ),
        "cut#251.3#-33.2#0.05.ldac": valid_catalog[:-2880],
        "empty#251.3#-33.2#0.05.ldac": b"",
        **dict.fromkeys(
            [
                "#1#2#3.ldac",
                "a#1#2.ldac",
                "a#1#91#3.ldac",
                "a#1#2#-3.ldac",
                "a#1e999#2#3.ldac",
            ],
            valid_catalog,
        ),
        **dict.fromkeys(
            [
                "a#1# 2#3.ldac",
                "a#1#2#3.LDAC",
                "a#1#2#3.ldac.tmp",
                "a#1#2#3d.ldac",
                "a#nan#2#3.ldac",
            ],
            valid_catalog,
        ),
    }


STAR_LISTS = {
    "mixed.csv": (
        "1,2,3,4,5,6,7,8\r\n 10.5\t,-2e1,+.5,4.,2015.5,0,7,8\r1,2,3,4,5,6,7\n\n1,2,3,4,5,6,7,8,\n"
        '1,2,3,4,5,6,7,8,9\n1,2,3,4,5,6,7,8,x\n"1",2,3,4,5,6,7,8\n1,−2,3,4,5,6,7,8\n1,2,3,4,5,NaN,7,8\n'
        "1,2,3,4,5,6d,7,8\n400,2,3,4,5,-6,7,8"
    ),
    "repeats #2.csv": "ra,dec\n" + "1,2,3,4,5,6,7,8\n" * 3,
    "header only.csv": "ra,dec\n",
    "empty.csv": "",
}
DETECTION_LISTS = {
    "mixed.txt": (
        "# é\r\n1 2 3 4 5\r  -1.5   2e3 .3 4. +5  \n\n # indented\n"
        "1 2 3 4\n1 2 3 4 5 6\n1 2 3 4 5 x\n1\t2 3 4 5\n1 2 3 4 5"
    ),
    "stars.txt": "1 2 *** 4 5\n1 2 3 4 5\n\n",
    "comments.txt": "# nothing\n",
    "empty.txt": "",
}
SOLUTION = (
    "CRVAL1  = 1.5E+01 / World 1\nCRVAL2=-8.25/World\r\n"
    "ASTRRMS1= 2e-5 / Astrom.\rASTRRMS2=  .00003 / Astrometric\nEND\n"
)
HEADS = {
    "e0.head": SOLUTION,
    "e1.head": SOLUTION
    + "CRVAL2  = -9 / World\nCRVAL1A = 3 / World\n CRVAL1 = 4 / World\nCRVAL1 = 5 / Astrom\nCRVAL1 = *** / World",
    "e2.head": SOLUTION.replace("ASTRRMS2", "ASTIRMS2"),
    "e3.head": SOLUTION.replace("-8.25", "95"),
    "e4.head": "",
    "e5.HEAD": SOLUTION,
    "e100.head": SOLUTION,
    "stray.head": SOLUTION,
}
