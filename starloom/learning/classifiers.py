"""Feature definitions for the artifact and star/galaxy classifiers."""

from starloom.learning.crossfit import Classifier

N_ISOPHOTES = 8

# A real source has a round error ellipse that shrinks as signal-to-noise increases, and its two centroids agree.
ARTIFACT_CLASSIFIER = Classifier(
    key="detection_id",
    label="is_artifact",
    score="score",
    features={
        "strength": "ln(try_divide(flux_auto, fluxerr_auto))",
        "elongation": "ln(try_divide(errawin_image, errbwin_image))",
        "disagreement": "log1p(try_divide(hypot(x_image - xwin_image, y_image - ywin_image), errawin_image))",
        "width": "ln(errbwin_image) + strength",
        "width_squared": "width * width",
        "elongation_squared": "elongation * elongation",
        "disagreement_squared": "disagreement * disagreement",
        "flagged": "sign(flags)",
        "near_bad_pixels": "sign(flags_weight)",
    },
)

# A star's isophotal areas depend on the seeing and grow with the log of its peak; a galaxy's areas are larger.
STAR_GALAXY_CLASSIFIER = Classifier(
    key="profile_id",
    label="is_star",
    score="stellarity",
    features={
        "depth": "ln(ln(peak_ratio))",
        "blur": "ln(seeing)",
        **{
            f"surplus_{level}": f"ln(get(iso_areas, {level})) - 2 * blur - depth"
            for level in range(N_ISOPHOTES)
        },
        "deep_surplus": "surplus_0 * depth",
        "blurred_surplus": "surplus_0 * blur",
    },
)
