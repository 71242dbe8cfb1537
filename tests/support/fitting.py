"""Reference sigma clipping and least-squares fitting on dense arrays, one group at a time."""

from itertools import count

import numpy as np


def clip(values):
    """Clip iteratively at 3 sigma; return the counts before and after, passes that rejected outliers, mean and RMS."""
    inliers = values
    for n_passes in count():
        distances = np.linalg.norm(inliers - inliers.mean(0), axis=1)
        rms = np.sqrt((distances**2).mean())
        if (distances <= 3 * rms).all():
            return len(values), len(inliers), n_passes, *inliers.mean(0), rms
        inliers = inliers[distances <= 3 * rms]


def least_squares_offsets(observations):
    """Fit per-frame offsets (first fixed at 0) to (frame, star, value) rows, with one unknown per frame and per star."""
    frame, star, value = map(np.array, zip(*observations))
    frames = np.unique(frame)
    design = np.c_[
        -1.0 * (frame[:, None] == frames[1:]), star[:, None] == np.unique(star)
    ]
    return dict(
        zip(frames.tolist(), [0, *np.linalg.solve(design.T @ design, design.T @ value)])
    )
