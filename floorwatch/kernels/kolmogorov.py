"""P-value computation for the two-sided, two-sample Kolmogorov-Smirnov test."""

import math

import numpy as np

MAX_EXACT_SAMPLE_SIZE = 10_000
MIN_P_VALUE = 1e-9
MAX_EXACT_COUNT = 2**52
# Path counts above this limit are rescaled to avoid floating-point overflow.
MAX_PATH_COUNT = 2.0**1000
RESCALE_FACTOR = 2.0**200


def ks_p_value(statistic: float, n: int, m: int) -> float:
    """Return the exact p-value, or the asymptotic one if n or m exceeds `MAX_EXACT_SAMPLE_SIZE`.

    No tie correction is applied, and values below `MIN_P_VALUE` are returned as 0.
    """
    z = statistic * math.sqrt(n * m / (n + m))
    p_value = _kolmogorov_tail(z)
    # The exact value is never much larger than the asymptotic one, so skip it far in the tail.
    if max(n, m) <= MAX_EXACT_SAMPLE_SIZE and p_value > MIN_P_VALUE / 100:
        p_value = _exact_p_value(round(statistic * n * m), min(n, m), max(n, m))
    return min(p_value, 1.0) if p_value >= MIN_P_VALUE else 0.0


def _kolmogorov_tail(z: float) -> float:
    if z < 0.15:
        return 1.0
    return 2 * math.fsum(
        (-1) ** (k - 1) * math.exp(-2 * (k * z) ** 2) for k in range(1, 41)
    )


def _exact_p_value(bound: int, n: int, m: int) -> float:
    """Return the fraction of lattice paths from (0, 0) to (n, m) that reach |i m - j n| >= bound.

    See Hodges (1958). Counts the paths inside the band row by row, then sums those that exit at
    each boundary cell. Unlike subtracting the in-band fraction from one, this preserves precision
    for small p-values.
    """
    rows = np.arange(n + 1)
    band_start = np.maximum((rows * m - bound) // n + 1, 0)
    band_stop = np.minimum((rows * m + bound - 1) // n, m) + 1
    if (band_start[1:] >= band_stop[:-1]).any():
        return 1.0

    path_counts = np.zeros(m + 1)
    row_end_counts = np.zeros(n + 1)
    n_rescales = np.zeros(n + 1)
    path_counts[0] = 1
    for row, columns in enumerate(map(slice, band_start.tolist(), band_stop.tolist())):
        band = path_counts[columns]
        if np.add.accumulate(band, out=band)[-1] > MAX_PATH_COUNT:
            band /= RESCALE_FACTOR
            n_rescales[row:] += 1
        row_end_counts[row] = band[-1]

    log_factorial = np.fromiter(map(math.lgamma, range(1, n + m + 2)), float)
    log_total = log_factorial[n + m] - log_factorial[n] - log_factorial[m]
    if log_total < math.log(MAX_EXACT_COUNT):
        # Small-sample p-values can equal the significance level exactly, so avoid rounding error.
        return (math.comb(n + m, n) - int(path_counts[-1])) / math.comb(n + m, n)

    # Columns to the left of the band retain the path count from their last in-band row.
    exit_cols = np.arange(band_start[-1])
    exit_rows = rows[band_stop <= m]
    next_rows = np.searchsorted(band_start, exit_cols, side="right")
    i = np.append(next_rows, exit_rows)
    j = np.append(exit_cols, band_stop[exit_rows])
    exit_counts = np.append(path_counts[exit_cols], row_end_counts[exit_rows])
    log_scale = n_rescales[np.append(next_rows - 1, exit_rows)] * math.log(
        RESCALE_FACTOR
    )
    log_remaining = (
        log_factorial[n + m - i - j] - log_factorial[n - i] - log_factorial[m - j]
    )
    log_counts = np.log(exit_counts.clip(min=math.ulp(0))) + log_scale
    return float(np.exp(log_counts + log_remaining - log_total).sum())
