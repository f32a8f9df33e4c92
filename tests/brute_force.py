"""Brute-force reference implementations of the statistics, written from their definitions."""

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from statistics import NormalDist

import numpy as np

MIN_P_VALUE = 1e-6


def finite(rows: Sequence[Mapping], column: str) -> np.ndarray:
    values = np.array([row[column] for row in rows], float)
    return np.sort(values[np.isfinite(values)])


def group_by_column(rows: Sequence[Mapping], column: str) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def compute_roc_auc(rows: Sequence[Mapping]) -> float:
    by_label = group_by_column(rows, "is_fraud")
    differences = finite(by_label[1], "score")[:, None] - finite(by_label[0], "score")
    return float((np.sign(differences).mean() + 1) / 2)


def compute_drift_metrics(
    baseline: np.ndarray, current: np.ndarray
) -> dict[str, float]:
    values = np.union1d(baseline, current)
    cdf_diff = abs(
        np.searchsorted(baseline, values, "right") / len(baseline)
        - np.searchsorted(current, values, "right") / len(current)
    )
    area = float((cdf_diff[:-1] * np.diff(values)).sum())
    return {
        "ks": float(cdf_diff.max()),
        "distance": area,
        "wasserstein": area / max(float((baseline - baseline[0]).std()), 0.001),
    }


def ks_p_value(statistic: float, n: int, m: int) -> float:
    """Compute the exact two-sample KS p-value, floored at ``MIN_P_VALUE``.

    Uses integer arithmetic to count the lattice paths whose CDF gap stays below ``statistic``.
    """
    limit = round(statistic * n * m)
    paths = [1] + [0] * m
    for i in range(n + 1):
        for j in range(m + 1):
            paths[j] = (paths[j] + (paths[j - 1] if j else 0)) * (
                abs(i * m - j * n) < limit
            )
    return max(MIN_P_VALUE, float(1 - Fraction(paths[m], math.comb(n + m, n))))


def jensen_shannon(baseline: Sequence, current: Sequence) -> float:
    baseline_counts = Counter(baseline)
    current_counts = Counter(current)
    total = 0.0
    for value in baseline_counts | current_counts:
        probs = baseline_counts[value] / len(baseline), current_counts[value] / len(
            current
        )
        total += sum(p * math.log(2 * p / sum(probs)) for p in probs if p)
    return math.sqrt(max(total, 0) / 2)


def chi_square(baseline: Sequence, current: Sequence) -> tuple[float | None, float]:
    """Return the chi-square statistic and p-value, using the lower incomplete gamma series."""
    baseline_counts = Counter(baseline)
    observed = Counter(current)
    if set(observed) - set(baseline_counts):
        return None, MIN_P_VALUE
    expected = {
        value: count * len(current) / len(baseline)
        for value, count in baseline_counts.items()
    }
    statistic = sum(
        (observed[value] - count) ** 2 / count for value, count in expected.items()
    )
    a = (len(baseline_counts) - 1) / 2
    x = statistic / 2
    if not a or not x:
        return statistic, 1.0
    cdf = math.fsum(
        math.exp((a + k) * math.log(x) - x - math.lgamma(a + k + 1))
        for k in range(5000)
    )
    return statistic, max(MIN_P_VALUE, 1 - cdf)


def z_test(
    baseline: np.ndarray, current: np.ndarray, pos_label: float
) -> tuple[float, float]:
    pooled = np.mean(np.concatenate([baseline, current]) == pos_label)
    std_err = math.sqrt(pooled * (1 - pooled) * (1 / len(baseline) + 1 / len(current)))
    z = (
        float(np.mean(current == pos_label) - np.mean(baseline == pos_label)) / std_err
        if std_err
        else 0.0
    )
    return z, max(MIN_P_VALUE, 2 * NormalDist().cdf(-abs(z)))


def drift_report(
    baseline_rows: Sequence[Mapping],
    current_rows: Sequence[Mapping],
    columns: Sequence[str],
) -> list[dict]:
    report = []
    for column in columns:
        baseline = finite(baseline_rows, column)
        current = finite(current_rows, column)
        if not len(baseline) or not len(current):
            continue
        values = np.union1d(baseline, current)
        if len(baseline) > 1000 and len(values) > 5:
            test = "wasserstein"
            score = compute_drift_metrics(baseline, current)["wasserstein"]
        elif len(baseline) > 1000:
            test = "jensen_shannon"
            score = jensen_shannon(baseline, current)
        elif len(values) > 5:
            test = "ks"
            score = ks_p_value(
                compute_drift_metrics(baseline, current)["ks"],
                len(baseline),
                len(current),
            )
        elif len(values) > 2:
            test = "chi_square"
            score = chi_square(baseline, current)[1]
        else:
            test = "z"
            score = z_test(baseline, current, values[-1])[1]
        drifted = (
            score >= 0.1
            if len(baseline) > 1000
            else score < 0.1 or (test, score) == ("ks", 0.1)
        )
        sizes = {
            "n_baseline": len(baseline),
            "n_current": len(current),
            "n_values": len(values),
        }
        report.append(
            {
                "column_name": column,
                **sizes,
                "test_name": test,
                "drift_score": score,
                "drifted": drifted,
            }
        )
    return report


def neighbours(ids: np.ndarray, points: np.ndarray, k: int = 5) -> list[dict]:
    results = []
    for row_id, point in zip(ids.tolist(), points):
        distances = np.sqrt(np.square(points - point).sum(axis=1))
        order = np.lexsort((ids, distances.round(9)))
        results += [
            {
                "row_id": row_id,
                "neighbour_rank": rank,
                "neighbour_id": int(ids[idx]),
                "distance": float(distances[idx]),
            }
            for rank, idx in enumerate(order[ids[order] != row_id][:k], 1)
        ]
    return results
