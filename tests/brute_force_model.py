"""A deliberately plain Python model of the clustering rules, used as the brute-force check."""

import math


def distance(a, b):
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    if na * nb == 0:
        return None
    return 1.0 - sum(x * y for x, y in zip(a, b)) / (na * nb)


def live(centroids, tie):
    """Identical centroids count once, under the lowest (first) or highest (last) id."""
    keep = {}
    for cid in sorted(centroids):
        key = tuple(centroids[cid])
        if key not in keep or tie == "last":
            keep[key] = cid
    return sorted(keep.values())


def assign(x, centroids, tie):
    ids = live(centroids, tie)
    best_id, best_d = None, None
    for cid in ids:
        d = distance(x, centroids[cid])
        if d is None:
            continue
        if best_d is None or d < best_d or (d == best_d and tie == "last"):
            best_id, best_d = cid, d
    if best_id is None:
        return ids[0], None
    return best_id, best_d


def fit(vectors, seeds, tie="last", max_iter=100, tol=None):
    """vectors: list of (id, vector); seeds: list of vectors (cluster ids by position)."""
    dim = len(seeds[0])
    tol = (0.01 if dim >= 49 else 1e-12) if tol is None else tol
    C = {i: list(map(float, s)) for i, s in enumerate(seeds)}
    it = 0
    while True:
        it += 1
        result = [(vid, *assign(v, C, tie)) for vid, v in vectors]
        sums, counts = {}, {}
        for (vid, cid, _), (_, v) in zip(result, vectors):
            acc = sums.setdefault(cid, [0.0] * dim)
            for j in range(dim):
                acc[j] += v[j]
            counts[cid] = counts.get(cid, 0) + 1
        M = {cid: [s / counts[cid] for s in sums[cid]] for cid in sums}
        common = [c for c in M if c in C]
        shift = max(abs(a - b) for c in common for a, b in zip(C[c], M[c])) if common else None
        converged = sorted(M) == sorted(C) and shift is not None and shift <= tol
        if converged or it >= max_iter:
            sse = sum(d * d for _, _, d in result if d is not None)
            return {"assignments": result, "iterations": it, "converged": converged, "centroids": C, "sse": sse}
        C = M
