"""NumPy kernels that run inside Arrow batches: nearest centroid and partial sums.

A *model* is a list of runs; each run is a dict with ``run_id``, ``ids``
(cluster ids in ascending order), ``C`` (centroid matrix, one row per id),
``tie`` (``"first"`` or ``"last"``) and ``group`` (``None`` for every row, or
the value of the group column a row must carry to take part in the run).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUM_CHUNK = 64
# Vectors that are packed together.
BLOCK_ROWS = 1024
# Centroids that are compared with a batch at a time, so memory does not grow with their number.
CENTROID_BLOCK = 1024
SUMS_SCHEMA = pa.schema(
    [
        ("run_id", pa.int64()),
        ("cluster_id", pa.int32()),
        ("chunk", pa.int32()),
        ("n", pa.int64()),
        ("sse", pa.float64()),
        ("n_undefined", pa.int64()),
        ("sums", pa.list_(pa.float64())),
    ]
)


def dense_matrix(features: pa.Array, dim: int | None = None) -> np.ndarray:
    """Rows of a list<double> Arrow array as a 2-D float64 matrix.

    A missing (null) vector becomes an all-zero row, so its distances are
    undefined, as for any zero vector. A missing coordinate is 0.
    """
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    rows = len(features)
    if features.null_count:
        valid = features.is_valid().to_numpy(zero_copy_only=False).astype(bool)
        present = dense_matrix(features.filter(pa.array(valid)), dim)
        out = np.zeros((rows, present.shape[1] if dim is None else dim))
        out[valid] = present
        return out
    lengths = pc.list_value_length(features).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(features)
    values = (pc.fill_null(values, 0.0) if values.null_count else values).to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    width = dim if dim is not None else (int(lengths[0]) if rows else 0)
    if rows and (lengths != width).any():
        raise ValueError(f"every vector must have {width} coordinates")
    return values.reshape(rows, width) if rows else np.zeros((0, width))


def nearest(X: np.ndarray, xn: np.ndarray, C: np.ndarray, tie: str) -> tuple[np.ndarray, np.ndarray]:
    """Position of the nearest centroid by cosine distance, and that distance.

    Undefined distances (a zero norm on either side) rank after every defined
    one; equal distances go to the first or last position by ``tie``; a row
    with no defined distance goes to position 0 with distance NaN.
    """
    pos, best = np.zeros(X.shape[0], dtype=np.int64), np.full(X.shape[0], np.inf)
    rows = np.arange(X.shape[0])
    for start in range(0, C.shape[0], CENTROID_BLOCK):
        key = cosine_matrix(X, xn, C[start : start + CENTROID_BLOCK])
        key[np.isnan(key)] = np.inf
        if tie == "first":
            at = key.argmin(axis=1)
        else:
            at = (key.shape[1] - 1) - key[:, ::-1].argmin(axis=1)
        found = key[rows, at]
        better = (found < best) if tie == "first" else (found <= best) & (found < np.inf)
        pos[better], best[better] = start + at[better], found[better]
    best[np.isinf(best)] = np.nan
    return pos, best


def cosine_matrix(X: np.ndarray, xn: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Cosine distance of every row of ``X`` (norms ``xn``) to every row of ``C``; NaN where a norm is zero."""
    denom = xn[:, None] * np.sqrt((C * C).sum(axis=1))[None, :]
    return np.where(denom == 0, np.nan, 1.0 - (X @ C.T) / np.where(denom == 0, 1.0, denom))


def _runs_by_row_set(groups, model: list[dict], rows: int):
    """Pairs (run, row indices) for the runs that have rows in this batch.

    Runs without a group take every row. Grouped runs are matched through
    the batch's distinct group values, so a batch only pays for the groups
    it holds, however many runs the model has.
    """
    everything = np.arange(rows)
    by_group: dict = {}
    for run in model:
        if run["group"] is None:
            yield run, everything
        else:
            by_group.setdefault(run["group"], []).append(run)
    if not by_group or groups is None:
        return
    encoded = pc.dictionary_encode(groups)
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    valid = ~np.asarray(encoded.is_null().to_numpy(zero_copy_only=False), dtype=bool)
    for code, value in enumerate(encoded.dictionary.to_pylist()):
        runs = by_group.get(value)
        if not runs:
            continue
        idx = np.nonzero((codes == code) & valid)[0]
        for run in runs:
            yield run, idx


def pack(batches, dim: int, features_col: str, group_col: str | None):
    """Vectors in blocks of ``BLOCK_ROWS``: their number, coordinates and groups.

    Coordinates are kept as bytes, which travel much faster than lists of
    numbers. Where most are 0, only the others are kept, with their positions
    in ``at``.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            values, at = dense_matrix(part.column(features_col), dim).ravel(), None
            used = np.flatnonzero(values)
            if 2 * len(used) < len(values):
                values, at = values[used], used.astype(np.int32).tobytes()
            block = {"n": pa.array([part.num_rows], pa.int32()), "at": pa.array([at], pa.binary()), "numbers": pa.array([values.tobytes()], pa.binary())}
            if group_col:
                groups = part.column(group_col)
                block["groups"] = pa.array([groups.to_pylist()], pa.list_(groups.type))
            yield pa.RecordBatch.from_pydict(block)


def unpacked(batches, dim: int):
    """The matrix and the groups (or None) of every block made by :func:`pack`."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows, at = batch.column("n")[i].as_py(), batch.column("at")[i]
            X = np.frombuffer(batch.column("numbers")[i].as_buffer() or b"", np.float64)
            if at.is_valid:
                X, used = np.zeros(rows * dim), X
                X[np.frombuffer(at.as_buffer(), np.int32)] = used
            yield X.reshape(rows, dim), batch.column("groups")[i].values if "groups" in batch.schema.names else None


def partial_sums(blocks, model: list[dict], dim: int):
    """Per-partition sums, counts and squared distances for every run and cluster, from blocks made by :func:`pack`."""
    acc = {}
    for run in model:
        m = len(run["ids"])
        acc[run["run_id"]] = [np.zeros((m, dim)), np.zeros(m, dtype=np.int64), np.zeros(m), np.zeros(m, dtype=np.int64)]
    for X, groups in unpacked(blocks, dim):
        xn = np.sqrt((X * X).sum(axis=1))
        for run, idx in _runs_by_row_set(groups, model, X.shape[0]):
            if idx.size == 0:
                continue
            Xr = X if idx.size == X.shape[0] else X[idx]
            pos, best = nearest(Xr, xn if idx.size == X.shape[0] else xn[idx], run["C"], run["tie"])
            sums, counts, sse, undef = acc[run["run_id"]]
            m = len(run["ids"])
            order = np.argsort(pos, kind="stable")
            starts = np.flatnonzero(np.diff(pos[order], prepend=-1))
            sums[pos[order][starts]] += np.add.reduceat(Xr[order], starts, axis=0)
            counts += np.bincount(pos, minlength=m)
            defined = ~np.isnan(best)
            sse += np.bincount(pos[defined], weights=best[defined] ** 2, minlength=m)
            undef += np.bincount(pos[~defined], minlength=m)
    out = {k: [] for k in ("run_id", "cluster_id", "chunk", "n", "sse", "n_undefined", "sums")}
    for run in model:
        sums, counts, sse, undef = acc[run["run_id"]]
        for j, cid in enumerate(run["ids"]):
            if counts[j] == 0:
                continue
            for c0 in range(0, max(dim, 1), SUM_CHUNK):
                first = c0 == 0
                out["run_id"].append(int(run["run_id"]))
                out["cluster_id"].append(int(cid))
                out["chunk"].append(c0 // SUM_CHUNK)
                out["n"].append(int(counts[j]) if first else 0)
                out["sse"].append(float(sse[j]) if first else 0.0)
                out["n_undefined"].append(int(undef[j]) if first else 0)
                part = np.zeros(SUM_CHUNK)
                part[: min(SUM_CHUNK, dim - c0)] = sums[j, c0 : c0 + SUM_CHUNK]
                out["sums"].append(part)
    yield pa.RecordBatch.from_pydict(out, schema=SUMS_SCHEMA)


def add_sums(batches):
    """Rows of ``partial_sums`` added up: one row per run, cluster and chunk of a partition."""
    keys, numbers, sums = np.zeros((0, 3), np.int64), np.zeros((0, 3)), np.zeros((0, SUM_CHUNK))
    for batch in batches:
        column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        keys = np.concatenate([keys, np.stack([column(c) for c in SUMS_SCHEMA.names[:3]], axis=1)])
        numbers = np.concatenate([numbers, np.stack([column(c) for c in SUMS_SCHEMA.names[3:6]], axis=1)])
        sums = np.concatenate([sums, dense_matrix(batch.column("sums"), SUM_CHUNK)])
        order = np.lexsort(keys.T)
        keys = keys[order]
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))[: len(keys)])
        keys, numbers, sums = keys[starts], np.add.reduceat(numbers[order], starts), np.add.reduceat(sums[order], starts)
    columns = [*keys.T, numbers[:, 0], numbers[:, 1], numbers[:, 2], list(sums)]
    yield pa.RecordBatch.from_arrays([pa.array(c, f.type, safe=False) for c, f in zip(columns, SUMS_SCHEMA)], schema=SUMS_SCHEMA)


def assign_all(features: pa.Array, groups, model: list[dict], dim: int) -> pa.Array:
    """For every row, a list of (run_id, cluster_id, distance), one per run it takes part in."""
    X = dense_matrix(features, dim)
    rows = X.shape[0]
    xn = np.sqrt((X * X).sum(axis=1))
    run_ids, cluster_ids, dists, owners = [], [], [], []
    for run, idx in _runs_by_row_set(groups, model, rows):
        if idx.size == 0:
            continue
        pos, best = nearest(X[idx], xn[idx], run["C"], run["tie"])
        run_ids.append(np.full(idx.size, run["run_id"], dtype=np.int64))
        cluster_ids.append(np.asarray(run["ids"], dtype=np.int32)[pos])
        dists.append(best)
        owners.append(idx)
    if owners:
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        owner = owner[order]
        run_id = np.concatenate(run_ids)[order]
        cluster_id = np.concatenate(cluster_ids)[order]
        dist = np.concatenate(dists)[order]
    else:
        owner = np.zeros(0, dtype=np.int64)
        run_id = np.zeros(0, dtype=np.int64)
        cluster_id = np.zeros(0, dtype=np.int32)
        dist = np.zeros(0)
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    items = pa.StructArray.from_arrays(
        [pa.array(run_id), pa.array(cluster_id), pa.array(dist, mask=np.isnan(dist))],
        names=["run_id", "cluster_id", "distance"],
    )
    return pa.ListArray.from_arrays(pa.array(offsets), items)
