"""DuckDB SQL stating what some table queries return, over the tables as views.

Each entry is independent SQL that a test runs in DuckDB over the same
Parquet tables and compares with the Spark query of the same name.
"""

from __future__ import annotations

_STEM = "split_part(regexp_replace(file_name, '^.*/', ''), '.', 1)"
_ID = f"concat_ws('--', {_STEM}, coalesce(post_id, ''), coalesce(post_type, ''))"

DOC_IDS = f"""
SELECT file_name, post_id, post_type, {_ID} AS id
FROM post_rows
"""

STRIP_TAGS = f"""
SELECT {_ID} AS id,
       regexp_replace(coalesce(body, ''), '<[^>\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]*>', '', 'g') AS content
FROM post_rows
"""

EXACT_DUPLICATE_CONTENTS = f"""
WITH pairs AS (SELECT DISTINCT content, id FROM ({STRIP_TAGS})),
groups AS (SELECT content, min(id) AS group_id, count(*) AS group_size FROM pairs GROUP BY content HAVING count(*) >= 2)
SELECT p.id, g.group_id, g.group_size FROM pairs p JOIN groups g ON p.content = g.content
"""

READ_SEED_IDS = """
SELECT DISTINCT list_name, line AS id FROM center_lists
"""

DUPLICATE_DOC_IDS = f"""
WITH p AS (SELECT {_ID} AS id, file_name, body FROM post_rows)
SELECT id, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
       count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS n_bodies
FROM p GROUP BY id HAVING count(*) > 1
"""

CENTER_LIST_AUDIT = f"""
WITH corpus AS (
  SELECT {_ID} AS id, false AS archive FROM post_rows
  UNION ALL SELECT id, true AS archive FROM archived_vectors
)
SELECT l.list_name, l.line_no, l.line,
       (SELECT count(*) FROM corpus c WHERE c.id = l.line AND c.archive = starts_with(l.list_name, 'archive_')) AS n_matches
FROM center_lists l
"""

SEED_LENIENT = """
WITH seeds AS (SELECT DISTINCT line FROM center_lists WHERE list_name = 'archive_centers.txt')
SELECT CAST(row_number() OVER (ORDER BY v.id, v.features) - 1 AS INTEGER) AS cluster_id, v.id, v.features AS centroid
FROM archived_vectors v JOIN seeds s ON v.id = s.line
"""

COSINE_DISTANCES = f"""
WITH seeds AS (
  SELECT CAST(row_number() OVER (ORDER BY v.id, v.features) - 1 AS INTEGER) AS cluster_id, v.features AS c
  FROM archived_vectors v JOIN (SELECT DISTINCT line FROM center_lists WHERE list_name = 'archive_centers.txt') s ON v.id = s.line
)
SELECT v.id, s.cluster_id,
       CASE WHEN sqrt(list_dot_product(v.features, v.features)) * sqrt(list_dot_product(s.c, s.c)) = 0 THEN NULL
            ELSE 1 - list_dot_product(v.features, s.c) / (sqrt(list_dot_product(v.features, v.features)) * sqrt(list_dot_product(s.c, s.c))) END AS distance
FROM archived_vectors v CROSS JOIN seeds s
"""

_SEEDS = """
  SELECT CAST(row_number() OVER (ORDER BY v.id, v.features) - 1 AS INTEGER) AS cluster_id, v.features AS c
  FROM archived_vectors v JOIN (SELECT DISTINCT line FROM center_lists WHERE list_name = 'archive_centers.txt') s ON v.id = s.line
"""

_DIST = """
  CASE WHEN sqrt(list_dot_product(v.features, v.features)) * sqrt(list_dot_product(s.c, s.c)) = 0 THEN NULL
       ELSE 1 - list_dot_product(v.features, s.c) / (sqrt(list_dot_product(v.features, v.features)) * sqrt(list_dot_product(s.c, s.c))) END
"""

ASSIGN_FIRST_TIE = f"""
WITH seeds AS ({_SEEDS}),
live AS (SELECT min(cluster_id) AS cluster_id, c FROM seeds GROUP BY c),
av AS (SELECT row_number() OVER () AS rid, * FROM archived_vectors),
d AS (SELECT v.rid, v.id, s.cluster_id, {_DIST} AS distance FROM av v CROSS JOIN live s)
SELECT id, cluster_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance IS NULL, distance, cluster_id) AS rk FROM d
) WHERE rk = 1
"""

ASSIGN_LAST_TIE = f"""
WITH seeds AS ({_SEEDS}),
live AS (SELECT max(cluster_id) AS cluster_id, c FROM seeds GROUP BY c),
av AS (SELECT row_number() OVER () AS rid, * FROM archived_vectors),
d AS (SELECT v.rid, v.id, s.cluster_id, {_DIST} AS distance FROM av v CROSS JOIN live s)
SELECT id, cluster_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance IS NULL, distance,
                                CASE WHEN distance IS NULL THEN cluster_id ELSE -cluster_id END) AS rk FROM d
) WHERE rk = 1
"""

CLUSTER_MEMBERS = f"""
WITH a AS ({ASSIGN_FIRST_TIE})
SELECT cluster_id, count(*) AS n_members, list_sort(list(id)) AS member_ids FROM a GROUP BY cluster_id
"""

CLUSTER_MEMBER_ROWS = f"""
SELECT cluster_id, id, count(*) AS n_rows FROM ({ASSIGN_FIRST_TIE}) GROUP BY cluster_id, id
"""

CLUSTERING_SSE = f"""
WITH a AS ({ASSIGN_FIRST_TIE})
SELECT CAST(0 AS BIGINT) AS run_id, count(*) AS n_docs, coalesce(sum(distance * distance), 0.0) AS sse,
       count(*) - count(distance) AS n_undefined
FROM a
"""

READ_RUN_SPECS = """
WITH parsed AS (
  SELECT file_name, line_no - 1 AS run_id,
         regexp_replace(split_part(line, '|', 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS k_text,
         CASE WHEN contains(line, '|') THEN string_split(line, '|')[-1] ELSE '' END AS ids_text
  FROM run_specs
), typed AS (
  SELECT file_name, run_id,
         CASE WHEN regexp_full_match(k_text, '[+-]?[0-9]+') THEN TRY_CAST(k_text AS INTEGER) END AS k,
         list_filter(list_transform(string_split(ids_text, ','), lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')), lambda x: x <> '') AS seed_ids
  FROM parsed
)
SELECT file_name, run_id, k, seed_ids FROM typed
WHERE file_name NOT IN (SELECT file_name FROM typed WHERE k IS NULL)
"""

RUN_SPEC_FAILURES = """
WITH k AS (
  SELECT file_name, line_no,
         regexp_replace(split_part(line, '|', 1), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS k_text
  FROM run_specs
)
SELECT file_name, min(line_no) AS first_bad_line, count(*) AS n_bad_lines
FROM k WHERE NOT regexp_full_match(k_text, '[+-]?[0-9]+') OR TRY_CAST(k_text AS INTEGER) IS NULL
GROUP BY file_name
"""

VALIDATE_RUN_SEEDS = f"""
WITH runs AS ({READ_RUN_SPECS}),
entries AS (
  SELECT file_name, run_id, CAST(generate_subscripts(seed_ids, 1) - 1 AS INTEGER) AS position, unnest(seed_ids) AS seed_id
  FROM runs
),
corpus AS (
  SELECT DISTINCT {_ID} AS id, false AS archive FROM post_rows
  UNION SELECT DISTINCT id, true AS archive FROM archived_vectors
)
SELECT e.file_name, e.run_id, e.position, e.seed_id,
       EXISTS (SELECT 1 FROM corpus c WHERE c.id = e.seed_id AND c.archive = (e.file_name = 'k_archive.txt')) AS found
FROM entries e
"""

def _loop(vectors: str, seeds: str, tie: str, max_iter: int, tol: str) -> str:
    """Recursive CTEs ``loop`` (one row per run and iteration), ``final``, ``fc`` and ``assigned``.

    ``vectors`` selects ``id, f``; ``seeds`` selects ``run_id, cluster_id, c``.
    Each recursive step assigns every vector with the run's centroids
    (identical centroids merged under the tie rule's id), forms member means
    and applies the stopping rule; a finished run keeps the centroids it
    assigned with.
    """
    tie_key = "d.cid" if tie == "first" else "-d.cid"
    keep = "min" if tie == "first" else "max"
    return f"""
WITH RECURSIVE
raw AS (SELECT id, CAST(f AS DOUBLE[]) AS f FROM ({vectors})),
vec AS (SELECT row_number() OVER () AS rid, id, f, sqrt(list_dot_product(f, f)) AS fn
        FROM (SELECT id, coalesce(f, list_transform(range((SELECT max(len(f)) FROM raw)), lambda x: CAST(0 AS DOUBLE))) AS f FROM raw)),
seed AS (SELECT CAST(run_id AS BIGINT) AS run_id, CAST(cluster_id AS INTEGER) AS cluster_id, CAST(c AS DOUBLE[]) AS c FROM ({seeds})),
loop(run_id, it, cents, done, conv, sse, n_undef, n_members) AS (
  SELECT run_id, 0, list(struct_pack(cid := cluster_id, c := c) ORDER BY cluster_id), false, false, CAST(0 AS DOUBLE), CAST(0 AS BIGINT), 0
  FROM seed GROUP BY run_id
  UNION ALL
  SELECT l.run_id, l.it + 1,
         CASE WHEN s.conv OR l.it + 1 >= {max_iter} THEN l.cents ELSE s.means END,
         s.conv OR l.it + 1 >= {max_iter}, s.conv, s.sse, s.n_undef, s.n_members
  FROM loop l, LATERAL (
    WITH cur AS (SELECT unnest(l.cents, recursive := true)),
    live AS (SELECT {keep}(cid) AS cid, c, sqrt(list_dot_product(c, c)) AS cn FROM cur GROUP BY c),
    d AS (
      SELECT v.rid, v.f, lv.cid,
             CASE WHEN v.fn * lv.cn = 0 THEN NULL ELSE 1 - list_dot_product(v.f, lv.c) / (v.fn * lv.cn) END AS dist
      FROM vec v, live lv
    ),
    best AS (
      SELECT * FROM (
        SELECT d.*, row_number() OVER (PARTITION BY d.rid ORDER BY d.dist IS NULL, d.dist,
                                       CASE WHEN d.dist IS NULL THEN d.cid ELSE {tie_key} END) AS rk
        FROM d) WHERE rk = 1
    ),
    dims AS (SELECT b.cid, i AS pos, avg(b.f[i]) AS m FROM best b, range(1, len(b.f) + 1) t(i) GROUP BY b.cid, i),
    means AS (SELECT cid, list(m ORDER BY pos) AS c FROM dims GROUP BY cid),
    shift AS (SELECT max(abs(x.c[i] - y.c[i])) AS s FROM means x JOIN cur y ON x.cid = y.cid, range(1, len(x.c) + 1) t(i))
    SELECT (SELECT list(struct_pack(cid := cid, c := c) ORDER BY cid) FROM means) AS means,
           ((SELECT list(cid ORDER BY cid) FROM means) = (SELECT list(cid ORDER BY cid) FROM cur)
             AND coalesce((SELECT s FROM shift) <= {tol}, false)) AS conv,
           (SELECT coalesce(sum(dist * dist), 0.0) FROM best) AS sse,
           (SELECT count(*) - count(dist) FROM best) AS n_undef,
           (SELECT count(*) FROM means) AS n_members
  ) s
  WHERE NOT l.done
),
final AS (SELECT * FROM loop WHERE done),
fc AS (SELECT run_id, unnest(cents, recursive := true) FROM final),
flive AS (SELECT run_id, {keep}(cid) AS cid, c, sqrt(list_dot_product(c, c)) AS cn FROM fc GROUP BY run_id, c),
fd AS (
  SELECT lv.run_id, v.rid, v.id, lv.cid,
         CASE WHEN v.fn * lv.cn = 0 THEN NULL ELSE 1 - list_dot_product(v.f, lv.c) / (v.fn * lv.cn) END AS dist
  FROM vec v, flive lv
),
assigned AS (
  SELECT run_id, id, cid AS cluster_id, dist AS distance FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.run_id, d.rid ORDER BY d.dist IS NULL, d.dist,
                                   CASE WHEN d.dist IS NULL THEN d.cid ELSE {tie_key} END) AS rk
    FROM fd d) WHERE rk = 1
)"""


_ARCHIVE_SEEDS = """
SELECT 0 AS run_id, CAST(row_number() OVER (ORDER BY v.id, v.features) - 1 AS INTEGER) AS cluster_id, v.features AS c
FROM archived_vectors v JOIN (SELECT DISTINCT line FROM center_lists WHERE list_name = 'archive_centers.txt') s ON v.id = s.line
"""
_ARCHIVE_FIT = _loop("SELECT id, features AS f FROM archived_vectors", _ARCHIVE_SEEDS, "last", 100, "0.01")

KMEANS_FIT_ARCHIVE = _ARCHIVE_FIT + "\nSELECT id, cluster_id, distance FROM assigned"

WRITE_CLUSTERS = (
    _ARCHIVE_FIT
    + """
SELECT a.cluster_id, c.c AS centroid, a.id, v.features
FROM (SELECT row_number() OVER () AS rid, * FROM archived_vectors) v
JOIN (
  SELECT rid, id, cid AS cluster_id FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.rid ORDER BY d.dist IS NULL, d.dist,
                                   CASE WHEN d.dist IS NULL THEN d.cid ELSE -d.cid END) AS rk FROM fd d) WHERE rk = 1
) a ON a.rid = v.rid
JOIN fc c ON c.cid = a.cluster_id"""
)

KMEANS_FIT_EMBEDDINGS = (
    _loop(
        "SELECT vec_id AS id, embedding AS f FROM embeddings",
        "SELECT 0 AS run_id, row_number() OVER (ORDER BY vec_id) - 1 AS cluster_id, embedding AS c FROM embeddings WHERE vec_id BETWEEN 0 AND 5",
        "last",
        100,
        "0.01",
    )
    + "\nSELECT id AS vec_id, cluster_id, distance FROM assigned"
)

# Run r of the eight-run sweep has k = (2, 5, 4, 3, 6, 3, 2, 4)[r] and is seeded by vec_ids 10r .. 10r + k - 1.
_SWEEP_RUNS = "SELECT * FROM (VALUES (0, 2), (1, 5), (2, 4), (3, 3), (4, 6), (5, 3), (6, 2), (7, 4)) t(run_id, k)"
_SWEEP_SEEDS = f"""
SELECT r.run_id, row_number() OVER (PARTITION BY r.run_id ORDER BY e.vec_id) - 1 AS cluster_id, e.embedding AS c
FROM ({_SWEEP_RUNS}) r JOIN embeddings e ON e.vec_id BETWEEN 10 * r.run_id AND 10 * r.run_id + r.k - 1
"""
_EMBEDDING_SWEEP = _loop("SELECT vec_id AS id, embedding AS f FROM embeddings", _SWEEP_SEEDS, "first", 200, "0.01")

KMEANS_SWEEP_EMBEDDINGS = (
    _EMBEDDING_SWEEP
    + f"\nSELECT a.run_id, r.k, a.id AS vec_id, a.cluster_id, a.distance FROM assigned a JOIN ({_SWEEP_RUNS}) r ON a.run_id = r.run_id"
)

FIT_SUMMARY = (
    _EMBEDDING_SWEEP
    + f"""
SELECT f.run_id, r.k, CAST(f.n_members AS INTEGER) AS n_clusters, f.it AS iterations, f.conv AS converged, f.sse, f.n_undef AS n_undefined
FROM final f JOIN ({_SWEEP_RUNS}) r ON f.run_id = r.run_id"""
)

SWEEP_ELBOW = (
    _loop(
        "SELECT vec_id AS id, embedding AS f FROM embeddings",
        "SELECT k - 2 AS run_id, row_number() OVER (PARTITION BY k ORDER BY e.vec_id) - 1 AS cluster_id, e.embedding AS c "
        "FROM range(2, 13) t(k) JOIN embeddings e ON e.vec_id BETWEEN 0 AND k - 1",
        "first",
        200,
        "0.01",
    )
    + "\nSELECT CAST(run_id + 2 AS INTEGER) AS k, CAST(n_members AS INTEGER) AS n_clusters, it AS iterations, sse FROM final"
)

WRITE_SWEEP_REPORT = (
    _EMBEDDING_SWEEP
    + f"""
, members AS (
  SELECT run_id, cluster_id, '(' || string_agg(CAST(id AS VARCHAR), ',' ORDER BY id) || ')' AS m FROM assigned GROUP BY run_id, cluster_id
)
SELECT m.run_id, '(' || r.k || ',' || string_agg(m.m, ',' ORDER BY m.cluster_id) || ')' AS line
FROM members m JOIN ({_SWEEP_RUNS}) r ON m.run_id = r.run_id GROUP BY m.run_id, r.k"""
)

ASSIGNMENT_MARGINS = (
    _ARCHIVE_FIT
    + """
, all_d AS (
  SELECT v.rid, fc.cid,
         CASE WHEN v.fn * sqrt(list_dot_product(fc.c, fc.c)) = 0 THEN NULL
              ELSE 1 - list_dot_product(v.f, fc.c) / (v.fn * sqrt(list_dot_product(fc.c, fc.c))) END AS dist
  FROM vec v, fc
)
SELECT v.id, a.cluster_id,
       (SELECT dist FROM all_d d WHERE d.rid = v.rid AND d.cid = a.cluster_id) AS best,
       (SELECT min(dist) FROM all_d d WHERE d.rid = v.rid AND d.cid <> a.cluster_id) AS second,
       (SELECT min(dist) FROM all_d d WHERE d.rid = v.rid AND d.cid <> a.cluster_id)
         - (SELECT dist FROM all_d d WHERE d.rid = v.rid AND d.cid = a.cluster_id) AS margin
FROM vec v JOIN (
  SELECT rid, cid AS cluster_id FROM (
    SELECT d.*, row_number() OVER (PARTITION BY d.rid ORDER BY d.dist IS NULL, d.dist,
                                   CASE WHEN d.dist IS NULL THEN d.cid ELSE -d.cid END) AS rk FROM fd d) WHERE rk = 1
) a ON a.rid = v.rid"""
)

SIMPLIFIED_SILHOUETTE = f"""
WITH m AS ({ASSIGNMENT_MARGINS})
SELECT cluster_id, count(*) AS n_members, count(s) AS n_scored, avg(s) AS mean_silhouette
FROM (SELECT cluster_id, CASE WHEN best IS NULL OR second IS NULL THEN NULL
                             WHEN best = 0 AND second = 0 THEN 0.0
                             ELSE (second - best) / greatest(best, second) END AS s FROM m)
GROUP BY cluster_id
"""

UPDATE_CENTROIDS = f"""
WITH seeds AS ({_SEEDS}),
live AS (SELECT min(cluster_id) AS cluster_id, c FROM seeds GROUP BY c),
av AS (SELECT row_number() OVER () AS rid, * FROM archived_vectors),
d AS (SELECT v.rid, v.features, s.cluster_id, {_DIST} AS distance FROM av v CROSS JOIN live s),
a AS (
  SELECT rid, features, cluster_id FROM (
    SELECT *, row_number() OVER (PARTITION BY rid ORDER BY distance IS NULL, distance, cluster_id) AS rk FROM d
  ) WHERE rk = 1
),
dims AS (
  SELECT cluster_id, i AS pos, avg(features[i]) AS m, count(*) AS n FROM a, range(1, len(features) + 1) t(i) GROUP BY cluster_id, i
)
SELECT cluster_id, max(n) AS n_members, list(m ORDER BY pos) AS centroid FROM dims GROUP BY cluster_id
"""

CENTROID_SHIFT = f"""
WITH before AS ({_SEEDS}), after AS ({UPDATE_CENTROIDS}),
both_ids AS (SELECT b.cluster_id, b.c, a.centroid FROM before b JOIN after a ON a.cluster_id = b.cluster_id),
moves AS (SELECT max(abs(c[i] - centroid[i])) AS s FROM both_ids, range(1, len(c) + 1) t(i))
SELECT CAST(0 AS BIGINT) AS run_id,
       CAST((SELECT count(*) FROM before) AS INTEGER) AS n_before,
       CAST((SELECT count(*) FROM after) AS INTEGER) AS n_after,
       (SELECT s FROM moves) AS max_shift,
       (SELECT count(*) FROM before) = (SELECT count(*) FROM both_ids) AND (SELECT count(*) FROM after) = (SELECT count(*) FROM both_ids)
         AND coalesce((SELECT s FROM moves) <= 0.01, false) AS converged
"""

ORACLES = {
    "doc_ids": DOC_IDS,
    "strip_tags": STRIP_TAGS,
    "read_seed_ids": READ_SEED_IDS,
    "duplicate_doc_ids": DUPLICATE_DOC_IDS,
    "exact_duplicate_contents": EXACT_DUPLICATE_CONTENTS,
    "center_list_audit": CENTER_LIST_AUDIT,
    "seed_lenient": SEED_LENIENT,
    "cosine_distances": COSINE_DISTANCES,
    "assign_first_tie": ASSIGN_FIRST_TIE,
    "assign_last_tie": ASSIGN_LAST_TIE,
    "cluster_members": CLUSTER_MEMBERS,
    "cluster_member_rows": CLUSTER_MEMBER_ROWS,
    "clustering_sse": CLUSTERING_SSE,
    "read_run_specs": READ_RUN_SPECS,
    "validate_run_seeds": VALIDATE_RUN_SEEDS,
    "run_spec_failures": RUN_SPEC_FAILURES,
    "kmeans_fit_archive": KMEANS_FIT_ARCHIVE,
    "resume_interrupted_fit": KMEANS_FIT_ARCHIVE,
    "kmeans_fit_embeddings": KMEANS_FIT_EMBEDDINGS,
    "kmeans_sweep_embeddings": KMEANS_SWEEP_EMBEDDINGS,
    "fit_summary": FIT_SUMMARY,
    "sweep_elbow": SWEEP_ELBOW,
    "assignment_margins": ASSIGNMENT_MARGINS,
    "simplified_silhouette": SIMPLIFIED_SILHOUETTE,
    "update_centroids": UPDATE_CENTROIDS,
    "centroid_shift": CENTROID_SHIFT,
}
