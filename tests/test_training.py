"""The factorization-machine trainer, the model fit, evaluation and recommendations.

The full-batch Adam steps are checked against a brute-force NumPy run of the
same arithmetic; the fit, the saved model and the jobs built on it are
checked against their stated properties and against DuckDB recomputations.
"""

from __future__ import annotations

import hashlib
import math
import os
import tracemalloc

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from nextcart.workspace import input_fingerprint, write_attempt


def _hashed(side: str, ident: int, j: int) -> float:
    h = int(hashlib.md5(f"42:{side}:{ident}:{j}".encode()).hexdigest()[:8], 16)
    return (h % 129 - 64) / 64.0


def _stand_in(ids, side, k=32, scale=1.0):
    return {
        i: (scale * _hashed(side, i, -1), np.array([scale * _hashed(side, i, j) for j in range(k)]))
        for i in ids
    }


def _adam_numpy(users, products, y, steps, lr=0.001, b1=0.9, b2=0.999, eps=1e-8, k=32):
    """Full-batch Adam on the mean logistic loss, written out plainly."""
    uid = sorted(set(users))
    pid = sorted(set(products))
    su, sp = _stand_in(uid, "user", k), _stand_in(pid, "product", k)
    ui = {u: n for n, u in enumerate(uid)}
    pi = {p: n for n, p in enumerate(pid)}
    bu = np.array([su[u][0] for u in uid])
    vu = np.stack([su[u][1] for u in uid])
    bp = np.array([sp[p][0] for p in pid])
    vp = np.stack([sp[p][1] for p in pid])
    g0 = 0.0
    r_u = np.array([ui[u] for u in users])
    r_p = np.array([pi[p] for p in products])
    y = np.asarray(y, dtype=float)
    n = len(y)
    params = [np.array([g0]), bu, vu, bp, vp]
    m = [np.zeros_like(x) for x in params]
    v = [np.zeros_like(x) for x in params]
    for t in range(1, steps + 1):
        g0a, bu, vu, bp, vp = params
        z = g0a[0] + bu[r_u] + bp[r_p] + np.sum(vu[r_u] * vp[r_p], axis=1)
        e = 1.0 / (1.0 + np.exp(-z)) - y
        grads = [np.array([e.sum() / n]), np.zeros_like(bu), np.zeros_like(vu), np.zeros_like(bp), np.zeros_like(vp)]
        np.add.at(grads[1], r_u, e / n)
        np.add.at(grads[2], r_u, (e[:, None] * vp[r_p]) / n)
        np.add.at(grads[3], r_p, e / n)
        np.add.at(grads[4], r_p, (e[:, None] * vu[r_u]) / n)
        for i in range(5):
            m[i] = b1 * m[i] + (1 - b1) * grads[i]
            v[i] = b2 * v[i] + (1 - b2) * grads[i] ** 2
            mh = m[i] / (1 - b1**t)
            vh = v[i] / (1 - b2**t)
            params[i] = params[i] - lr * mh / (np.sqrt(vh) + eps)
    g0a, bu, vu, bp, vp = params
    out = {("global", 0): (g0a[0], [])}
    out.update({("user", u): (bu[ui[u]], list(vu[ui[u]])) for u in uid})
    out.update({("product", p): (bp[pi[p]], list(vp[pi[p]])) for p in pid})
    return out


def test_large_rows_do_not_share_a_page(spark, scratch):
    # A page is compressed in native memory as a whole.
    rows = spark.range(0, 20, 1, 1).select(F.expr("repeat(char(65 + id), 2000000)").alias("state"))
    folder = write_attempt(rows, os.path.join(scratch, "large-rows"))
    file = next(name for name in os.listdir(folder) if name.endswith(".parquet"))
    hadoop, conf = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, file)), spark._jsc.hadoopConfiguration()
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(spark._jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(hadoop, conf))
    groups = reader.getFooter().getBlocks()
    pages = sum(reader.readOffsetIndex(group.getColumns()[0]).getPageCount() for group in groups)
    reader.close()
    assert pages >= 10


def test_fingerprint_sees_a_file_rewritten_at_the_same_length(spark, scratch):
    folder = os.path.join(scratch, "fingerprint")
    os.makedirs(folder)
    path = os.path.join(folder, "part-0.parquet")
    marks = []
    for content, time in ((b"abc", 1000), (b"abc", 1000), (b"abd", 2000)):
        with open(path, "wb") as file:
            file.write(content)
        os.utime(path, (time, time))
        os.utime(folder, (5, 5))
        marks.append(input_fingerprint(spark, [folder, path]))
    assert marks[0] == marks[1] != marks[2]


def _loss(params: dict, rows) -> float:
    g = params[("global", 0)][0]
    total = 0.0
    for u, p, y in rows:
        bu, vu = params.get(("user", u), (0.0, [0.0] * 32))
        bp, vp = params.get(("product", p), (0.0, [0.0] * 32))
        z = g + bu + bp + float(np.dot(vu, vp))
        total += max(z, 0.0) - z * y + math.log1p(math.exp(-abs(z)))
    return total / len(rows)
