"""k-means for many k at once: every scan of the data moves the centres of all
clusterings that have not settled yet."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 4000  # vectors from which the starting centres are chosen
STARTS = 4  # tries for each k on the sample
ROWS = 4096  # vectors compared with all centres at once


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, the first of equals, and its squared distance."""
    near = nearest_only(x, centres)
    return near, ((x - centres[near]) ** 2).sum(axis=1)


def nearest_only(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def draw_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k vectors of the sample, each drawn by its squared distance from those
    before; fewer if it holds fewer distinct ones."""
    centres = sample[rng.integers(len(sample))][None]
    far = ((sample - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k and far.max() > 0:
        centres = np.vstack([centres, sample[rng.choice(len(sample), p=far / far.sum())]])
        far = np.minimum(far, ((sample - centres[-1]) ** 2).sum(axis=1))
    return centres


def refine(sample: np.ndarray, centres: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """The centres moved to the means of their vectors in the sample until they
    settle, ``steps`` times at most, and the sum of squares around them."""
    before = None
    for _ in range(steps):
        near = nearest_only(sample, centres)
        if before is not None and (near == before).all():
            break
        before, sizes = near, np.bincount(near, minlength=len(centres))[:, None]
        sums = np.stack([np.bincount(near, x, len(centres)) for x in sample.T], axis=1)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres, nearest(sample, centres)[1].sum()


def start_centres(spark: SparkSession, sample: np.ndarray, ks: range, seed: int) -> dict[int, np.ndarray]:
    """For each k the best of several draws, refined on the sample: one task for each k."""
    rng = np.random.default_rng(seed)
    drawn = [(k, [draw_centres(sample, k, rng) for _ in range(STARTS)]) for k in ks]
    sent = spark.sparkContext.broadcast(sample)

    def best(row):
        k, starts = row
        centres, _ = min((refine(sent.value, c, 10) for c in starts), key=lambda r: r[1])
        return k, refine(sent.value, centres, 1000)[0]

    found = dict(spark.sparkContext.parallelize(drawn, len(drawn)).map(best).collect())
    sent.destroy()
    return found


def one_pass(blocks: RDD, centres: dict[int, np.ndarray], width: int, measured: set[int]) -> dict[int, tuple]:
    """For each k the sums and sizes of its clusters; if ``measured``, also its sum
    of squares and the vector farthest from its centre, which take longer than
    the rest. A task returns one small row for each k."""
    sent = blocks.context.broadcast(centres)  # a few centres for each k

    def run(blocks):
        totals = {k: np.zeros((len(c), width + 2)) for k, c in sent.value.items()}
        far = {k: (-1.0, np.zeros(width)) for k in sent.value}
        for every in blocks:
            for x in (every[i:i + ROWS] for i in range(0, len(every), ROWS)):
                for k, c in sent.value.items():
                    near, cost = nearest(x, c) if k in measured else (nearest_only(x, c), None)
                    for d in range(width):
                        totals[k][:, d] += np.bincount(near, x[:, d], len(c))
                    totals[k][:, width] += np.bincount(near, minlength=len(c))
                    if cost is None:
                        continue
                    totals[k][:, width + 1] += np.bincount(near, cost, len(c))
                    if cost.max() > far[k][0]:
                        far[k] = (float(cost.max()), x[cost.argmax()])
        yield totals, far

    rows = blocks.mapPartitions(run).collect()
    sent.destroy()
    out: dict[int, tuple] = {}
    for k in centres:
        total = sum(totals[k] for totals, _ in rows)
        out[k] = total[:, :width], total[:, width], float(total[:, -1].sum()), max((f[k] for _, f in rows), key=lambda f: (f[0], *f[1]))[1]
    return out


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = np.column_stack([c.to_numpy() for c in batch.columns])
        yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], names=["block"])


def sums_of_squares(vectors: DataFrame, ks: range, seed: int) -> list[tuple[int, float]]:
    """Within-cluster sum of squares for each k, once each vector is nearest to
    the mean of its own cluster.

    The start comes from a bounded sample; the clusterings then run over all
    rows. A cluster that loses its last vector starts again at the one that is
    farthest from its centre. ``vectors`` hold numbers only. They are dealt
    over all cores: a few megabytes, which Spark would leave to one task, are
    still compared with more than a thousand centres in every pass.
    """
    spark = vectors.sparkSession
    vectors = (vectors.select(*[F.col(c).cast("double").alias(c) for c in vectors.columns])
               .repartition(spark.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK))
    drawn = vectors.distinct().orderBy(F.xxhash64(F.lit(seed), *vectors.columns), *vectors.columns).limit(SAMPLE).collect()
    if not drawn:
        vectors.unpersist()
        return [(k, 0.0) for k in ks]
    sample = np.array(drawn, float)
    width = sample.shape[1]
    # Hundreds of short passes: matrices at hand start sooner than a query each.
    blocks = vectors.mapInArrow(pack, "block binary").rdd.map(lambda r: np.frombuffer(r.block).reshape(-1, width)).persist()
    open_ = start_centres(spark, sample, ks, seed)
    done: dict[int, float] = {}
    measured: set[int] = set()
    while open_:
        passed, again = one_pass(blocks, open_, width, measured), set()
        for k, (sums, sizes, cost, far) in passed.items():
            means = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], open_[k])
            empty = np.flatnonzero(sizes == 0)
            settled = np.allclose(means, open_[k], rtol=1e-11, atol=1e-11)
            if (len(empty) or settled) and k not in measured:
                again.add(k)  # the same centres once more, with the costs
                continue
            if len(empty) and cost > 0:
                means[empty[0]] = far
            elif settled:
                done[k] = cost
                del open_[k]
                continue
            open_[k] = means
        measured = again
    blocks.unpersist()
    vectors.unpersist()
    return sorted(done.items())
