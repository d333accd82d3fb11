"""Vectors as short codes: each part of a vector is named by the nearest entry of the part's codebook.

Codebooks are learned in rounds: every part goes to its nearest entry, then every entry moves to the
mean of its parts. After the first round few parts change their entry, and most need no new search. For
every part the distance to its second-nearest entry is kept, with a stamp of the round in which it was
measured. Since then no other entry can have come nearer than that distance less the way it has moved.
All earlier codebooks are kept, so this way is the true distance between the entry's place then and now,
which is never more than the sum of its steps. Only where the own entry is not surely nearer are all entries
measured again. Numbers are whole, so codes and errors are exact and do not depend on how rows are dealt out.

Vectors never leave the tasks; per round, each task returns one sum per entry, and Spark adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import saved

#: Steps per unit of a component, and the number of steps that components are limited to.
STEPS, LIMIT = 256, 1 << 20

_STATE = "code binary, bound binary, stamp binary"


@dataclass
class Codebooks:
    """The entries of every round: ``history[round][part, entry]`` is a vector of whole numbers."""

    history: list[np.ndarray]

    @property
    def entries(self) -> np.ndarray:
        return self.history[-1]

    def sha256(self) -> str:
        """Of the final entries' numbers by part, entry and position, with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vectors: DataFrame, embedding: str) -> DataFrame:
    """Rows whose vector has only finite components, as many as most such vectors have."""
    rows = vectors.where(F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(embedding) > 0))
    size = rows.groupBy(F.size(embedding).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(embedding) == (size.n if size else 0))


def in_steps(embedding: str) -> Column:
    """A vector's components in whole steps, rounded down."""
    return F.transform(F.col(embedding).cast("array<double>"), lambda x: F.floor(
        F.least(F.greatest(x * STEPS, F.lit(float(-LIMIT))), F.lit(float(LIMIT)))).cast("int"))


def cut_up(flat: np.ndarray, rows: int, parts: int) -> np.ndarray:
    """Vectors as ``[row, part, position]``; missing places at the end are 0."""
    whole = flat.astype(np.float64).reshape(rows, -1)
    width = -(-whole.shape[1] // parts)
    return np.pad(whole, ((0, 0), (0, width * parts - whole.shape[1]))).reshape(rows, parts, width)


def assign(cut: np.ndarray, history: list[np.ndarray], code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> tuple[np.ndarray, int]:
    """Bring codes, bounds and stamps in line with the last codebooks; returns squared distances and parts searched anew.

    ``cut`` holds vectors as ``[row, part, position]``. In the first round every part is searched.
    """
    now, last = history[-1].astype(np.float64), len(history) - 1
    errors, searched = np.zeros(code.shape, np.int64), 0
    for part in range(cut.shape[1]):
        x, entries = cut[:, part], now[part]
        if last:
            own = ((x - entries[code[:, part]]) ** 2).sum(1)
            errors[:, part] = own
            # the farthest that any other entry has moved since each stamp
            moved = np.stack([np.sqrt(((entries - old[part]) ** 2).sum(1)) for old in history[:-1]])
            order = np.argsort(moved, axis=1)
            farthest = order[stamp[:, part], -1]
            second = order[stamp[:, part], -2] if len(entries) > 1 else farthest
            way = moved[stamp[:, part], np.where(farthest == code[:, part], second, farthest)]
            again = np.flatnonzero(np.sqrt(own) * (1 + 1e-9) >= bound[:, part] - way * (1 + 1e-9))
        else:
            again = np.arange(len(x))
        searched += len(again)
        for rows in np.array_split(again, len(again) // 4096 + 1):
            y = x[rows]
            square = (y**2).sum(1)[:, None] - 2 * (y @ entries.T) + (entries**2).sum(1)  # whole numbers below 2**53
            nearest = square.argmin(1)
            at = np.arange(len(rows))
            errors[rows, part] = square[at, nearest]
            square[at, nearest] = np.inf
            code[rows, part] = nearest
            # kept in single precision, so moved a little towards zero
            bound[rows, part] = np.sqrt(square.min(1, initial=np.inf)) * (1 - 1e-6)
            stamp[rows, part] = last
    return errors, searched


def _matrix(batch: pa.RecordBatch, name: str, kind, parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(batch.num_rows, parts).copy()


def _rows(matrix: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in matrix], pa.binary())


def compress(
    vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", carry: tuple[str, ...] = (),
    parts: int = 16, entries: int = 64, rounds: int = 2,
) -> tuple[DataFrame, Codebooks]:
    """``vec_id, code, error``, then the columns named in ``carry``, for every usable vector, and the codebooks.

    Components become whole numbers of 1/256, rounded down, and those beyond +-4096 count as that. A vector
    is cut into ``parts`` equal parts, filled up with zeros if need be. Codebooks start as the vectors with the
    smallest ids, at most ``entries`` (256 at most), fewer if there are fewer vectors. ``code`` has a byte per
    part, the number of its nearest entry, the lower one in a tie; ``error`` sums the squared distances. An
    entry that no part chose stays as it is. Left out are vectors that are null or empty, that hold null or
    non-finite components, or whose length is not the most common one.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, embedding).select(
        F.struct(F.col(vec_id).alias("vec_id"), *carry).alias("row"), in_steps(embedding).alias("vector"))
    first = rows.orderBy(F.col("row.vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        return rows.select("row.vec_id", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"), *[f"row.{c}" for c in carry]), Codebooks(
            [np.zeros((parts, 0, 0), np.int64)])
    start = cut_up(np.array([r.vector for r in first]), len(first), parts).astype(np.int64)
    books = Codebooks([start.transpose(1, 0, 2)])

    def step(df: DataFrame, last: bool) -> DataFrame:
        history = spark.sparkContext.broadcast(books.history)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n = batch.num_rows
                if not n:
                    continue
                cut = cut_up(batch.column("vector").flatten().to_numpy(zero_copy_only=False), n, parts)
                if len(history.value) > 1:
                    state = [_matrix(batch, c, kind, parts) for c, kind in (("code", np.uint8), ("bound", np.float32), ("stamp", np.uint8))]
                else:
                    state = [np.zeros((n, parts), kind) for kind in (np.uint8, np.float32, np.uint8)]
                errors, _ = assign(cut, history.value, *state)
                if last:
                    yield pa.RecordBatch.from_arrays([batch.column("row"), _rows(state[0]), pa.array(errors.sum(1))], ["row", "code", "error"])
                else:
                    yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("vector"), *map(_rows, state)],
                                                     ["row", "vector", "code", "bound", "stamp"])

        row = df.schema["row"].dataType.simpleString()
        return df.mapInArrow(run, f"row {row}, code binary, error long" if last else f"row {row}, vector array<int>, {_STATE}")

    for _ in range(rounds):
        rows = saved(step(rows, False), "coded")
        books.history.append(_moved(rows, books.entries))
    found = saved(step(rows, True), "codes")
    return found.select("row.vec_id", "code", "error", *[f"row.{c}" for c in carry]), books


def _moved(coded: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Every entry at the mean of the parts that chose it, rounded down."""
    parts, n, width = entries.shape
    places = [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, n), np.int64), np.zeros((parts, n, width), np.int64)
        for batch in batches:
            if batch.num_rows:
                cut = cut_up(batch.column("vector").flatten().to_numpy(zero_copy_only=False), batch.num_rows, parts)
                code = _matrix(batch, "code", np.uint8, parts)
                for part in range(parts):
                    counts[part] += np.bincount(code[:, part], minlength=n)
                    for i in range(width):
                        sums[part, :, i] += np.bincount(code[:, part], cut[:, part, i], n).astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), *[pa.array(sums[part, entry, i]) for i in range(width)]],
            ["part", "entry", "n", *places])

    added = (coded.select("vector", "code").mapInArrow(add, "part long, entry long, n long, " + ", ".join(f"{p} long" for p in places))
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(p).alias(p) for p in places]))
    after = entries.copy()
    for r in added.collect():  # one row per entry at most
        after[r.part, r.entry] = np.array(r[3:]) // r.n
    return after
