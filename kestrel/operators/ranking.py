"""PageRank and sparse matrix-vector products over id-keyed graph tables.

Tables:
  vertices  (id, name)
  nodes     (id, dangling boolean)  - rank carriers; dangling ones share their rank
  matrix    (src, dst, weight)      - sparse transition matrix, one cell per linked pair
  ranks     (id, rank, dangling)

One step is r'(v) = teleport_t + d * (S(v) + D * share), where S(v) sums
weight * r(src) over cells with dst = v and D sums r over dangling nodes.
The four recurrences differ only in their tables and scalars:

  standard   weights over real links, dangling = no real link; teleport (1-d)/N, share 1/N
  matrix     weights over real links, dangling = empty list;   teleport (1-d)/N, share 1/N
  adjacency  weights over the full list (ghosts count), dangling = empty list;
             teleport (1-d)/N in step 1 then (1-d)/L, share 1/L (L = linking pages)
  open       pages plus ghosts, weights over the full list, no dangling share;
             teleport (1-d)/N with N the page count

Each step is a join of the matrix (stored once as a table bucketed and
sorted by src, so it is never shuffled again) with the rank vector, a partial-then-final sum per dst, and a join back
to the nodes. The new vector is materialised every step (checkpoint, or a
written table when a state folder is kept), so the plan never grows with the
step count. Scalars (D) travel as one-row broadcast frames, never through the
driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import cut_lineage, new_run_dir
from kestrel.sources.tables import write_bucketed_table


def initial_ranks(nodes: DataFrame, n: int) -> DataFrame:
    """Every node starts at 1/n: (id, rank, dangling)."""
    return nodes.select("id", F.lit(1.0 / n).alias("rank"), "dangling")


def dangling_mass(ranks: DataFrame) -> DataFrame:
    """One row: total rank held by dangling nodes; 0.0 when there are none."""
    return ranks.agg(F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))),
                                F.lit(0.0)).alias("mass"))


def matvec(matrix: DataFrame, vector: DataFrame, strategy: str = "column") -> DataFrame:
    """Sparse product: (id, value) with value = sum of weight * x(src) over cells in row id.

    ``strategy='row'`` leaves the join to adaptive execution, which ships a
    small vector whole to every task. ``strategy='column'`` joins on the column
    id with a hash table of each partition's share of the vector, so a matrix
    bucketed by that id is neither shuffled nor sorted. Only rows with at least
    one cell appear.
    """
    x = vector.select(F.col("id").alias("src"), F.col("rank").alias("x"))
    if strategy == "column":
        x = x.hint("shuffle_hash")
    elif strategy != "row":
        raise ValueError(f"unknown strategy {strategy!r}: use 'row' or 'column'")
    return (
        matrix.join(x, "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("weight") * F.col("x")).alias("value"))
    )


def matvec_by_row(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """The product as one dot product per row, a small vector being shipped to every task."""
    return matvec(matrix, vector, "row")


def matvec_by_column(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """The product as partial products per column (a shuffle join on the column id), summed per row."""
    return matvec(matrix, vector, "column")


def rank_step(ranks: DataFrame, matrix: DataFrame, damping: float, teleport: float,
              share: float, strategy: str = "column") -> DataFrame:
    """One update of (id, rank, dangling); nodes without in-links keep only the constant terms."""
    contrib = matvec(matrix, ranks, strategy)
    mass = F.broadcast(dangling_mass(ranks))
    return (
        ranks.select("id", "dangling")
        .join(contrib, "id", "left")
        .crossJoin(mass)
        .select("id",
                (F.lit(teleport) + F.lit(damping) * (F.coalesce(F.col("value"), F.lit(0.0))
                                                     + F.col("mass") * F.lit(share))).alias("rank"),
                "dangling")
    )


@dataclass(frozen=True)
class Recurrence:
    """Scalars of one PageRank recurrence."""

    damping: float
    n: int                      # start vector is 1/n
    teleport_first: float
    teleport_later: float
    share: float

    def teleport(self, step: int) -> float:
        return self.teleport_first if step == 1 else self.teleport_later


def conserving(n: int, damping: float = 0.85) -> Recurrence:
    """Teleport and dangling share both over the N pages (standard and matrix profiles)."""
    return Recurrence(damping, n, (1 - damping) / n, (1 - damping) / n, 1.0 / n)


def linking_divisor(n: int, n_linking: int, damping: float = 0.85) -> Recurrence:
    """The adjacency-list recurrence: after step 1 the divisor is the linking-page count."""
    if n_linking == 0:
        raise ValueError("no page has a link: the adjacency recurrence divides by zero")
    return Recurrence(damping, n, (1 - damping) / n, (1 - damping) / n_linking, 1.0 / n_linking)


def open_teleport(n: int, damping: float = 0.85) -> Recurrence:
    """Teleport over the N pages, no dangling share (the open profile)."""
    return Recurrence(damping, n, (1 - damping) / n, (1 - damping) / n, 0.0)


class RankState:
    """Ranks after each completed step, stored under ``path`` for resuming.

    ``path/ranks/step=K`` holds the vector after step K; ``path/progress``
    lists completed steps. A step is recorded only after its ranks are fully
    written, so a crash at any point resumes from the last whole step.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def of_run(self, fingerprint: str) -> RankState:
        """The state of one graph and recurrence; others under the same path are left alone."""
        return RankState(self.spark, f"{self.path}/run={fingerprint}")

    def last_step(self) -> int:
        try:
            row = self.spark.read.parquet(f"{self.path}/progress").agg(F.max("step")).first()
        except AnalysisException:
            return 0
        return int(row[0]) if row and row[0] is not None else 0

    def load(self, step: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/ranks/step={step}")

    def save(self, ranks: DataFrame, step: int) -> DataFrame:
        ranks.write.mode("overwrite").parquet(f"{self.path}/ranks/step={step}")
        (self.spark.range(1).select(F.lit(step).alias("step"))
         .write.mode("append").parquet(f"{self.path}/progress"))
        return self.load(step)


def _fingerprint(nodes: DataFrame, matrix: DataFrame, rec: Recurrence) -> str:
    """Tells runs apart that may not share stored ranks: their graph and recurrence."""
    def content(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)"))).first())

    return sha256(repr((content(nodes), content(matrix), rec)).encode()).hexdigest()[:16]


def rank_loop(nodes: DataFrame, matrix: DataFrame, rec: Recurrence, iterations: int = 10,
              strategy: str = "column", state: RankState | None = None,
              tolerance: float | None = None,
              on_step: Callable[[int, DataFrame], None] | None = None,
              trace: list[tuple[int, float, float]] | None = None,
              laid_out: bool = False) -> tuple[DataFrame, int]:
    """Run the recurrence; returns (ranks, completed steps).

    With ``state`` the loop resumes from the last step stored for the same graph
    and recurrence (or from step ``iterations`` if that is earlier) and stores every
    completed step. With ``tolerance`` it stops early once the L1 change of a
    step falls below it (``iterations`` is then the step limit). A ``trace``
    list receives (step, L1 change, total rank) after every step: two scalars
    from one aggregate over the old and new vectors. A matrix that is a bucketed
    table already (``laid_out``) is used as it is, any other is stored as one first.
    """
    spark = nodes.sparkSession
    table = None
    if not laid_out:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        matrix_dir = f"{state.path}/matrix" if state else new_run_dir(spark, "rank-matrix")
        table = write_bucketed_table(matrix, matrix_dir, "src", buckets)
        matrix = spark.table(table)
    if state:
        state = state.of_run(_fingerprint(nodes, matrix, rec))
    step = min(state.last_step(), iterations) if state else 0
    if step > 0:
        ranks = state.load(step)
    else:
        ranks = cut_lineage(initial_ranks(nodes, rec.n))
    while step < iterations:
        step += 1
        new = rank_step(ranks, matrix, rec.damping, rec.teleport(step), rec.share, strategy)
        new = state.save(new, step) if state else cut_lineage(new)
        if on_step:
            on_step(step, new)
        if tolerance is not None or trace is not None:
            change, total = (new.alias("a").join(ranks.alias("b"), "id")
                             .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))),
                                  F.sum("a.rank")).first())
            if trace is not None:
                trace.append((step, float(change or 0.0), float(total or 0.0)))
            ranks = new
            if tolerance is not None and change is not None and change < tolerance:
                break
        else:
            ranks = new
    if table:
        spark.sql(f"DROP TABLE {table}")
    return ranks, step


def top_k_named(ranks: DataFrame, vertices: DataFrame, k: int = 100) -> DataFrame:
    """The k highest ranks with their names, ties by name: (id, name, rank)."""
    named = ranks.join(vertices, "id").select("id", "name", "rank")
    return named.orderBy(F.col("rank").desc(), F.col("name").asc()).limit(k)
