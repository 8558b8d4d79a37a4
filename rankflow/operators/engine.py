"""The iterative ranking engine.

One ranking *run* iterates

    r_0(v) = initial_rank                 (vertices with an out-edge; others have no rank yet)
    r_k(v) = base(v) + d * sum_{u -> v} r_{k-1}(u) * mult(u, v) / out_degree(u)

where ``base(v) = 1 - d`` for a plain ranking and ``(1 - d) * [v is a seed]``
for a personalized one.  A run stops at the first round ``k`` that is a
positive multiple of ``check_every`` where ``max_v |r_k(v) - r_{k-1}(v)|`` is
below the tolerance (a rank missing from round ``k - 1`` counts as 0), and
fails if that has not happened by ``max_rounds``.  Ranks are never rescaled,
and the rank of a vertex with no out-edge is lost, not redistributed.

Plan shape, chosen for graphs with billions of edges:

* Vertices are numbered by a hash of their names that no two of them share, so
  links and shares are plain numbers.  Names lie beside the ranks only.
* The graph is reduced once to a link table ``(src, dst, weight)``, where
  ``weight`` is the part of its rank that ``src`` passes to ``dst``.  It is a
  Parquet table in buckets by ``src``, sorted, and its edges are shuffled once:
  repeated edges and out-degrees are summed where the edges of a source meet.
* The ranks are a table in as many buckets by vertex.  So a round joins links
  and ranks by merging sorted files, with no shuffle, no sort and no table in
  memory.  It shuffles only ``(target, share)`` rows, summed before and after,
  and merges the sums into the ranks in place.
* From the second round on, a vertex sends only what its rank changed since it
  last sent, and one that has settled sends nothing.
* The links of a source with very many targets would fill one bucket.  They lie
  in a table of their own, spread over all tasks, and the ranks of these few
  sources are broadcast; their number is bounded whatever the graph.
* Each round is written, which cuts the lineage, survives executor loss and
  lets a stopped run resume.  Only the last two rounds, and those where runs
  stopped, are kept.
* Several parameter sets run side by side in one plan, as columns of the same
  rows; a run that stops drops out of the following rounds.  Runs that differ
  only in when they stop share their columns.
* Graphs that share most of their links, such as one before and after an update,
  can lie in one link table with a weight each, and be ranked in the same rounds.
* What plain runs send is, whatever their damping and starting rank, a multiple
  of the same numbers.  So they send them once for all: a round with many
  parameter sets joins, sums and shuffles no more than a round with one.

Rounds are planned in a session of their own, so their settings touch no other
query.  The only rows that reach the driver are a round's statistics.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.sources import fs
from rankflow.workspace import new_job_dir

# Edges per source above which its links are spread over all tasks.
DEFAULT_MAX_LINKS_PER_KEY = 1_000_000
# At most this many sources are treated so; the bound on edges rises with the graph to keep to it.
MAX_SPREAD_SOURCES = 100_000
# Links are dealt into buckets of at most about this many, which bounds a task's memory; small graphs still use every core.
BUCKET_LINKS = 1_000_000
MIN_BUCKET_LINKS = 100_000
MAX_BUCKETS = 100_000
# Edges are read in blocks of this size (about a million edges), since a task may hold every vertex of its block.
EDGE_BLOCK_BYTES = 16 << 20


class ConvergenceError(RuntimeError):
    """A ranking run did not converge within its round limit."""


@dataclass(frozen=True)
class RankConfig:
    """Parameters of one ranking run.

    ``tolerance=None`` runs exactly ``max_rounds`` rounds with no test.
    ``seeds`` makes the ranking personalized: only seeds receive the
    ``1 - damping`` term.  ``accuracy`` bounds how far all ranks together may be
    from those of full rounds; vertices whose change is too small to matter send
    nothing, so a larger bound makes late rounds cheaper.  ``relative`` allows each
    rank to be off by that part of itself besides, however large the graph; most
    vertices then soon have nothing to send.  ``graph`` is the number of the graph
    to rank, where several were prepared together.
    """

    damping: float = 0.85
    tolerance: float | None = 0.001
    check_every: int = 2
    initial_rank: float = 1.0
    max_rounds: int = 200
    seeds: tuple[str, ...] | None = None
    accuracy: float = 1e-10
    relative: float = 0.0
    graph: int = 0

    @staticmethod
    def fixed(rounds: int, damping: float = 0.85, initial_rank: float = 1.0) -> RankConfig:
        return RankConfig(damping=damping, tolerance=None, initial_rank=initial_rank, max_rounds=rounds)

    def tests_at(self, k: int) -> bool:
        return self.tolerance is not None and k > 0 and k % self.check_every == 0

    def base(self) -> Column:
        """What a vertex has without receiving anything."""
        term = F.lit(1.0 - self.damping)
        return term if self.seeds is None else F.when(F.col("vertex").isin(*self.seeds), term).otherwise(F.lit(0.0))


@dataclass
class RunOutcome:
    """What happened to one run: where it stopped and its largest changes."""

    run: int
    config: RankConfig
    stop_round: int | None = None
    max_change: float | None = None
    failed: bool = False
    # (round, largest change, vertex with that change) per test round
    trace: list[tuple[int, float, str | None]] = field(default_factory=list)

    @property
    def finished(self) -> bool:
        return self.stop_round is not None or self.failed


@dataclass
class RankGraph:
    """A graph reduced to weighted links, ready for ranking rounds."""

    spark: SparkSession  # the caller's session
    engine: SparkSession  # plans the rounds
    folder: str
    table: str  # src, dst, a weight for each graph; in buckets by src
    vertices: DataFrame  # as VERTICES; in the caller's session
    buckets: int
    spread: bool  # whether some sources have their links in a table of their own
    n_links: int
    digest: str  # tells apart graphs with different edges
    n_graphs: int = 1

    def links(self) -> DataFrame:
        return self.engine.table(self.table)

    def spread_sources(self) -> DataFrame:
        return self.engine.read.schema("src BIGINT").parquet(f"{self.folder}/spread_sources")

    def spread_links(self) -> DataFrame:
        return self.engine.read.schema(f"src BIGINT, dst BIGINT, {_columns('weight_{} DOUBLE', self.n_graphs)}").parquet(f"{self.folder}/spread_links")

    def sources(self) -> DataFrame:
        """``(vertex)``: every vertex with an out-edge, in the caller's session."""
        return self.vertices.where("source_in != 0").select("vertex")

    def members(self, graph: int) -> DataFrame:
        """``(vertex)``: every vertex of one of the graphs, in the caller's session, until :meth:`release`."""
        return self.vertices.where(F.col("member_of").bitwiseAND(1 << graph) != 0).select("vertex")

    def release(self) -> None:
        """Remove the links; rankings that were computed from them stay."""
        self.engine.sql(f"DROP TABLE IF EXISTS {self.table}")
        fs.delete_own(self.spark, self.folder)


#: The graphs in which a vertex is, and those in which it has an out-edge, as sums of ``1 << graph``.
VERTICES = "id BIGINT, vertex STRING, member_of BIGINT, source_in BIGINT"


def _columns(pattern: str, n: int) -> str:
    return ", ".join(pattern.format(g) for g in range(n))


def _new_table() -> str:
    return f"spark_catalog.default.rankflow_{uuid.uuid4().hex}"


def save_in_buckets(rows: DataFrame, key: str, buckets: int, path: str) -> str:
    """Write ``rows``, which are partitioned by ``key``, as a bucketed, sorted table at ``path``; returns its name."""
    table = _new_table()
    rows.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return table


def save_in_order(rows: DataFrame, key: str, buckets: int, path: str) -> str:
    """Like :func:`save_in_buckets`, for rows of an engine session, which a join or window has mostly put in order.

    A write that is told to sort would sort them again.  So they are written as
    they come, and the table is declared sorted once its files are there.
    """
    written, table = _new_table(), _new_table()
    # No work where the plan has them in order already.
    ordered = rows.sortWithinPartitions(key)
    ordered.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(written)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    declared = f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION :path"
    rows.sparkSession.sql(declared, args={"path": path})
    rows.sparkSession.sql(f"DROP TABLE {written}")
    return table


def bucket_count(spark: SparkSession, n_links: int) -> int:
    cores = spark.sparkContext.defaultParallelism
    if n_links <= cores * BUCKET_LINKS:
        return max(min(cores, -(-n_links // MIN_BUCKET_LINKS)), 1)
    # A multiple of the cores: with a few buckets more than that, most cores would wait for the last ones.
    return min(-(-n_links // (cores * BUCKET_LINKS)) * cores, MAX_BUCKETS)


def engine_session(spark: SparkSession, buckets: int) -> SparkSession:
    """A session whose shuffles match the buckets, so that joins find both sides in place.

    Partition counts are fixed and no shuffle is skewed, so plans need no
    adapting while they run.  Tables are broadcast only where that is asked for.
    """
    engine = spark.newSession()
    engine.conf.set("spark.sql.shuffle.partitions", str(buckets))
    engine.conf.set("spark.sql.adaptive.enabled", "false")
    engine.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # With columns for many runs, deriving filters from them takes longer than the round.
    engine.conf.set("spark.sql.constraintPropagation.enabled", "false")
    # Each bucket is one sorted file, so merge joins need no sort.
    engine.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", "true")
    # A task writes one bucket, so its rows need not be sorted by bucket first.
    engine.conf.set("spark.sql.maxConcurrentOutputFileWriters", "1")
    engine.conf.set("spark.sql.files.maxPartitionBytes", str(EDGE_BLOCK_BYTES))
    return engine


def number_vertices(edges: DataFrame, path: str, salt: int = 0) -> tuple[DataFrame, int]:
    """Write :data:`VERTICES` for the ends of ``edges``; returns them and the salt of :func:`vertex_id` that gives each its own id."""
    graphs = " + ".join(f"IF({m} > 0, {1 << g}L, 0L)" for g, m in enumerate(c for c in edges.columns if c.startswith("mult_")))
    ends = edges.selectExpr("src", "dst", f"{graphs} AS graphs").selectExpr("stack(2, src, graphs, graphs, dst, graphs, 0L) AS (vertex, member_of, source_in)")
    named = ends.groupBy("vertex").agg(F.bit_or("member_of").alias("member_of"), F.bit_or("source_in").alias("source_in"))
    named.select(vertex_id("vertex", salt).alias("id"), "vertex", "member_of", "source_in").write.parquet(f"{path}/{salt}")
    vertices = edges.sparkSession.read.schema(VERTICES).parquet(f"{path}/{salt}")
    shared = vertices.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (vertices, salt) if shared.isEmpty() else number_vertices(edges, path, salt + 1)


def vertex_id(name: str, salt: int) -> Column:
    return F.xxhash64(F.lit(salt), F.col(name))


def prepare_graph(
    edges: DataFrame,
    mult_col: str | list[str] | None = None,
    max_links_per_key: int = DEFAULT_MAX_LINKS_PER_KEY,
    partitions: int | None = None,
    shares: bool = True,
) -> RankGraph:
    """Reduce ``edges (src, dst[, mult])`` to the engine's links.

    Each input row is one edge, or ``mult`` edges when ``mult_col`` is given.  A
    list of such columns has the edges of as many graphs, which are prepared together.
    Repeated edges and self-loops count; rows without one of the ids do not.
    The plan of ``edges`` is evaluated once.  Without ``shares`` a source passes all
    it has over each edge, instead of a share of it.
    """
    spark = edges.sparkSession
    folder = new_job_dir(spark, "links")
    counts = [F.col(c) for c in ([mult_col] if isinstance(mult_col, str) else mult_col)] if mult_col else [F.lit(1)]
    mults, degrees = ([f"{name}_{g}" for g in range(len(counts))] for name in ("mult", "out_degree"))
    given = edges.select(F.col("src").cast("string"), F.col("dst").cast("string"), *[c.cast("long").alias(m) for c, m in zip(counts, mults)]).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )
    size = Observation("edges")
    given.observe(size, F.count(F.lit(1)).alias("n")).write.option("parquet.block.size", EDGE_BLOCK_BYTES).parquet(f"{folder}/edges")
    n_edges = size.get["n"]
    buckets = partitions or bucket_count(spark, n_edges)
    engine = engine_session(spark, buckets)
    named = engine.read.schema(f"src STRING, dst STRING, {_columns('mult_{} BIGINT', len(mults))}").parquet(f"{folder}/edges")
    _, salt = number_vertices(named, f"{folder}/vertices")
    vertices = spark.read.schema(VERTICES).parquet(f"{folder}/vertices/{salt}")
    rows = named.select(vertex_id("src", salt).alias("src"), vertex_id("dst", salt).alias("dst"), *mults)
    summed = [F.sum(m).alias(m) for m in mults]

    limit, spread = max(max_links_per_key, n_edges // MAX_SPREAD_SOURCES), False
    if n_edges > limit:
        per_source = rows.groupBy("src").agg(F.count(F.lit(1)).alias("n"), *[F.sum(m).alias(d) for m, d in zip(mults, degrees)])
        per_source.where(F.col("n") > limit).write.parquet(f"{folder}/spread_sources")
        large = engine.read.schema(f"src BIGINT, {_columns('out_degree_{} BIGINT', len(mults))}").parquet(f"{folder}/spread_sources")
        spread = not large.isEmpty()

    def weighted(pairs: DataFrame, name: str) -> tuple[DataFrame, Observation]:
        seen = Observation(name)
        observed = pairs.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src", "dst", *mults)).alias("hash"))
        # A source of one graph can have no edge in another.
        weights = [f"{m} / {f'greatest({d}, 1L)' if shares else '1L'} AS weight_{g}" for g, (m, d) in enumerate(zip(mults, degrees))]
        return observed.selectExpr("src", "dst", *weights), seen

    usual = rows.join(F.broadcast(large), "src", "left_anti") if spread else rows
    # Once the edges of a source are together, pairs and degrees are summed in place.
    pairs = usual.repartition(buckets, "src").groupBy("src", "dst").agg(*summed)
    links, seen = weighted(pairs.select("*", *[F.sum(m).over(Window.partitionBy("src")).alias(d) for m, d in zip(mults, degrees)]), "links")
    table = save_in_order(links, "src", buckets, f"{folder}/links")
    n_links, digest = seen.get["n"], seen.get["hash"] or 0
    if spread:
        pairs = rows.join(F.broadcast(large), "src").groupBy("src", "dst").agg(*summed, *[F.first(d).alias(d) for d in degrees])
        links, seen = weighted(pairs, "spread-links")
        links.write.parquet(f"{folder}/spread_links")
        n_links, digest = n_links + seen.get["n"], digest ^ seen.get["hash"]
    fs.delete_own(spark, f"{folder}/edges")
    return RankGraph(spark, engine, folder, table, vertices, buckets, spread, n_links, f"{n_links}:{digest}", len(mults))


def sums_received(senders: DataFrame, graph: RankGraph, names: dict) -> DataFrame:
    """``(dst, received_<name>)``: what targets get from ``senders (src, sent_<name>)`` over the links of the graph that ``names`` gives."""

    def shares(links: DataFrame, senders: DataFrame) -> DataFrame:
        return links.join(senders, "src").selectExpr("dst", *[f"sent_{i} * weight_{g} AS share_{i}" for i, g in names.items()])

    passed = shares(graph.links(), senders)
    if graph.spread:
        few = senders.join(F.broadcast(graph.spread_sources()), "src", "left_semi")
        passed = passed.unionAll(shares(graph.spread_links(), F.broadcast(few)))
    return passed.groupBy("dst").agg(*[F.expr(f"sum(share_{i}) AS received_{i}") for i in names])


def shared_round_plan(state: DataFrame, graph: RankGraph, configs: dict[int, RankConfig], k: int) -> DataFrame:
    """Round ``k`` (from 1) for plain runs that began together, keyed by column number.

    ``state`` has every vertex with its ``id``, its ``flow`` and ``rank_i`` for run ``i``.  The flow
    ``u_k(v)`` is what ``v`` has after ``k`` rounds if everyone starts with 1 and passes on all of it.  With damping
    ``d`` and starting rank ``s``, the rank is ``(1 - d) * (u_0 + d * u_1 + ... + d^(k-1) * u_(k-1)) + s * d^k * u_k``.
    The result has the same columns and ``change_i``.
    """
    received = sums_received(state.where("flow != 0").selectExpr("id AS src", "flow AS sent_flow"), graph, {"flow": min(c.graph for c in configs.values())})
    merged = state.join(received, state["id"] == received["dst"], "left").selectExpr(
        "id", "vertex", "flow AS before", "coalesce(received_flow, 0D) AS flow", *[f"rank_{i} AS old_{i}" for i in configs]
    )

    def rank(c: RankConfig, i: int) -> str:
        d, start = c.damping, c.initial_rank
        if k == 1:
            return f"{1.0 - d!r}D + {start * d!r}D * flow"
        return f"old_{i} + {d ** (k - 1)!r}D * ({1.0 - d!r}D * before + {start!r}D * ({d!r}D * flow - before))"

    ranked = merged.selectExpr("*", *[f"{rank(c, i)} AS rank_{i}" for i, c in configs.items()])
    return ranked.selectExpr("id", "vertex", "flow", *[e for i in configs for e in (f"rank_{i}", f"rank_{i} - coalesce(old_{i}, 0D) AS change_{i}")])


def round_plan(state: DataFrame, graph: RankGraph, configs: dict[int, RankConfig], first: bool = False) -> DataFrame:
    """One synchronous round for the runs in ``configs``, keyed by column number.

    ``state`` has every vertex with its ``id`` and, for run ``i``, ``rank_i`` and ``unsent_i``: how
    far the rank is from what its targets know.  The result has the same columns
    and ``change_i``.  In the ``first`` round everything is sent, and ranks are
    computed from nothing; later ones add to the ranks there are.
    """

    def sent(i: int) -> str:
        # What is withheld reaches all ranks together at most d / (1 - d) times a link.
        # It reaches a rank as the base terms do, which are 1 - d each, so it changes all ranks by at most the same part.
        small = max(configs[i].accuracy / max(graph.n_links, 1), configs[i].relative) * (1.0 - configs[i].damping)
        return f"unsent_{i}" if first else f"IF(abs(unsent_{i}) > {small!r}D, unsent_{i}, 0D)"

    senders = state.selectExpr("id AS src", *[f"{sent(i)} AS sent_{i}" for i in configs])
    if not first:
        # One comparison: the optimizer would multiply out a condition for each run.
        senders = senders.where(f"greatest(0D, {', '.join(f'abs(sent_{i})' for i in configs)}) > 0")

    received = sums_received(senders, graph, {i: c.graph for i, c in configs.items()})
    merged = state.join(received, state["id"] == received["dst"], "left").selectExpr(
        "id",
        "vertex",
        *[f"{damping!r}D * coalesce(received_{i}, 0D) AS gain_{i}" for i, damping in ((i, c.damping) for i, c in configs.items())],
        *[f"rank_{i} AS old_{i}" for i in configs],
        *[f"coalesce(unsent_{i} - {sent(i)}, 0D) AS kept_{i}" for i in configs],
    )
    before = {i: c.base() if first else F.coalesce(F.col(f"old_{i}"), c.base()) for i, c in configs.items()}
    ranked = merged.select("*", *[(rank + F.col(f"gain_{i}")).alias(f"rank_{i}") for i, rank in before.items()])
    changed = ranked.selectExpr("*", *[f"rank_{i} - coalesce(old_{i}, 0D) AS change_{i}" for i in configs])
    return changed.selectExpr("id", "vertex", *[e for i in configs for e in (f"rank_{i}", f"kept_{i} + change_{i} AS unsent_{i}", f"change_{i}")])


def _change_metrics(columns: list[int]) -> list[Column]:
    """Per run, the largest change and the smallest vertex that has it, as aggregates."""
    largest = "max(abs(change_{0})) AS max_{0}", "min_by(vertex, struct(-abs(change_{0}), vertex)) AS arg_{0}"
    return [F.expr(metric.format(i)) for i in columns for metric in largest]


class RankingJob:
    """Runs one or more ranking runs over a prepared graph, round by round.

    ``work_dir`` gets a table per round and a ``manifest.json`` that records
    parameters and progress, so :meth:`resume` can continue a stopped job.  With
    ``keep_previous`` the round before each run's last one stays readable too.
    """

    def __init__(self, graph: RankGraph, configs: dict[int, RankConfig], work_dir: str, keep_previous: bool = False):
        self.graph = graph
        self.configs = dict(configs)
        self.work_dir = work_dir.rstrip("/")
        self.spark = graph.spark
        self.keep_previous = keep_previous
        self.outcomes = {r: RunOutcome(r, c) for r, c in self.configs.items()}
        #: The number that a run's columns carry; runs with the same rounds have the same.
        rounds = [(c.damping, c.initial_rank, c.seeds, c.accuracy, c.relative, c.graph) for _, c in sorted(self.configs.items())]
        self.column = {r: list(dict.fromkeys(rounds)).index(same) for r, same in zip(sorted(configs), rounds)}
        #: Whether all runs send the same numbers, as :func:`shared_round_plan` has it.
        self.shared = False
        self.round = self.first_round = -1
        #: Folder and runs of each kept round.
        self.kept: dict[int, tuple[str, list[int]]] = {}
        #: Vertices that have something to send after each round.
        self.sending: dict[int, int] = {}
        self._own = f"{self.work_dir}/{uuid.uuid4().hex[:8]}"
        self._table: str | None = None

    def _columns(self, runs: list[int]) -> list[int]:
        return sorted({self.column[r] for r in runs})

    def _sent_columns(self, runs: list[int]) -> list[str]:
        """The columns with what vertices still have to send."""
        return ["flow"] if self.shared else [f"unsent_{i}" for i in self._columns(runs)]

    # -- storage ---------------------------------------------------------
    def read_round(self, k: int, runs: list[int] | None = None) -> DataFrame:
        """``(run, vertex, rank)`` after round ``k``."""
        path, there = self.kept[k]
        there = [r for r in there if runs is None or r in runs]
        columns = [f"rank_{self.column[r]}" for r in there]
        rows = self.spark.read.schema(", ".join(["vertex STRING", *[f"{c} DOUBLE" for c in dict.fromkeys(columns)]])).parquet(path)
        per_run = [F.struct(F.lit(r).cast("long").alias("run"), F.col("vertex"), F.col(c).alias("rank")) for r, c in zip(there, columns)]
        return rows.select(F.inline(F.array(*per_run))).where(F.col("rank").isNotNull())

    def _write_round(self, state: DataFrame, k: int, runs: list[int], due: list[int]) -> dict:
        """Write a round and return its statistics, which are gathered on the way."""
        sent = self._sent_columns(runs)
        seen = Observation(f"round-{k}")
        sending = F.expr(f"count_if({' OR '.join(f'{c} != 0' for c in sent) or 'false'}) AS sending")
        observed = state.observe(seen, sending, *_change_metrics(self._columns(due)))
        rows = observed.select("id", "vertex", *[f"rank_{i}" for i in self._columns(runs)], *sent)
        path = f"{self._own}/round-{k:04d}"
        save = save_in_order if self.round >= 0 else save_in_buckets
        table = save(rows, "id", self.graph.buckets, path)
        self._drop_table()
        self._table, self.kept[k], self.round = table, (path, list(runs)), k
        self.sending[k] = seen.get["sending"]
        return seen.get

    def _drop_table(self) -> None:
        if self._table:
            self.graph.engine.sql(f"DROP TABLE IF EXISTS {self._table}")
        self._table = None

    def _prune(self) -> None:
        """Remove rounds that no result and no resumption needs, if this job wrote them."""
        stops = {o.stop_round for o in self.outcomes.values() if o.stop_round is not None}
        needed = {*sorted(self.kept)[-2:], *stops, *(k - 1 for k in stops if self.keep_previous)}
        for k in set(self.kept) - needed:
            path, _ = self.kept.pop(k)
            if path.startswith(self._own):
                fs.delete_own(self.spark, path)

    def _save_manifest(self) -> None:
        doc = {
            "round": self.round,
            "first_round": self.first_round,
            "shared": self.shared,
            "edges": self.graph.digest,
            "kept": {str(k): v for k, v in self.kept.items()},
            "configs": {str(r): asdict(c) for r, c in self.configs.items()},
            "outcomes": {
                str(r): {"stop_round": o.stop_round, "max_change": o.max_change, "failed": o.failed, "trace": o.trace}
                for r, o in self.outcomes.items()
            },
        }
        fs.write_text(self.spark, f"{self.work_dir}/manifest.json", json.dumps(doc))

    # -- control ---------------------------------------------------------
    def active(self) -> list[int]:
        return sorted(r for r, o in self.outcomes.items() if not o.finished)

    def start(self, state: DataFrame | None = None, start_round: int = 0, test_start: bool = False) -> RankingJob:
        """Write the starting ranks: ``state (vertex, rank)``, or round 0 by default.

        With ``test_start`` the starting round is tested like any other; then
        ``state`` also has ``prev``, the ranks before it.
        """
        if state is None:
            rows = self.graph.vertices
            ranks = {
                i: F.when(F.col("source_in").bitwiseAND(1 << c.graph) != 0, float(c.initial_rank))
                for c, i in ((self.configs[r], i) for r, i in self.column.items())
            }
        else:
            rows, ranks = self._with_ids(state), dict.fromkeys(self.column.values(), F.col("rank"))
        self.shared = state is None and len(ranks) > 1 and all(c.seeds is None for c in self.configs.values()) and len({c.graph for c in self.configs.values()}) == 1
        prev = F.coalesce("prev", F.lit(0.0)) if test_start else F.lit(0.0)
        columns = [c for i, rank in ranks.items() for c in (rank.alias(f"rank_{i}"), rank.alias(f"unsent_{i}"), (rank - prev).alias(f"change_{i}"))]
        columns += [F.lit(1.0).alias("flow")] if self.shared else []
        self.first_round = start_round
        due = [r for r in self.active() if test_start and self.configs[r].tests_at(start_round)]
        placed = rows.repartition(self.graph.buckets, "id").select("id", "vertex", *columns)
        self._record(start_round, due, self._write_round(placed, start_round, self.active(), due))
        self._close_runs(start_round)
        self._save_manifest()
        return self

    def _with_ids(self, rows: DataFrame) -> DataFrame:
        """``rows (vertex, ...)`` and the graph's other vertices, with ids; a vertex without links has none."""
        return rows.join(self.graph.vertices.select("id", "vertex"), "vertex", "full")

    @classmethod
    def resume(cls, graph: RankGraph, work_dir: str) -> RankingJob:
        """Continue a job from the last round its manifest records as written."""
        text = fs.read_text(graph.spark, f"{work_dir.rstrip('/')}/manifest.json")
        if text is None:
            raise FileNotFoundError(f"no ranking manifest in {work_dir}")
        doc = json.loads(text)
        configs = {}
        for r, c in doc["configs"].items():
            seeds = tuple(c["seeds"]) if c.get("seeds") is not None else None
            configs[int(r)] = RankConfig(**{**c, "seeds": seeds})
        job = cls(graph, configs, work_dir)
        job.round, job.first_round, job.shared = doc["round"], doc["first_round"], doc.get("shared", False)
        job.kept = {int(k): (path, runs) for k, (path, runs) in doc["kept"].items()}
        for r, o in doc["outcomes"].items():
            out = job.outcomes[int(r)]
            out.stop_round, out.max_change, out.failed = o["stop_round"], o["max_change"], o["failed"]
            out.trace = [tuple(t) for t in o["trace"]]
        return job

    def state(self) -> DataFrame:
        """The last round's rows, in buckets; those of an earlier job are dealt out anew first."""
        if self._table is None:
            path, runs = self.kept[self.round]
            columns = [f"{c} DOUBLE" for c in (*[f"rank_{i}" for i in self._columns(runs)], *self._sent_columns(runs))]
            rows = self._with_ids(self.spark.read.schema(", ".join(["vertex STRING", *columns])).parquet(path))
            self._table = save_in_buckets(rows.repartition(self.graph.buckets, "id"), "id", self.graph.buckets, f"{self._own}/resumed")
        return self.graph.engine.table(self._table)

    def next_round(self) -> DataFrame:
        """The plan of the next round for the active runs."""
        configs = {self.column[r]: self.configs[r] for r in self.active()}
        if self.shared:
            return shared_round_plan(self.state(), self.graph, configs, self.round + 1 - self.first_round)
        return round_plan(self.state(), self.graph, configs, first=self.round == self.first_round)

    def _record(self, k: int, due: list[int], stats: dict) -> None:
        for r in due:
            out, i = self.outcomes[r], self.column[r]
            out.max_change = float(stats[f"max_{i}"] or 0.0)
            out.trace.append((k, out.max_change, stats[f"arg_{i}"]))
            if out.max_change < self.configs[r].tolerance:
                out.stop_round = k

    def _close_runs(self, k: int) -> None:
        """Stop fixed-round runs at their last round; fail the rest at the limit."""
        for r in self.active():
            c = self.configs[r]
            if c.tolerance is None and k >= c.max_rounds:
                self.outcomes[r].stop_round = k
            elif c.tolerance is not None and k >= c.max_rounds:
                self.outcomes[r].failed = True

    def step(self) -> None:
        """Compute, write and test the next round for the active runs."""
        active, k = self.active(), self.round + 1
        due = [r for r in active if self.configs[r].tests_at(k)]
        self._record(k, due, self._write_round(self.next_round(), k, active, due))
        self._close_runs(k)
        self._prune()
        self._save_manifest()

    def run(self) -> dict[int, RunOutcome]:
        while self.active():
            self.step()
        self._drop_table()
        return self.outcomes

    # -- results ---------------------------------------------------------
    def ranks(self, run: int) -> DataFrame:
        """``(vertex, rank)`` of a finished run at its stopping round."""
        out = self.outcomes[run]
        if out.stop_round is None:
            raise ConvergenceError(
                f"ranking run {run} did not converge within {self.configs[run].max_rounds} rounds"
            )
        return self.read_round(out.stop_round, [run]).select("vertex", "rank")

    def all_ranks(self) -> DataFrame:
        """``(run, vertex, rank, rounds)`` for every run that stopped."""
        result = self.spark.createDataFrame([], "run BIGINT, vertex STRING, rank DOUBLE, rounds INT")
        for k in sorted({o.stop_round for o in self.outcomes.values() if o.stop_round is not None}):
            stopped = [r for r, o in self.outcomes.items() if o.stop_round == k]
            result = result.unionByName(self.read_round(k, stopped).withColumn("rounds", F.lit(k)))
        return result


def _continues(spark: SparkSession, work_dir: str, digest: str, config: RankConfig) -> bool:
    """Whether ``work_dir`` holds rounds of the same edges and parameters; only the round limit may differ."""
    text = fs.read_text(spark, f"{work_dir.rstrip('/')}/manifest.json")
    if text is None:
        return False
    doc = json.loads(text)
    wanted = json.loads(json.dumps(asdict(config)))
    saved = doc["configs"].get("0", {})
    return doc.get("edges") == digest and {**saved, "max_rounds": None} == {**wanted, "max_rounds": None}


def converged_job(
    edges: DataFrame,
    config: RankConfig = RankConfig(),
    work_dir: str | None = None,
    mult_col: str | None = None,
    max_links_per_key: int = DEFAULT_MAX_LINKS_PER_KEY,
    resume: bool = False,
) -> RankingJob:
    """The job of :func:`rank_to_convergence`, run to its end as run 0; it still has its last two rounds."""
    spark = edges.sparkSession
    work_dir = work_dir or new_job_dir(spark, "ranking")
    graph = prepare_graph(edges, mult_col=mult_col, max_links_per_key=max_links_per_key)
    if resume and _continues(spark, work_dir, graph.digest, config):
        job = RankingJob.resume(graph, work_dir)
        job.configs[0] = job.outcomes[0].config = config
        job.outcomes[0].failed = job.outcomes[0].failed and job.round >= config.max_rounds
    else:
        job = RankingJob(graph, {0: config}, work_dir).start()
    job.run()
    graph.release()
    return job


def rank_to_convergence(edges: DataFrame, config: RankConfig = RankConfig(), *args, **options) -> tuple[DataFrame, RunOutcome]:
    """Rank every vertex of ``edges`` with one parameter set; options are those of :func:`converged_job`.

    Returns ``(vertex, rank)`` at the stopping round and the run's outcome;
    raises :class:`ConvergenceError` if it does not converge.  With
    ``resume=True`` the job continues from the last round in ``work_dir``, if
    that was written for the same edges and parameters; else it starts afresh.
    A run that reached its round limit goes on under a higher one.
    """
    job = converged_job(edges, config, *args, **options)
    return job.ranks(0), job.outcomes[0]
