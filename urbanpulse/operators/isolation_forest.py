"""Isolation forests (Liu, Ting and Zhou, ICDM 2008), one per group, on Spark.

MLlib has no isolation forest, so it is built from Spark primitives:

* **Every tree draws from all rows.** Each tree sees ``psi = min(max_samples,
  n)`` rows of its group: those with the smallest hashes of row key and tree.
  Where the psi-th smallest hash of n rows lies is known beforehand within
  narrow limits, so each partition drops nearly all rows before the shuffle,
  and a tree's candidates stay few whatever the size of its group. Trees grow
  in parallel, one ``applyInPandas`` group each.
* **Broadcast the forest.** Trees are flat arrays (feature, threshold,
  children, leaf path length), at most ``2 * psi - 1`` nodes each, so the
  broadcast is bounded by groups x trees x nodes, independent of the data.
* **Score with no shuffle.** An Arrow function scores a whole batch at
  once with numpy, from tables of the trees' cells, reading only the group and feature
  columns; a hot sensor or a huge group costs no
  more per row than any other.
* **Offset per group.** The anomaly score is the raw score minus the
  group's exact ``contamination`` quantile of raw scores. Counts by bin
  bracket it, and only the scores in the bracket are ranked.
* **Keep only what can be flagged.** Where just the flagged rows are wanted,
  the scores of the trees' samples tell roughly where the quantile lies. Every
  row is scored, but only those near or below it are stored, and the exact
  quantile is found among them.

Everything is deterministic (hash sampling, key-sorted samples, seeded
generators), so recomputing a lost partition gives the same scores.
"""

from __future__ import annotations

import math
import sys
import zlib
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Iterator, Tuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanpulse.session import stored

EULER_GAMMA = 0.5772156649015329
# Bins in which scores between -1 and 0 are counted to find a quantile.
QUANTILE_BINS = 4096

# The tree-growing and scoring functions run inside Python workers; shipping
# this module's code with them (instead of by import) lets executors run it
# even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def average_path_length(n) -> np.ndarray:
    """Mean path length of an unsuccessful binary-search-tree lookup among
    ``n`` points: 0 for n <= 1, 1 for n = 2, else 2H(n-1) - 2(n-1)/n."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """One isolation tree over the rows of ``x`` as flat arrays: feature (-1
    at leaves), threshold, left, right and the leaf's path length (depth plus
    the expected length below an unsplit leaf)."""
    feature, threshold, left, right, value = [], [], [], [], []

    def new_node():
        feature.append(-1), threshold.append(0.0), left.append(-1), right.append(-1)
        value.append(0.0)
        return len(feature) - 1

    root = new_node()
    stack = [(root, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        size = len(idx)
        if depth >= max_depth or size <= 1:
            value[node] = depth + float(average_path_length([size])[0])
            continue
        part = x[idx]
        lo, hi = part.min(axis=0), part.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            value[node] = depth + float(average_path_length([size])[0])
            continue
        f = int(candidates[rng.integers(len(candidates))])
        t = float(rng.uniform(lo[f], hi[f]))
        if t >= hi[f]:
            t = float(lo[f])
        go_left = part[:, f] <= t
        feature[node], threshold[node] = f, t
        # Children are created side by side: right is always left + 1.
        left_node, right_node = new_node(), new_node()
        left[node], right[node] = left_node, right_node
        stack.append((left_node, idx[go_left], depth + 1))
        stack.append((right_node, idx[~go_left], depth + 1))
    return (np.array(feature, dtype=np.int32), np.array(threshold), np.array(left, dtype=np.int32),
            np.array(right, dtype=np.int32), np.array(value))


_TREE_SCHEMA = T.StructType([
    T.StructField("group", T.StringType()), T.StructField("tree", T.IntegerType()),
    T.StructField("psi", T.IntegerType()), T.StructField("feature", T.ArrayType(T.IntegerType())),
    T.StructField("threshold", T.ArrayType(T.DoubleType())),
    T.StructField("left", T.ArrayType(T.IntegerType())),
    T.StructField("right", T.ArrayType(T.IntegerType())),
    T.StructField("value", T.ArrayType(T.DoubleType())),
    T.StructField("sample", T.ArrayType(T.DoubleType())),
])


class CellTables:
    """The trees of a forest with one or two features as tables.

    The thresholds of a tree cut the plane into cells, in each of which all rows
    take the same path. A row's path lengths are looked up by its rank among the
    forest's thresholds of each feature, which costs a small part of a walk
    through every tree and gives the same numbers.
    """

    def __init__(self, forest: GroupForest):
        trees, width = forest.feature.shape
        self.edges, self.places = [], []
        # The thresholds of a node's tree and feature that lie below its own.
        cut = np.zeros((trees, width), dtype=np.int64)
        for f in range(2):
            tree, node = np.nonzero(forest.feature == f)
            edges, rank = np.unique(forest.threshold[tree, node], return_inverse=True)
            places = np.zeros((len(edges) + 1, trees), dtype=np.int32)
            places[rank + 1, tree] = 1
            places = np.cumsum(places, axis=0, dtype=np.int32)
            cut[tree, node] = places[rank, tree]
            self.edges.append(edges)
            self.places.append(places)
        tall, wide = (places[-1].astype(np.int64) + 1 for places in self.places)
        starts = np.concatenate([[0], np.cumsum(tall * wide)])
        self.places[0] = (self.places[0] * wide + starts[:-1]).astype(np.int32)
        self.places[1] = self.places[1].astype(np.min_scalar_type(width))

        # The cells of each node, as (first, end) for each feature; children follow
        # their parent.
        bounds = np.zeros((trees, width, 2, 2), dtype=np.int64)
        bounds[:, 0, 0, 1], bounds[:, 0, 1, 1] = tall, wide
        for node in range(width):
            tree = np.flatnonzero(forest.feature[:, node] >= 0)
            f, left = forest.feature[tree, node], forest.left[tree, node]
            bounds[tree, left] = bounds[tree, left + 1] = bounds[tree, node]
            bounds[tree, left, f, 1] = bounds[tree, left + 1, f, 0] = cut[tree, node] + 1
        self.lengths, codes = np.unique(forest.value, return_inverse=True)
        codes = codes.reshape(trees, width)
        self.cells = np.zeros(starts[-1], dtype=np.min_scalar_type(len(self.lengths)))
        for tree in range(trees):
            table = self.cells[starts[tree]:starts[tree + 1]].reshape(tall[tree], wide[tree])
            for node in np.flatnonzero(forest.feature[tree] < 0):
                (top, bottom), (first, end) = bounds[tree, node]
                table[top:bottom, first:end] = codes[tree, node]

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """As :meth:`GroupForest.path_lengths`."""
        x = np.where(np.isnan(x), -np.inf, x)    # never above a threshold
        ranks = [np.searchsorted(edges, x[:, f]) if f < x.shape[1] else np.zeros(len(x), dtype=np.int64)
                 for f, edges in enumerate(self.edges)]
        out = np.empty(len(x))
        for start in range(0, len(x), 2048):
            part = slice(start, start + 2048)
            cells = np.add(self.places[0][ranks[0][part]], self.places[1][ranks[1][part]], dtype=np.intp)
            out[part] = self.lengths[self.cells[cells]].mean(axis=1)
        return out


@dataclass
class GroupForest:
    psi: int
    max_depth: int
    feature: np.ndarray    # (trees, nodes); -1 marks a leaf or padding
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    @cached_property
    def cell_tables(self) -> CellTables:
        return CellTables(self)

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length over all trees for each row of ``x``.

        All trees are walked at once on flattened node arrays; each level
        only touches the (row, tree) pairs still at an inner node.
        """
        trees, width = self.feature.shape
        n, dims = x.shape
        base = (np.arange(trees) * width)[:, None]
        feature = self.feature.ravel()
        threshold = self.threshold.ravel()
        left = (self.left + base).ravel()
        value = self.value.ravel()
        node = np.tile(np.arange(trees) * width, n)
        row_offset = np.repeat(np.arange(n) * dims, trees)
        flat_x = x.ravel()
        active = np.flatnonzero(feature[node] >= 0)
        while active.size:
            at = node[active]
            go_right = flat_x[row_offset[active] + feature[at]] > threshold[at]
            nxt = left[at] + go_right
            node[active] = nxt
            active = active[feature[nxt] >= 0]
        return value[node].reshape(n, trees).mean(axis=1)

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        """Negated anomaly score of the original paper: -2^(-E[h]/c(psi)),
        lower is more anomalous. With more features than cell tables hold, the
        trees are walked, once for repeated feature rows."""
        norm = float(average_path_length([self.psi])[0]) or 1.0
        if x.shape[1] <= 2:
            return -np.power(2.0, -self.cell_tables.path_lengths(x) / norm)
        distinct, back = np.unique(x, axis=0, return_inverse=True)
        scores = -np.power(2.0, -self.path_lengths(distinct) / norm)
        return scores[back.reshape(-1)]


@dataclass
class IsolationForestModel:
    group_col: str
    feature_cols: list[str]
    forests: dict[str, GroupForest]
    # The rows that each group's trees were grown from.
    samples: dict[str, np.ndarray] = field(default_factory=dict)
    # How many rows each group had.
    sizes: dict[str, int] = field(default_factory=dict)

    def likely_low(self, group: str, share: float) -> float:
        """A raw score that most likely more than ``share`` of the group's rows do
        not exceed, and not many more."""
        sample = self.samples.get(group)
        if sample is None:
            return math.inf
        margin = 6.0 * math.sqrt(share / len(sample)) + 10.0 / len(sample)
        return float(np.quantile(self.forests[group].raw_scores(sample), min(share + margin, 1.0), method="higher"))


def _sample_limit(n: int, psi: int) -> float:
    """The share of all hashes that holds the ``psi`` smallest of ``n`` (by ten
    standard deviations)."""
    return min(1.0, (psi + 10.0 * math.sqrt(psi) + 100.0) / n)


def _draws(keys: np.ndarray, limit: np.ndarray, n_trees: int) -> Iterator[Tuple[np.ndarray, np.ndarray]]:
    """For each tree, which rows' hashes lie within their limit, and these hashes."""
    # Nearly all hashes are above every limit, which whole numbers tell.
    highest = np.uint64(min(int(limit.max(initial=0.0) * 2**64) + 2**11, 2**64 - 1))
    mixed, high = np.empty_like(keys), np.empty_like(keys)
    for tree in range(n_trees):
        np.bitwise_xor(keys, np.uint64(tree + 1), out=mixed)
        np.multiply(mixed, np.uint64(0x9E3779B97F4A7C15), out=mixed)
        np.right_shift(mixed, np.uint64(32), out=high)
        np.bitwise_xor(mixed, high, out=mixed)
        np.multiply(mixed, np.uint64(0xD6E8FEB86659FD93), out=mixed)
        near = np.flatnonzero(mixed <= highest)
        unit = (mixed[near] >> np.uint64(11)) / float(1 << 53)
        within = unit < limit[near]
        yield near[within], unit[within]


def tree_samples(df: DataFrame, group_col: str, feature_cols: list[str], key_cols: list[str],
                 limits: dict[str, float], n_trees: int, seed: int) -> DataFrame:
    """Candidates (group, tree, hash, features) of each tree's sample: the rows
    of ``df`` whose hash for the tree is within the group's limit."""
    rows = df.where(F.col(group_col).isin(list(limits))).select(
        F.col(group_col).cast("string").alias("group"),
        *[F.col(c).cast("double").alias(c) for c in feature_cols],
        looked_up(limits, group_col).alias("limit"), F.xxhash64(*key_cols, F.lit(seed)).alias("hash"))

    def drawn(hashes: pa.Array, limit: pa.Array) -> pa.Array:
        found = np.zeros(len(hashes), dtype=bool)
        for near, _ in _draws(hashes.to_numpy().view(np.uint64), limit.to_numpy(), n_trees):
            found[near] = True
        return pa.array(found)

    def deal(batches):
        for batch in batches:
            limit, keys = (c.to_numpy() for c in batch.columns[-2:])
            near, hashes = zip(*_draws(keys.view(np.uint64), limit, n_trees))
            part = batch.take(pa.array(np.concatenate(near)))
            trees = np.repeat(np.arange(n_trees, dtype=np.int32), [len(n) for n in near])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(trees), pa.array(np.concatenate(hashes)), *part.columns[1:-2]],
                names=["group", "tree", "hash", *feature_cols])

    schema = ["group string", "tree int", "hash double", *[f"`{c}` double" for c in feature_cols]]
    # Most rows are in no sample: only their hashes are sent to Python.
    return rows.where(F.arrow_udf(drawn, T.BooleanType())("hash", "limit")).mapInArrow(deal, ", ".join(schema))


def fit(df: DataFrame, group_col: str, feature_cols: list[str], key_cols: list[str],
        n_trees: int = 100, max_samples: int = 256, seed: int = 42,
        min_rows: int = 10) -> IsolationForestModel:
    """Fit one forest per value of ``group_col`` with at least ``min_rows``
    rows. ``key_cols`` identify a row (used for the seeded samples)."""
    spark = df.sparkSession
    counts = {r[0]: r[1] for r in df.groupBy(group_col).count().collect() if r[0] is not None}
    modelled = {g: n for g, n in counts.items() if n >= min_rows}
    if not modelled:
        return IsolationForestModel(group_col, feature_cols, {})

    psis = {g: min(max_samples, n) for g, n in modelled.items()}
    sample = tree_samples(df, group_col, feature_cols, key_cols,
                          {g: _sample_limit(n, psis[g]) for g, n in modelled.items()}, n_trees, seed)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        group, tree = pdf["group"].iloc[0], int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values(["hash", *feature_cols], kind="mergesort").head(psis[group])
        x = pdf[feature_cols].to_numpy(dtype=float)
        depth = int(math.ceil(math.log2(max(len(x), 2))))
        rng = np.random.default_rng([seed, zlib.crc32(group.encode("utf-8")), tree])
        arrays = [a.tolist() for a in grow_tree(x, rng, depth)]
        return pd.DataFrame([(group, tree, len(x), *arrays, x.ravel().tolist())], columns=[f.name for f in _TREE_SCHEMA.fields])

    trees = sample.groupBy("group", "tree").applyInPandas(grow, schema=_TREE_SCHEMA).collect()
    forests, samples = {}, {}
    for group in {t["group"] for t in trees}:
        rows = sorted((t for t in trees if t["group"] == group), key=lambda t: t["tree"])
        width = max(len(t["feature"]) for t in rows)

        def pad(name, fill, dtype):
            return np.array([list(t[name]) + [fill] * (width - len(t[name])) for t in rows],
                            dtype=dtype)

        psi = rows[0]["psi"]
        forests[group] = GroupForest(
            psi=psi, max_depth=int(math.ceil(math.log2(max(psi, 2)))),
            feature=pad("feature", -1, np.int32), threshold=pad("threshold", 0.0, float),
            left=pad("left", 0, np.int64), right=pad("right", 0, np.int64),
            value=pad("value", 0.0, float))
        samples[group] = np.concatenate([t["sample"] for t in rows]).reshape(-1, len(feature_cols))
    return IsolationForestModel(group_col, feature_cols, forests, samples, modelled)


# Largest set of trees broadcast at once. Forests beyond it (very many
# groups) are scored in several map-only passes, each over its own groups.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def _forest_bytes(forest: GroupForest) -> int:
    return sum(a.nbytes for a in (forest.feature, forest.threshold, forest.left, forest.right,
                                  forest.value))


def _chunks(forests: dict[str, GroupForest], limit: int) -> list[dict[str, GroupForest]]:
    chunks, current, size = [], {}, 0
    for group in sorted(forests):
        need = _forest_bytes(forests[group])
        if current and size + need > limit:
            chunks.append(current)
            current, size = {}, 0
        current[group] = forests[group]
        size += need
    if current:
        chunks.append(current)
    return chunks


def _score_pass(spark: SparkSession, df: DataFrame, forests: dict[str, GroupForest],
                group_col: str, features: list[str], output: str) -> DataFrame:
    """``df`` with the raw score of each row as ``output``. Only the group and
    feature columns are sent to Python."""
    shared = spark.sparkContext.broadcast({g: asdict(f) for g, f in forests.items()})

    def score(batches: Iterator[Tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        import pyarrow.compute as pc

        local = {g: GroupForest(**arrays) for g, arrays in shared.value.items()}
        for groups, *values in batches:
            result = np.full(len(groups), np.nan)
            if len(groups):
                x = np.column_stack([v.to_numpy(zero_copy_only=False) for v in values]).astype(float)
                for group, forest in local.items():
                    mask = pc.fill_null(pc.equal(groups, group), False).to_numpy(
                        zero_copy_only=False)
                    if mask.any():
                        result[mask] = forest.raw_scores(x[mask])
            yield pa.array(result, type=pa.float64(), mask=np.isnan(result))

    # Marked so that a later filter on the score does not compute it once more.
    scored = F.arrow_udf(score, T.DoubleType()).asNondeterministic()
    return df.withColumn(output, scored(group_col, *features))


def raw_scores(spark: SparkSession, df: DataFrame, model: IsolationForestModel,
               output: str = "raw_score",
               broadcast_limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` with the raw score of every row (null for unmodelled groups).

    The trees are broadcast and each Arrow batch is scored group by group
    with vectorised numpy, without a shuffle. When the forests together
    exceed ``broadcast_limit``, they are split into chunks under the limit
    and every chunk scores only its own groups' rows in a separate pass.
    """
    group_col, features = model.group_col, model.feature_cols
    chunks = _chunks(model.forests, broadcast_limit)
    if len(chunks) <= 1:
        scored = _score_pass(spark, df, chunks[0] if chunks else {}, group_col, features, output)
    else:
        modelled = list(model.forests)
        passes = [_score_pass(spark, df.where(F.col(group_col).isin(list(chunk))), chunk,
                              group_col, features, output) for chunk in chunks]
        rest = df.where(~F.col(group_col).isin(modelled) | F.col(group_col).isNull()) \
            .withColumn(output, F.lit(None).cast("double"))
        scored = rest
        for part in passes:
            scored = scored.unionByName(part)
    return scored


def looked_up(values: dict[str, float], group_col: str) -> Column:
    """Each row's value by its group, or null; a literal map, since there is one
    entry for each fitted forest."""
    if not values:
        return F.lit(None).cast("double")
    entries = [F.lit(x) for item in values.items() for x in item]
    return F.try_element_at(F.create_map(*entries), F.col(group_col))


def offsets(raw: DataFrame, group_col: str, contamination: float = 0.005,
            raw_col: str = "raw_score", totals: dict[str, int] | None = None) -> dict[str, float]:
    """Each group's exact ``contamination`` quantile of the raw scores in
    ``raw``, interpolated between neighbouring ranks. With ``totals``, the rows of
    each group, ``raw`` need only hold the lowest scores, up to those ranks.

    Counts by narrow bins of the score tell where the two ranks lie; only the
    distinct scores of those bins are ranked."""
    raw = raw.where(F.col(raw_col).isNotNull() & F.col(group_col).isNotNull()).select(
        F.col(group_col).alias("group"), F.col(raw_col).alias("raw"),
        F.floor(F.col(raw_col) * QUANTILE_BINS).alias("bin"))
    group = Window.partitionBy("group")
    place = (F.col("total") - 1) * F.lit(contamination)
    counted = raw.groupBy("group", "bin").agg(F.count(F.lit(1)).alias("n")).select(
        "group", "bin", (F.sum("n").over(group) if totals is None else looked_up(totals, "group")).alias("total"),
        F.sum("n").over(group.orderBy("bin")).alias("upto"), "n")
    held = {r["group"]: r for r in counted.where(
        (F.col("upto") > F.floor(place)) & (F.col("upto") - F.col("n") <= F.ceil(place)))
        .groupBy("group").agg(F.min("bin").alias("low"), F.max("bin").alias("high"), F.max("total").alias("n"),
                              F.min(F.col("upto") - F.col("n")).alias("before")).collect()}
    low, high, before, total = (looked_up({g: float(r[c]) for g, r in held.items()}, "group")
                                for c in ("low", "high", "before", "n"))
    place = (total - 1) * F.lit(contamination)
    upto = F.sum("n").over(group.orderBy("raw")) + before
    inside = (raw.where(F.col("bin").between(low, high)).groupBy("group", "raw")
              .agg(F.count(F.lit(1)).alias("n")).select("group", "raw", upto.alias("upto"), place.alias("place")))
    at_rank = inside.groupBy("group").agg(*[
        F.min(F.when(F.col("upto") > rank("place"), F.col("raw"))).alias(name)
        for name, rank in (("value", F.floor), ("above", F.ceil))]).collect()
    out = {}
    for row in at_rank:
        part = (held[row["group"]]["n"] - 1) * contamination
        out[row["group"]] = row["value"] + (row["above"] - row["value"]) * (part - math.floor(part))
    return out


def lowest_scores(spark: SparkSession, df: DataFrame, model: IsolationForestModel,
                  contamination: float = 0.005) -> tuple[DataFrame, dict[str, float]]:
    """The rows of ``df`` with the lowest raw scores of their group, at least all
    below its ``contamination`` quantile, and these quantiles. ``df`` has the rows
    that ``model`` was fitted on. Every row is scored, once; those far above the
    quantile are not stored."""
    group_col, totals = model.group_col, model.sizes

    def up_to(limits: dict[str, float], rows: DataFrame) -> DataFrame:
        return stored(raw_scores(spark, rows, model).where(
            F.col("raw_score") <= looked_up(limits, group_col)), "lowest_scores")

    low = up_to({g: model.likely_low(g, contamination) for g in totals}, df)
    held = {r[0]: r[1] for r in low.groupBy(group_col).count().collect()}
    # Groups of which too little was kept are scored again and kept whole.
    short = [g for g, n in totals.items() if held.get(g, 0) <= math.ceil((n - 1) * contamination)]
    if short:
        again = F.col(group_col).isin(short)
        low = low.where(~again).unionByName(up_to({g: math.inf for g in short}, df.where(again)))
    return low, offsets(low, group_col, contamination, totals=totals)


def flagged(spark: SparkSession, df: DataFrame, model: IsolationForestModel,
            contamination: float = 0.005, score_col: str = "anomaly_score",
            flag_col: str = "is_anomaly", digits: int = 4) -> DataFrame:
    """The rows that :func:`score` flags, with the same columns. ``df`` has the rows
    that ``model`` was fitted on."""
    low, limits = lowest_scores(spark, df, model, contamination)
    return _flag(low, limits, model.group_col, score_col, flag_col, digits).where(F.col(flag_col) == "Yes")


def _flag(raw: DataFrame, limits: dict[str, float], group_col: str, score_col: str, flag_col: str,
          digits: int) -> DataFrame:
    centred = raw.withColumn("_score", F.col("raw_score") - looked_up(limits, group_col))
    return centred.withColumn(score_col, F.bround("_score", digits)) \
        .withColumn(flag_col, F.when(F.col("_score") < 0, "Yes").otherwise("No")) \
        .drop("raw_score", "_score")


def score(spark: SparkSession, df: DataFrame, model: IsolationForestModel,
          contamination: float = 0.005, score_col: str = "anomaly_score",
          flag_col: str = "is_anomaly", digits: int = 4,
          materialize: bool = True) -> DataFrame:
    """Anomaly score (raw score minus the group's ``contamination`` quantile,
    rounded to ``digits``) and a Yes/No flag (score below 0, before rounding)
    for every row. Rows of unmodelled groups get a null score and 'No'.

    The trees are walked once per row: with ``materialize`` the raw scores
    are stored, and both the per-group quantiles and the final scores
    read them back instead of scoring again.
    """
    group_col = model.group_col
    raw = raw_scores(spark, df, model)
    if materialize:
        raw = stored(raw, "anomaly_scores")
    return _flag(raw, offsets(raw, group_col, contamination), group_col, score_col, flag_col, digits)
