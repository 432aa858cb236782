"""Growing the trees of a regression forest level by level.

Predictors are cut into bins once, and the binned rows are packed into large
blocks.  For each level, every block adds up the labels that arrive at each
node by predictor and bin; these sums are merged over the blocks, and each
node takes the split that lowers the variance of its labels most.  Only sums
are shuffled, and how many there are depends on the forest and the number of
blocks, not on the rows.  Where all rows fit into one block there is nothing to
merge, and each task grows whole trees in the same way.

A tree sees a row as often as a Poisson draw with mean 1 says.  Draws follow
from the seed, so they are repeated for each level rather than stored.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcast.sources.sinks import stored_once

ROWS_PER_BLOCK = 4_000_000  # a binned row takes two bytes per predictor and eight for its label
SLICE = 1 << 16  # rows that are followed through a tree at once; they should fit into a core's cache
NODES_PER_PART = 256  # nodes whose sums are merged together
JOINT_CELLS = 1 << 14  # predictors are counted together while their bins make no more cells than this
NOISE = 1e-10  # a smaller gain, as a share of the labels' mean square, is rounding

# How often a tree sees a row, by a random number of 16 bits.
_TIMES = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 9)])) * 65536, np.arange(65536), "right").astype(np.uint8)

_SUMS = "tree int, part int, block int, totals binary, counts binary, sums binary"
_SPLITS = "tree int, node int, rows double, total double, squares double, feature int, bin int, gain double"
_NODES = "tree int, node long, rows double, total double, squares double, feature int, bin int, gain double, left long"


def bin_edges(rows: DataFrame, predictors: list[str], max_bins: int) -> list[np.ndarray]:
    """For each predictor, the ascending thresholds between its bins.

    Up to ``max_bins`` different values get a bin each; more are cut at their quantiles.
    """
    values = rows.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(predictors)])
    shares = [i / max_bins for i in range(1, max_bins)]
    found = values.agg(
        *[F.approx_count_distinct(c).alias(f"n_{c}") for c in values.columns],
        *[F.percentile_approx(c, shares, 10_000).alias(c) for c in values.columns],
    ).first()
    # The number is an estimate, so the values are counted where it is near the limit or below.
    few = [c for c in values.columns if found[f"n_{c}"] <= 2 * max_bins]
    listed = values.agg(F.count("*"), *[F.collect_set(c).alias(c) for c in few]).first().asDict()
    edges = []
    for c in values.columns:
        known = np.unique(listed.get(c, []))
        if c in few and len(known) <= max_bins:
            edges.append((known[1:] + known[:-1]) / 2)
        else:
            edges.append(np.unique(found[c]))
    return edges


def _binned(edges: list[np.ndarray]):
    """Put the rows of each batch into bins, which are numbered through over all predictors."""
    starts = _starts(edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(edges))
            bins = np.stack([np.searchsorted(e, x[:, i]) + starts[i] for i, e in enumerate(edges)]).astype(np.uint16)
            columns = [pa.array([part.tobytes()], pa.binary()) for part in (bins, batch.column("y").to_numpy())]
            yield pa.RecordBatch.from_arrays(columns, ["x", "y"])

    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the binned rows of a partition into one block."""
    bins, labels = [], []
    for row in (row for batch in batches for row in batch.to_pylist()):
        labels.append(np.frombuffer(row["y"]))
        bins.append(np.frombuffer(row["x"], np.uint16).reshape(-1, len(labels[-1])))
    if not bins:
        return
    x, y = np.concatenate(bins, axis=1), np.concatenate(labels)
    words = np.zeros((len(y), -(-len(x) // 4)), "<u8")  # four bins each, to sort by fewer keys
    words.view("<u2")[:, : len(x)] = x.T
    order = np.lexsort((*words.T, y))  # the order in which rows arrive must not change the forest
    columns = [pa.array([TaskContext.get().partitionId()], pa.int32())]
    columns += [pa.array([part.tobytes()], pa.binary()) for part in (x[:, order], y[order])]
    yield pa.RecordBatch.from_arrays(columns, ["block", "x", "y"])


def _starts(edges: list[np.ndarray]) -> np.ndarray:
    return np.cumsum([0, *[len(e) + 1 for e in edges]])


def _drawn(x: np.ndarray, y: np.ndarray, tree: int, block: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The rows of a block that a tree sees, slice by slice: their bins, how often each is seen, and labels."""
    draws = np.random.Generator(np.random.SFC64([seed % 2**63, tree, block]))
    for at in range(0, len(y), SLICE):
        times = _TIMES.take(draws.integers(0, 65536, min(SLICE, len(y) - at), np.uint16))
        rows = np.flatnonzero(times != 0)
        weight = times.take(rows).astype(float)
        rows += at
        yield np.stack([c.take(rows) for c in x]), weight, y.take(rows)


def _follow(x: np.ndarray, at: np.ndarray, tree: dict[str, np.ndarray], steps: int) -> np.ndarray:
    """The nodes that rows reach from the nodes ``at`` in so many steps; a leaf keeps its rows."""
    bins, row, first = x.ravel(), np.arange(x.shape[1]), tree["feature"] * x.shape[1]
    for _ in range(steps):
        place = first.take(at)
        place += row
        right = bins.take(place) > tree["bin"].take(at)
        at = tree["left"].take(at)
        at += right
    return at


def _node_totals(nodes: int, node: np.ndarray, weight: np.ndarray, label: np.ndarray) -> np.ndarray:
    """For each node, the number of its rows and the sums of their labels and squared labels."""
    amount = weight * label
    return np.stack([np.bincount(node, values, nodes) for values in (weight, amount, amount * label)], axis=1)


class _Cells:
    """Counts and sums of the labels that arrive at some nodes, by predictor and bin.

    Where there are few nodes, some predictors are counted together, by all
    combinations of their bins, so that rows are added up fewer times.
    """

    def __init__(self, nodes: int, starts: np.ndarray):
        self.nodes, self.starts, self.widths = nodes, starts, np.diff(starts)
        self.joint: list[list[int]] = []
        for i in np.argsort(-self.widths, kind="stable"):
            fitting = [j for j in self.joint if nodes * self.widths[[*j, i]].prod() <= JOINT_CELLS]
            if fitting:
                fitting[0].append(i)
            else:
                self.joint.append([i])
        self.found = [np.zeros((2, nodes * self.widths[j].prod())) for j in self.joint]

    def add(self, x: np.ndarray, node: np.ndarray, weight: np.ndarray, label: np.ndarray) -> None:
        amount = weight * label
        for joint, sums in zip(self.joint, self.found):
            key = node
            for i in joint:
                key = key * self.widths[i]
                key -= self.starts[i]
                key += x[i]
            for total, values in zip(sums, (weight, amount)):
                if len(total) > 4 * len(key):
                    np.add.at(total, key, values)
                else:
                    total += np.bincount(key, values, len(total))

    def by_node(self) -> np.ndarray:
        """The counts of each node, and its sums."""
        cells = np.zeros((2, self.nodes, self.starts[-1]))
        for joint, sums in zip(self.joint, self.found):
            sums = sums.reshape(2, self.nodes, *self.widths[joint])
            for axis, i in enumerate(joint, 2):
                others = tuple(a for a in range(2, sums.ndim) if a != axis)
                cells[:, :, self.starts[i] : self.starts[i + 1]] = sums.sum(axis=others)
        return cells


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    for batch in batches:
        for row in batch.to_pylist():
            y = np.frombuffer(row["y"])
            yield np.frombuffer(row["x"], np.uint16).reshape(-1, len(y)), y, row["block"], row["group"]


def _level_sums(trees: list[dict[str, np.ndarray]], depth: int, starts: np.ndarray, groups: int, seed: int):
    """Sums of one block for the nodes of one level; without ``starts``, of whole nodes alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y, block, group in _blocks(batches):
            for number in range(group, len(trees), groups):
                if trees[number]["open"]:
                    yield one_tree(x, y, number, block)

    def one_tree(x: np.ndarray, y: np.ndarray, number: int, block: int) -> pa.RecordBatch:
        tree = trees[number]
        nodes, first = tree["open"], len(tree["left"]) - tree["open"]
        totals, found = np.zeros((nodes, 3)), _Cells(nodes, starts)
        for bins, weight, label in _drawn(x, y, number, block, seed):
            node = _follow(bins, np.zeros(len(label), np.int64), tree, depth)
            bins, node, weight, label = _still_open(bins, node - first, weight, label)
            totals += _node_totals(nodes, node, weight, label)
            found.add(bins, node, weight, label)
        counts, sums = found.by_node()
        cuts = range(0, nodes, NODES_PER_PART)
        cells = ((totals, float), (counts, np.float32 if counts.max(initial=0) < 2**24 else float), (sums, float))
        packed = [pa.array([np.ascontiguousarray(c[k : k + NODES_PER_PART], kind).tobytes() for k in cuts], pa.binary()) for c, kind in cells]
        keys = [pa.array(c, pa.int32()) for c in ([number] * len(cuts), range(len(cuts)), [block] * len(cuts))]
        return pa.RecordBatch.from_arrays([*keys, *packed], ["tree", "part", "block", "totals", "counts", "sums"])

    return run


def _still_open(x: np.ndarray, node: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Leave out the rows of finished leaves, which have a negative ``node``."""
    return _only(np.flatnonzero(node >= 0), x, node, *columns)


def _only(here: np.ndarray, x: np.ndarray, node: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The rows at the places ``here``."""
    if len(here) == len(node):
        return x, node, *columns
    return np.stack([c.take(here) for c in x]), node.take(here), *[c.take(here) for c in columns]


def _choose_splits(totals: np.ndarray, counts: np.ndarray, sums: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Choose the split of each node."""
    n, total, squares = totals.T
    best, feature, cut = np.zeros(len(n)), np.full(len(n), -1), np.zeros(len(n), np.int64)
    with np.errstate(divide="ignore", invalid="ignore"):
        for i in range(len(starts) - 1):
            low, high = starts[i], starts[i + 1] - 1
            if low == high:
                continue
            left, amount = counts[:, low:high].cumsum(1), sums[:, low:high].cumsum(1)
            right, rest = n[:, None] - left, total[:, None] - amount
            gain = (amount**2 / left + rest**2 / right - (total**2 / n)[:, None]) / n[:, None]
            gain = np.where((left > 0) & (right > 0), gain, 0.0)
            at = gain.argmax(1)
            gain = gain[np.arange(len(n)), at]
            better = gain > np.maximum(best, NOISE * squares / n)
            best[better], feature[better], cut[better] = gain[better], i, at[better]
    return {"rows": n, "total": total, "squares": squares, "feature": feature.astype(np.int32), "bin": cut.astype(np.int32), "gain": best}


def _best_splits(table: pa.Table, starts: np.ndarray) -> pa.Table:
    """Merge the sums of all blocks for one part of a tree's nodes, and choose the split of each node."""
    width = int(starts[-1])
    totals = counts = sums = 0.0
    for row in sorted(table.to_pylist(), key=lambda r: r["block"]):
        total = np.frombuffer(row["totals"]).reshape(-1, 3)
        kind = np.float32 if len(row["counts"]) < len(row["sums"]) else float
        totals = totals + total
        counts = counts + np.frombuffer(row["counts"], kind).reshape(len(total), width).astype(float)
        sums = sums + np.frombuffer(row["sums"]).reshape(len(total), width)
    tree, part = table.column("tree")[0].as_py(), table.column("part")[0].as_py()
    node = np.arange(len(totals), dtype=np.int32) + np.int32(part * NODES_PER_PART)
    return pa.table({"tree": np.full(len(node), tree, np.int32), "node": node, **_choose_splits(totals, counts, sums, starts)})


def _split_group(starts: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        return _best_splits(table, starts)

    return run


def _root() -> dict[str, np.ndarray]:
    """A tree of one open node."""
    return {"feature": np.zeros(1, np.int64), "bin": np.full(1, 1 << 16, np.int32), "left": np.zeros(1, np.int64), "open": 1}


def _extend(tree: dict[str, np.ndarray], feature: np.ndarray, cut: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split the open nodes of a tree; return their numbers and those of their left children."""
    end = len(tree["left"])
    ids, left = np.arange(end - tree["open"], end), np.full(tree["open"], -1)
    split = np.flatnonzero(feature >= 0)
    left[split] = end + 2 * np.arange(len(split))
    tree["feature"][ids[split]] = feature[split]
    tree["bin"][ids[split]] = cut[split] + starts[feature[split]]
    tree["left"][ids[split]] = left[split]
    tree["open"] = 2 * len(split)
    new = np.arange(end, end + tree["open"])
    for name, fresh in (("feature", np.zeros_like(new)), ("bin", np.full(len(new), 1 << 16, np.int32)), ("left", new)):
        tree[name] = np.append(tree[name], fresh)
    return ids, left


def _level_cells(slices: list[tuple], totals: np.ndarray, starts: np.ndarray, parents: np.ndarray | None) -> np.ndarray:
    """Counts and sums of all open nodes by bin, given those of their ``parents``.

    Two siblings share out the rows of their parent, so only the one with fewer
    rows is added up; the other has what is left.
    """
    if parents is None:
        found = _Cells(len(totals), starts)
        for part in slices:
            found.add(*part)
        return found.by_node()
    pair = np.arange(len(totals) // 2)
    fewer = 2 * pair + (totals[1::2, 0] < totals[::2, 0])
    place = np.full(len(totals), -1)
    place[fewer] = pair
    found = _Cells(len(pair), starts)
    for bins, node, weight, label in slices:
        found.add(*_still_open(bins, place.take(node), weight, label))
    cells = np.empty((2, len(totals), parents.shape[2]))
    cells[:, fewer] = found.by_node()
    cells[:, fewer ^ 1] = parents - cells[:, fewer]
    return cells


def _whole_trees(num_trees: int, max_depth: int, starts: np.ndarray, groups: int, seed: int):
    """Grow trees from the only block there is; rows remember the node they are in."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x, y, block, group in _blocks(batches):
            for number in range(group, num_trees, groups):
                yield from one_tree(x, y, number, block)

    def one_tree(x: np.ndarray, y: np.ndarray, number: int, block: int) -> Iterator[pa.RecordBatch]:
        tree, cells = _root(), None
        slices = [(bins, np.zeros(len(label), np.int64), weight, label) for bins, weight, label in _drawn(x, y, number, block, seed)]
        for depth in range(max_depth + 1):
            totals = sum(_node_totals(tree["open"], *part[1:]) for part in slices)
            if depth < max_depth:
                used, cells = starts, _level_cells(slices, totals, starts, cells)
            else:  # nothing is split any more
                used, cells = starts[:1], np.zeros((2, len(totals), 0))
            splits = _choose_splits(totals, *cells, used)
            first = len(tree["left"]) - tree["open"]
            ids, left = _extend(tree, splits["feature"], splits["bin"], starts)
            columns = {"tree": np.full(len(ids), number, np.int32), "node": ids, **splits, "left": left}
            yield pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})
            if not tree["open"]:
                return
            cells, end = cells[:, left >= 0], first + len(ids)
            level = {name: tree[name][first:end] for name in ("feature", "bin", "left")}
            for i, (bins, node, weight, label) in enumerate(slices):
                bins, node, weight, label = _only(np.flatnonzero((left >= 0).take(node)), bins, node, weight, label)
                slices[i] = bins, _follow(bins, node, level, 1) - end, weight, label

    return run


def grow_trees(rows: DataFrame, edges: list[np.ndarray], num_trees: int, max_depth: int, seed: int) -> pa.Table:
    """Grow a forest on ``rows(x array<double>, y double)`` and return its nodes.

    Nodes of a tree are numbered from 0, its root, and children follow their
    parents.  ``left`` is the left child, the right one comes next; a leaf has -1.
    """
    slots = rows.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    binned = rows.mapInArrow(_binned(edges), "x binary, y binary")
    blocks = stored_once(binned.repartition(n_blocks).mapInArrow(_packed, "block int, x binary, y binary"))
    # Tasks share out the trees as well as the blocks, so that few rows keep all slots busy too.
    groups = min(num_trees, -(-2 * slots // n_blocks))
    tasks = reduce(DataFrame.union, [blocks.withColumn("group", F.lit(g)) for g in range(groups)])

    starts = _starts(edges)
    if n_blocks == 1:
        nodes = tasks.mapInArrow(_whole_trees(num_trees, max_depth, starts, groups, seed), _NODES).toArrow()
    else:
        nodes = _grow_by_level(tasks, num_trees, max_depth, starts, groups, seed)
    # The threshold after the last bin of a predictor is never taken.
    feature, cut = nodes.column("feature").to_numpy(), nodes.column("bin").to_numpy()
    threshold = np.concatenate([np.append(e, np.inf) for e in edges])[cut + starts[np.maximum(feature, 0)]]
    return nodes.append_column("threshold", pa.array(threshold)).combine_chunks()


def _grow_by_level(tasks: DataFrame, num_trees: int, max_depth: int, starts: np.ndarray, groups: int, seed: int) -> pa.Table:
    """Grow all trees at once, merging the sums of the blocks for each level."""
    trees = [_root() for _ in range(num_trees)]
    levels = []
    for depth in range(max_depth + 1):
        used = starts if depth < max_depth else starts[:1]
        sums = tasks.mapInArrow(_level_sums(trees, depth, used, groups, seed), _SUMS)
        level = sums.groupBy("tree", "part").applyInArrow(_split_group(used), _SPLITS).toArrow()
        level = level.sort_by([("tree", "ascending"), ("node", "ascending")])
        of_tree, feature, cut = (level.column(c).to_numpy() for c in ("tree", "feature", "bin"))
        bounds = np.searchsorted(of_tree, np.arange(num_trees + 1))
        grown = [_extend(tree, feature[low:high], cut[low:high], starts) for tree, low, high in zip(trees, bounds, bounds[1:]) if low < high]
        ids, left = (np.concatenate(c) for c in zip(*grown))
        level = level.set_column(level.column_names.index("node"), "node", pa.array(ids))
        levels.append(level.append_column("left", pa.array(left)))
        if not any(tree["open"] for tree in trees):
            break
    return pa.concat_tables(levels)
