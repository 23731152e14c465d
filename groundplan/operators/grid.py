"""Find intersecting bounding boxes with an equi-join on grid cells (Patel and DeWitt, 1996).

Inputs have ``feature_id``, the columns ``xmin``, ``ymin``, ``xmax`` and ``ymax``, and the scope columns, which must
be equal within a pair. Three rules keep the cost proportional to the input and output sizes:

* Each box is indexed at the grid level that matches its size, so very large boxes cover few cells and tiny boxes do
  not concentrate in one. Smaller boxes probe another level only where it contains indexed boxes.
* A pair is emitted from only one of its shared cells, so the result needs no deduplication.
* Skewed cells are salted into shards, so no join key has many more than ``BOXES_PER_SHARD`` indexed boxes.

A join first collects cell statistics for the indexed side, and skips any of these steps the data does not need.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from groundplan.session import run_concurrently

CELL_SIZE_METRES = 256.0
CELL_SIZE_DEGREES = 2.0**-9
BOXES_PER_SHARD = 512

# Level 0 holds boxes from 1/128 to 8 cells wide. Adjacent levels differ in cell size by a factor of 8,
# and the coarsest level is a single unbounded cell.
_BASE_LEVEL_MIN_SIZE = 1 / 128
_LEVEL_STEP = 8
_FINEST_LEVEL = -6
_COARSEST_LEVEL = 6
# Cell statistics are hashed into this many buckets per level, which bounds the collect and broadcast sizes for any
# input. Hash collisions only cause extra probes.
_CELL_STATS_BUCKETS = 1 << 16
# Matches cells that contain mostly duplicate boxes, based on an approximate distinct count.
_HIGH_DUPLICATION_PREDICATE = "n > 32 AND n > 4 * n_distinct"


@dataclass(frozen=True)
class GridJoinSide:
    """The indexed side of a grid join: one row per box and cell, plus cell statistics."""

    columns: list[str]
    cells: DataFrame
    levels: list[int]
    unusual_slots: DataFrame | None
    is_crowded: bool
    has_many_copies: bool


@dataclass(frozen=True)
class Grid:
    """A grid for joining rows with equal ``scope`` values. Cell size and levels affect performance only."""

    scope: Sequence[str]
    cell_size: float = CELL_SIZE_METRES
    finest_level: int = _FINEST_LEVEL

    def settle(self, boxes: DataFrame) -> GridJoinSide:
        """Index the outer boxes for :meth:`boxes_within` and collect their cell statistics."""
        return self._settle(boxes, self.finest_level)

    def boxes_within(
        self, inner: DataFrame, outer: GridJoinSide, names: tuple[str, str]
    ) -> DataFrame:
        """Join inner boxes to the outer boxes that contain them. Non-scope columns are prefixed with ``names``."""
        a, b = names
        is_contained = f"{a}_xmin >= {b}_xmin AND {a}_xmax <= {b}_xmax AND {a}_ymin >= {b}_ymin AND {a}_ymax <= {b}_ymax"
        return self._visit(inner, outer, names, is_contained, corner_only=True)

    def boxes_meeting(
        self, left: DataFrame, right: DataFrame, names: tuple[str, str]
    ) -> DataFrame:
        """Join rows whose boxes intersect. Performs best with the larger boxes on the right."""
        oversized = left.filter(f"{self._own_level} > 0")
        right_index, oversized_index = run_concurrently(
            left.sparkSession,
            partial(self._settle, right, 0),
            partial(self._settle, oversized, 1),
        )
        pairs = self._visit(left, right_index, names, self._meet_here(*names))
        if not oversized_index.levels:
            return pairs
        left_is_larger = f"_own < _level AND {self._meet_here(*names)}"
        return pairs.unionByName(
            self._visit(right, oversized_index, names[::-1], left_is_larger)
        )

    def boxes_meeting_each_other(
        self, boxes: DataFrame, names: tuple[str, str] = ("first", "second")
    ) -> DataFrame:
        """Self-join on box intersection, returning each unordered pair of different rows once."""
        dedup_condition = (
            f"(_own < _level OR {names[0]}_feature_id < {names[1]}_feature_id)"
        )
        return self._visit(
            boxes,
            self.settle(boxes),
            names,
            f"{dedup_condition} AND {self._meet_here(*names)}",
        )

    @property
    def _own_level(self) -> str:
        size = "greatest(xmax - xmin, ymax - ymin)"
        min_size, max_size = (
            f"{self.cell_size * factor!r}D"
            for factor in (_BASE_LEVEL_MIN_SIZE, _LEVEL_STEP)
        )
        return f"""int(CASE WHEN {size} > {max_size} THEN least(ceil(log({_LEVEL_STEP}, {size} / {max_size})), {_COARSEST_LEVEL})
            WHEN {size} < {min_size} THEN greatest(floor(log({_LEVEL_STEP}, {size} / {min_size})), {self.finest_level})
            ELSE 0 END)"""

    def _index(self, coordinate: str) -> str:
        sizes = ", ".join(
            f"{self.cell_size * _LEVEL_STEP**level!r}D"
            for level in range(_FINEST_LEVEL, _COARSEST_LEVEL)
        )
        return f"floor({coordinate} / array({sizes}, double('inf'))[_level + {-_FINEST_LEVEL}])"

    def _cell(self, column: str, row: str) -> str:
        return f"xxhash64({', '.join(self.scope)}, _level, {column}, {row})"

    def _meet_here(self, a: str, b: str) -> str:
        """Return SQL testing that the boxes intersect and the intersection's lower-left corner is in this cell."""
        reference_cell = self._cell(
            *(self._index(f"greatest({a}_{axis}min, {b}_{axis}min)") for axis in "xy")
        )
        overlaps = (
            f"{a}_{axis}min <= {b}_{axis}max AND {b}_{axis}min <= {a}_{axis}max"
            for axis in "xy"
        )
        return " AND ".join([*overlaps, f"{reference_cell} = _cell"])

    def _in_cells(self, boxes: DataFrame, corner_only: bool = False) -> DataFrame:
        """Explode each box into one row per ``_cell`` it covers at its ``_level``."""
        if corner_only:
            cell = self._cell(self._index("xmin"), self._index("ymin"))
        else:
            for axis in "xy":
                index_range = f"sequence({self._index(f'{axis}min')}, {self._index(f'{axis}max')}, 1L)"
                boxes = boxes.selectExpr("*", f"explode({index_range}) AS _{axis}")
            cell = self._cell("_x", "_y")
        bucket = (
            f"({cell} & {_CELL_STATS_BUCKETS - 1}) + _level * {_CELL_STATS_BUCKETS}"
        )
        return boxes.selectExpr("*", f"{cell} AS _cell", f"{bucket} AS _slot")

    def _settle(self, boxes: DataFrame, min_level: int) -> GridJoinSide:
        """Index each box at the coarser of its own level and ``min_level``, and collect cell statistics."""
        scoped = boxes.dropna(subset=list(self.scope))
        cells = self._in_cells(
            scoped.selectExpr(
                "*", f"greatest({self._own_level}, {min_level}) AS _level"
            )
        )
        outlier_stats = (
            cells.groupBy("_slot", "_level", "_cell")
            .agg(
                count("*").alias("n"),
                expr("approx_count_distinct(hash(xmin, ymin), 0.2) AS n_distinct"),
            )
            .filter(
                f"_level != 0 OR n > {BOXES_PER_SHARD} OR {_HIGH_DUPLICATION_PREDICATE}"
            )
            .groupBy("_slot", "_level")
            .agg(
                expr(f"max(ceil(n / {BOXES_PER_SHARD})) AS _shards"),
                expr(f"bool_or({_HIGH_DUPLICATION_PREDICATE}) AS copies"),
            )
            .toArrow()
        )
        shard_counts = outlier_stats.select(["_slot", "_shards"])
        return GridJoinSide(
            columns=boxes.columns,
            cells=cells,
            levels=sorted(
                level
                for level in {0, *outlier_stats["_level"].to_pylist()}
                if level >= min_level
            ),
            unusual_slots=(
                broadcast(boxes.sparkSession.createDataFrame(shard_counts))
                if len(shard_counts)
                else None
            ),
            is_crowded=any(
                shards > 1 for shards in outlier_stats["_shards"].to_pylist()
            ),
            has_many_copies=any(outlier_stats["copies"].to_pylist()),
        )

    def _visit(
        self,
        probe_boxes: DataFrame,
        indexed_side: GridJoinSide,
        names: tuple[str, str],
        condition: str,
        corner_only: bool = False,
    ) -> DataFrame:
        """Join each probe box to the indexed boxes at its own level and every coarser level."""
        levels = ", ".join(map(str, indexed_side.levels))
        probes = probe_boxes.dropna(subset=list(self.scope)).selectExpr(
            "*", f"{self._own_level} AS _own"
        )
        probes = probes.selectExpr("*", f"explode(array({levels})) AS _level").filter(
            "_own <= _level"
        )
        probes = self._in_cells(probes, corner_only)
        indexed = indexed_side.cells
        join_key = "_cell"
        if indexed_side.unusual_slots is not None:
            probes = probes.join(indexed_side.unusual_slots, "_slot", "left").filter(
                "_level = 0 OR _shards IS NOT NULL"
            )
        if indexed_side.is_crowded:
            indexed = indexed.join(indexed_side.unusual_slots, "_slot", "left")
            indexed = indexed.selectExpr(
                "*", "pmod(xxhash64(feature_id), coalesce(_shards, 1)) AS _shard"
            )
            probes = probes.selectExpr(
                "*", "explode(sequence(0, coalesce(_shards, 1) - 1)) AS _shard"
            )
            join_key = "_cell ^ _shard"

        probes = probes.selectExpr(
            f"{join_key} AS _key",
            "_cell",
            "_level",
            "_own",
            *self.scope,
            *self._prefixed(probe_boxes.columns, names[0]),
        )
        scope_aliases = {f"_home_{column}": column for column in self.scope}
        indexed = indexed.selectExpr(
            f"{join_key} AS _key",
            *(f"{column} AS {alias}" for alias, column in scope_aliases.items()),
            *self._prefixed(indexed_side.columns, names[1]),
        )
        # Range predicates keep the scope columns out of the join keys, so Spark sorts on a single numeric key.
        same_scope = (
            f"{column} >= {alias} AND {column} <= {alias}"
            for alias, column in scope_aliases.items()
        )
        # Force a sort-merge join: both sides grow with the data and are exploded, so neither is safe to broadcast.
        pairs = probes.join(indexed.hint("merge"), "_key").filter(
            " AND ".join([condition, *same_scope])
        )
        return pairs.drop("_key", "_cell", "_level", "_own", *scope_aliases)

    def _prefixed(self, columns: list[str], name: str) -> list[str]:
        return [
            f"`{column}` AS `{name}_{column}`"
            for column in columns
            if column not in self.scope
        ]


def padded(boxes: DataFrame, margin: float | str) -> DataFrame:
    """Expand each box on all sides by ``margin``, given as a distance or a column name."""
    margin_sql = margin if isinstance(margin, str) else f"{float(margin)!r}D"
    signs = {"xmin": "-", "ymin": "-", "xmax": "+", "ymax": "+"}
    return boxes.withColumns(
        {bound: expr(f"{bound} {sign} {margin_sql}") for bound, sign in signs.items()}
    )
