"""Size thresholds at which operators switch execution strategy, configurable through the Spark conf.

Limits control how work is distributed across tasks. They never affect results.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A Spark config key and its default value."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective value in the SparkSession of ``df``."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# A join key with more rows than this is salted.
HOT_KEY_ROWS = Limit("spark.shelfrank.hotKeyRows", 2_000_000)

# Maximum rows per side of a tile when generating pairs within a group.
PAIR_TILE_ROWS = Limit("spark.shelfrank.pairTileRows", 1_024)

# Target maximum number of product pairs that a task generates from its baskets in one pass.
BASKET_BLOCK_PAIRS = Limit("spark.shelfrank.basketBlockPairs", 16_000_000)

# Only users with more products than this may be excluded from pair counting and handled by search instead.
HEAVY_USER_PRODUCTS = Limit("spark.shelfrank.giantUserProducts", 2_048)

# Maximum vectors per side of a search tile.
SEARCH_TILE_ROWS = Limit("spark.shelfrank.searchTileRows", 32_768)

# Search candidates are broadcast only if they fit both limits; otherwise they are tiled or indexed.
BROADCAST_VECTORS = Limit("spark.shelfrank.broadcastVectors", 400_000)
BROADCAST_BYTES = Limit("spark.shelfrank.broadcastBytes", 150_000_000)

# Users whose lists matter only if they contain specific products are first scored against about this many products.
INITIAL_COMPETITORS = Limit("spark.shelfrank.firstRivals", 1_024)

# Target maximum bytes of vector input per least-squares task.
SOLVER_BLOCK_BYTES = Limit("spark.shelfrank.solverBlockBytes", 160_000_000)

# Target maximum bytes of vectors shuffled per half-step when several models are trained together.
GRID_SHUFFLE_BYTES = Limit("spark.shelfrank.gridShuffleBytes", 4_000_000_000)

# Steps that would shuffle more bytes of replicated vectors than this run in passes, each freeing its shuffle files.
PASS_SHUFFLE_BYTES = Limit("spark.shelfrank.turnShuffleBytes", 3_000_000_000)

# Cap the number of passes, since each one rereads the step's input.
MAX_PASSES = 16

# The vectors that a step replicates count against the per-pass budget, but at least this fraction remains available.
MIN_PASS_FRACTION = 1 / 3

# Stored lists with more entries than this are paginated across multiple rows.
LIST_PAGE_ENTRIES = Limit("spark.shelfrank.listPageEntries", 65_536)

# Target maximum number of entries per search task for uncapped lists.
LIST_TASK_ENTRIES = Limit("spark.shelfrank.listTaskEntries", 2_000_000)

# Once a graph is contracted to this many edges, the remaining work runs in a single task.
GRAPH_TASK_EDGES = Limit("spark.shelfrank.graphTaskEdges", 500_000)

# Maximum tasks planned per stage. Beyond this, each task processes several chunks sequentially.
MAX_TASKS = 200_000


def get_core_count(df: DataFrame) -> int:
    """Return the cluster's core count. With dynamic allocation, set it in ``spark.default.parallelism``."""
    return df.sparkSession.sparkContext.defaultParallelism


def round_up_to_cores(df: DataFrame, num_tasks: float) -> int:
    """Round a task count up to a multiple of the core count so no core is idle in the last wave."""
    return max(math.ceil(num_tasks / get_core_count(df)), 1) * get_core_count(df)


def get_pass_shuffle_budget(df: DataFrame, reserved_bytes: float = 0) -> float:
    """Return the per-pass shuffle budget in bytes, allowing for ``reserved_bytes`` of vectors already on disk."""
    limit = PASS_SHUFFLE_BYTES.of(df)
    return max(limit - reserved_bytes, MIN_PASS_FRACTION * limit)


def get_pass_count(
    df: DataFrame, shuffle_bytes: float, reserved_bytes: float = 0
) -> int:
    """Return the number of passes for a step that shuffles ``shuffle_bytes`` in total."""
    return min(
        max(math.ceil(shuffle_bytes / get_pass_shuffle_budget(df, reserved_bytes)), 1),
        MAX_PASSES,
    )


def get_task_count(df: DataFrame) -> int:
    """Return the task count for a CPU-bound step: one to four tasks per core."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max(shuffle_partitions, get_core_count(df)), 4 * get_core_count(df))
