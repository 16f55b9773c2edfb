"""Shared inputs of the jobs: tables of one data folder and derived surfaces."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terraroute.operators import terrain
from terraroute.operators.legs import Place, Raster, hub_place, raster_of
from terraroute.operators.routing import api as routing
from terraroute.operators.routing.engine import DEFAULT_TILE, _checkpoint
from terraroute.functions.text import DEFAULT_DEPOT
from terraroute.sources.tables import file_version, read_table, table_path


# Materialised cost surfaces and routing tiles, shared by the jobs of one
# Spark application, by application, data folder, tile size and table version.
_SHARED: dict[tuple, object] = {}


def clear_shared_surfaces() -> None:
    """Forget shared surfaces (for example after the elevation table changed)."""
    _SHARED.clear()


class Context:
    """Lazily loaded tables of a data folder, plus the cost surface built once.

    ``raster_id`` picks the raster R of single-raster jobs (default: the
    smallest id); ``hub_id`` the hub depot H; ``blocked`` the rule for ground
    that no drone may enter. Cost surfaces and routing tiles are checkpointed
    when first built and shared with later jobs of the same application, until
    the elevation tables change.
    """

    def __init__(self, spark: SparkSession, data_dir: str, raster_id: str | None = None,
                 hub_id: str = DEFAULT_DEPOT, tile: int = DEFAULT_TILE, blocked=terrain.default_blocked):
        self.spark = spark
        self.data_dir = data_dir
        self._raster_id = raster_id
        self.hub_id = hub_id
        self.tile = tile
        self.blocked = blocked

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def meta(self) -> DataFrame:
        return self.table("terrain_meta")

    @cached_property
    def cells(self) -> DataFrame:
        return self.table("terrain_cells")

    @cached_property
    def raster(self) -> Raster:
        return raster_of(self.meta, self._raster_id)

    @cached_property
    def hub(self) -> Place:
        return hub_place(self.table("depots"), self.hub_id)

    def _key(self, what: Hashable) -> tuple:
        """What a value is shared under: it holds for this version of the elevation tables."""
        version = tuple(file_version(self.spark, table_path(self.data_dir, t)) for t in ("terrain_cells", "terrain_meta"))
        return (self.spark.sparkContext.applicationId, self.data_dir, self.tile, what, version)

    def _shared(self, what: Hashable, build: Callable[[], object]) -> object:
        """A value built once."""
        key = self._key(what)
        if key not in _SHARED:
            _SHARED[key] = build()
        return _SHARED[key]

    def _of_raster(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("raster_id") == self.raster.raster_id)

    @cached_property
    def costs(self) -> DataFrame:
        """(raster_id, r, c, slope, cost) of all rasters, materialised once for reuse."""
        return self._shared("costs", lambda: _checkpoint(terrain.build_costs(self.cells, self.meta)))

    @cached_property
    def raster_costs(self) -> DataFrame:
        """The costs of raster R only, from those of all rasters if they are there already."""
        known = _SHARED.get(self._key("costs"))
        if known is not None:
            return self._of_raster(known)
        return self._shared(("costs", self.raster.raster_id), lambda: _checkpoint(
            terrain.build_costs(self._of_raster(self.cells), self._of_raster(self.meta))))

    @cached_property
    def surface(self) -> routing.Surface:
        """Routing tiles of raster R only; other rasters' cells are not prepared."""
        def build() -> routing.Surface:
            cells, meta = self._of_raster(self.cells), self._of_raster(self.meta)
            return routing.prepare_surface(self.raster_costs, cells, meta, tile=self.tile, blocked=self.blocked)
        return self._shared(("surface", self.raster.raster_id, self.blocked), build)

    @cached_property
    def all_surfaces(self) -> routing.Surface:
        """Routing tiles of every raster, for jobs whose requests lie on any of them."""
        return self._shared(("surfaces", self.blocked), lambda: routing.prepare_surface(
            self.costs, self.cells, self.meta, tile=self.tile, blocked=self.blocked))
