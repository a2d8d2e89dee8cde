"""Compare each site with nearby sites using grid aggregates instead of a pairwise self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, signum, try_divide

from stillwell.analytics.measurements import SITE_KEY
from stillwell.functions.geo import to_cartesian, valid_position
from stillwell.operators.joins import join_lookup
from stillwell.operators.proximity import grid_cell, occupied_neighbor_cells
from stillwell.storage.scratch import materialize


class Neighborhoods:
    """A site's neighbors are the other sites in the same or adjacent 3D grid cells, covering at least ``radius_m``."""

    def __init__(self, sites: DataFrame, radius_m: float):
        positions = sites.select(*SITE_KEY, valid_position().alias("position")).dropna()
        self._cubes = positions.select(
            *SITE_KEY, grid_cell(to_cartesian(col("position")), radius_m).alias("cube")
        )
        self._adjoining = materialize(occupied_neighbor_cells(self._cubes, 1))

    def with_mean_of_others(
        self, df: DataFrame, column: str, by: Sequence[str]
    ) -> DataFrame:
        """Add ``regional_<column>``: the mean over neighbors' rows with the same ``by`` values, or null if none exist.

        Sites are weighted equally. This is a leave-one-out mean: sites are summed per grid cell, then each site's own
        contribution is subtracted.
        """
        df = materialize(df)
        by_site = df.groupBy(*SITE_KEY, *by).agg(
            coalesce(avg(column), lit(0.0)).alias("own_sum"),
            signum(count(column)).alias("own_sites"),
        )
        by_site = join_lookup(by_site, self._cubes, SITE_KEY)
        by_cell = by_site.groupBy("cube", *by).agg(
            F.sum("own_sum").alias("sum"), F.sum("own_sites").alias("sites")
        )
        by_region = (
            join_lookup(by_cell, self._adjoining, ["cube"])
            .groupBy(col("near_cube").alias("cube"), *by)
            .agg(F.sum("sum").alias("sum"), F.sum("sites").alias("sites"))
        )
        neighbor_mean = try_divide(
            col("sum") - col("own_sum"), col("sites") - col("own_sites")
        )
        regional = by_site.join(by_region, ["cube", *by]).select(
            *SITE_KEY, *by, neighbor_mean.alias(f"regional_{column}")
        )
        return df.join(regional, [*SITE_KEY, *by], "left")
