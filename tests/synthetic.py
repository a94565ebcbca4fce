"""Full-size synthetic patch cubes for tests."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skyquilt.operators.arrow_maps import flat_map_rows
from skyquilt.schemas import BANDS, TABLE_SCHEMAS


def random_cubes(
    spark: SparkSession, count: int, side: int = 120, limit: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate a cube table with uniform pixel values in ``0..limit-1``. Each cube is deterministic given its ID and the seed."""

    def generate_cube(cube_id: int) -> Iterator[tuple]:
        pixels = np.random.default_rng([seed, cube_id]).integers(
            limit, size=side * side * len(BANDS), dtype=np.int32
        )
        yield f"random_0_{cube_id}", "random", side, side, pixels

    return flat_map_rows(
        spark.range(count), generate_cube, TABLE_SCHEMAS["patch_cubes"]
    )
