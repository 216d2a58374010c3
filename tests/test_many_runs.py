"""Many saved clustering runs that share their points."""

from __future__ import annotations

import glob

import numpy as np
import pytest

from lexmeans.operators.clustering import members_and_sums, nearest_ids


@pytest.mark.parametrize("dims, shift", [(1, 0.0), (3, 0.0), (8, 1e6), (2, 1e160)])
def test_many_sets_send_points_where_one_set_sends_them(dims, shift):
    some = np.random.default_rng(dims)
    # Whole numbers: many points lie equally far from several centroids.
    points = some.integers(-3, 4, (1500, dims)) + shift
    sets = some.integers(-3, 4, (40, 5, dims)) + shift
    counts, sums = members_and_sums(points, sets)
    for place, centroids in enumerate(sets):
        with np.errstate(over="ignore", invalid="ignore"):
            nearest = nearest_ids(points, centroids)[0]
        assert counts[place].tolist() == np.bincount(nearest, minlength=5).tolist()
        for number in range(5):
            assert np.allclose(sums[place, number], points[nearest == number].sum(axis=0), rtol=1e-12)


def _stopped_runs(spark, folder: str, runs: int) -> str:
    """Tables of ``runs`` stopped runs without saved iterations, made up for the test."""
    lines = [(n, "d", "points", n, f"{n % 7},{n % 5}") for n in range(60)]
    spark.createDataFrame(lines, "point_line_id long, dataset string, file_name string, line_no long, value string").write.parquet(f"{folder}/point_lines.parquet")
    seeds = [(1, "d", "seeds", 1, "0,0"), (2, "d", "seeds", 2, "6,4")]
    spark.createDataFrame(seeds, "seed_line_id long, dataset string, file_name string, line_no long, value string").write.parquet(f"{folder}/seed_lines.parquet")
    register = [(r, "d", f"runs/{r}", 2, "stopped") for r in range(runs)]
    spark.createDataFrame(register, "run_id long, dataset string, output_path string, requested_iterations int, status string").write.parquet(f"{folder}/kmeans_runs.parquet")
    spark.createDataFrame([], "run_id long, file_path string, line_no long, value string").write.parquet(f"{folder}/centroid_lines.parquet")
    return folder
