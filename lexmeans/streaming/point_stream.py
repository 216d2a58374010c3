"""Keeping k-means models up to date while point files grow.

Every micro-batch is one round: its points go to the nearest centroid of the model so far, and
each centroid that got points becomes the mean of all points it ever got.  A model is its
centroids with the sums and numbers of their points, so old points are never read again.

The model after each round is saved under the round's number.  A round that is repeated after a
stop starts from the model before it, or is skipped if its own model was saved, so no point
counts twice.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmeans.functions.vectors import VECTOR_STATUS_OK
from lexmeans.operators.clustering import iteration_stats
from lexmeans.session import existing_paths
from lexmeans.sources.vectors import parse_points

POINT_SCHEMA = "point_line_id bigint, dataset string, file_name string, line_no bigint, value string"
_MODEL = "dataset string, cluster_id int, centroid array<double>, sums array<double>, members bigint"


def _saved_rounds(spark: SparkSession, models_dir: str) -> dict[int, str]:
    """The folder of each completely saved round."""
    done = existing_paths(spark, f"{models_dir}/round=*/attempt=*/_SUCCESS")
    return {int(re.search(r"/round=(\d+)/attempt=[^/]*/_SUCCESS$", path)[1]): path.removesuffix("/_SUCCESS") for path in done}


def update_models(
    spark: SparkSession, landing_dir: str, seeds: DataFrame, models_dir: str, checkpoint_dir: str, files_per_round: int = 1
) -> None:
    """Reads the point lines that have landed since the last run and updates the models.

    ``seeds`` (``dataset, cluster_id, centroid``) is the first model; seeds carry no weight.  Lines
    that are no points of their data set's dimension are left out, as are data sets without
    seeds.  Files are taken in the order of their times, ``files_per_round`` at once.
    """
    first = [(r.dataset, r.cluster_id, list(r.centroid), [0.0] * len(r.centroid), 0) for r in seeds.collect()]

    def update(lines: DataFrame, number: int) -> None:
        session = lines.sparkSession
        saved = _saved_rounds(session, models_dir)
        if number in saved:
            return
        earlier = max((n for n in saved if n < number), default=None)
        rows = first if earlier is None else [tuple(r) for r in session.read.schema(_MODEL).parquet(saved[earlier]).collect()]
        model = {(name, cluster): [list(centroid), list(sums), members] for name, cluster, centroid, sums, members in rows}
        current: dict = {}
        for (name, cluster), (centroid, _, _) in model.items():
            current.setdefault(name, {})[cluster] = centroid
        if current:
            sizes = {name: len(next(iter(own.values()))) for name, own in current.items()}
            dims = session.createDataFrame(list(sizes.items()), "dataset string, dims int")
            points = parse_points(lines.select("dataset", "value"), dims).where(F.col("status") == VECTOR_STATUS_OK)
            for found in iteration_stats(points.select("dataset", "features"), "dataset", current, None, max(sizes.values())):
                own = model[found["model"], found["cluster_id"]]
                own[1] = [a + b for a, b in zip(own[1], found["sums"])]
                own[2] += found["n"]
                own[0] = [s / own[2] for s in own[1]]
        rows = [(*key, *values) for key, values in sorted(model.items())]
        session.createDataFrame(rows, _MODEL).coalesce(1).write.parquet(f"{models_dir}/round={number}/attempt={uuid.uuid4().hex}")

    stream = spark.readStream.schema(POINT_SCHEMA).option("maxFilesPerTrigger", files_per_round).parquet(landing_dir)
    query = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()


def latest_models(spark: SparkSession, models_dir: str) -> DataFrame:
    """``dataset, cluster_id, centroid, members`` of every centroid that ever got points."""
    saved = _saved_rounds(spark, models_dir)
    if not saved:
        return spark.createDataFrame([], _MODEL).drop("sums")
    return spark.read.schema(_MODEL).parquet(saved[max(saved)]).where("members > 0").drop("sums")
