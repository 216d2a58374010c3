"""Vector, saved-run and embedding jobs against their reference SQL."""

from __future__ import annotations

import pytest

from lexmeans.plans import embeddings as E
from lexmeans.plans import points as P
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir


ITERATIVE = [
    (P.kmeans_history, P.KMEANS_HISTORY_SQL, ["dataset", "iteration", "cluster_id"]),
    (P.kmeans_final, P.KMEANS_FINAL_SQL, ["dataset", "cluster_id"]),
    (P.kmeans_cost_history, P.KMEANS_COST_SQL, ["dataset", "iteration"]),
    (P.cluster_profile, P.CLUSTER_PROFILE_SQL, ["dataset", "cluster_id"]),
    (P.kmeans_until_stable, P.KMEANS_UNTIL_STABLE_SQL, ["dataset", "cluster_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", ITERATIVE, ids=[c[0].__name__ for c in ITERATIVE])
def test_iterative_jobs_match_sql(spark, duck, scale, job, sql, key):
    actual = spark_records(job(spark, tables_dir(scale)))
    expected = duck_records(duck(scale), sql)
    assert_same_rows(actual, expected, key, rel=1e-9, abs_=1e-12)


EMBEDDING_CHAINS = [
    (E.embedding_kmeans, E.EMBEDDING_KMEANS_SQL, ["cluster_id"]),
    (E.cluster_label_purity, E.LABEL_PURITY_SQL, ["cluster_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", EMBEDDING_CHAINS, ids=[c[0].__name__ for c in EMBEDDING_CHAINS])
def test_embedding_chains_match_sql(spark, duck, scale, job, sql, key):
    actual = spark_records(job(spark, tables_dir(scale)))
    expected = duck_records(duck(scale), sql)
    assert_same_rows(actual, expected, key, rel=1e-9, abs_=1e-12)
