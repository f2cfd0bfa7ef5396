import os

import pytest

from monthwise.jobs import reshape as RJ
from monthwise.jobs.inputs import clean_credit_panel
from monthwise.operators import reshape as RS
from tests.oracle import assert_same, duck

CASES = [
    (RJ.pivot_wide, RJ.PIVOT_WIDE_SQL),
    (RJ.wide_training_table, RJ.WIDE_TRAINING_TABLE_SQL),
    (RJ.entity_series, RJ.ENTITY_SERIES_SQL),
    (RJ.flatten_sequences, RJ.FLATTEN_SEQUENCES_SQL),
    (RJ.assemble_features, RJ.ASSEMBLE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_duckdb_odd(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck(odd, sql))


def test_pad_sequences_example(spark):
    rows = [(1, 201401 + i, float(v), 0) for i, v in enumerate([1, 2])]
    rows += [(2, 201401 + i, float(v), 1) for i, v in enumerate([1, 2, 3, 4, 5])]
    df = spark.createDataFrame(rows, "client_nr long, yearmonth int, x double, credit_application int")
    got = {r.client_nr: r for r in RS.padded_sequences(df, ["x"], "credit_application", 4).collect()}
    assert [v[0] for v in got[1].features] == [0, 0, 1, 2]
    assert [v[0] for v in got[2].features] == [2, 3, 4, 5]
    assert got[1].mask == [False, False, True, True] and got[1].n_steps == 2
    assert got[2].labels == [1.0, 1.0, 1.0, 1.0]


def test_sequence_dataset_matches_pandas(spark, sf0001):
    seq = {r.client_nr: r for r in RJ.sequence_dataset(spark, sf0001).collect()}
    pdf = clean_credit_panel(spark, sf0001).toPandas().sort_values(["client_nr", "yearmonth"])
    for client, g in pdf.groupby("client_nr"):
        g = g.tail(32)
        k = len(g)
        row = seq[client]
        assert row.n_steps == k and row.mask == [False] * (32 - k) + [True] * k
        feats = g[RJ.SEQUENCE_FEATURES].fillna(0).astype("float32").values.tolist()
        got = [float(x) for v in row.features[32 - k:] for x in v]
        assert got == pytest.approx([x for v in feats for x in v])
        assert all(all(x == 0 for x in v) for v in row.features[: 32 - k])
