"""Tests for the folder embeddings used in taste clustering and the shuffles that smooth them."""

import numpy as np
import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    rows,
    settings,
    iter_plan_nodes,
    write_tables,
    written_plans,
)
from waxledger.models.recommendations import recommend_releases
from waxledger.models.tastes import compute_folder_embeddings
from waxledger.operators.frames import create_literal_df

# Folder 0 contains every release, and every folder contains release 0.
HOLDINGS = sorted(
    {(0, n) for n in range(13)} | {(f, r) for f in range(12) for r in (0, f, f + 1)}
)


@pytest.mark.parametrize(("steps", "conf"), [(0, {}), (2, {}), (2, LARGE_SCALE_CONF)])
def test_embeddings_match_double_precision_reference(spark, steps, conf):
    sign_exprs = (f"sign(xxhash64('axis_{n}', id))" for n in range(16))
    expected = np.array(rows(spark.range(12).selectExpr("id", *sign_exprs)))[:, 1:]
    incidence = np.zeros((12, 13))
    incidence[tuple(zip(*HOLDINGS))] = 1
    folder_sizes = incidence.sum(axis=1)
    for _ in range(steps):
        means = (
            incidence
            @ (incidence.T @ expected / (incidence.sum(axis=0) + 5)[:, None])
            / folder_sizes[:, None]
        )
        centered = means - np.average(means, axis=0, weights=folder_sizes)
        expected = centered / (np.linalg.norm(centered, axis=1, keepdims=True) + 1e-6)

    with settings(spark, conf):
        holdings_df = create_literal_df(
            spark, HOLDINGS, "folder_id bigint, release_id bigint"
        )
        actual = np.array(rows(compute_folder_embeddings(holdings_df, steps)))
    assert actual == pytest.approx(
        np.column_stack([range(12), folder_sizes, expected]), abs=1e-8
    )


def test_smoothing_does_not_shuffle_doubles_or_reshuffle_holdings(
    spark, tmp_path, monkeypatch
):
    items = [(n, *holding) for n, holding in enumerate(HOLDINGS)]
    location = write_tables(tmp_path, collection_items=items)
    with written_plans(monkeypatch) as plans:
        recommend_releases(spark, location, tastes=2, smoothing_steps=2)
    nodes = (node for plan in plans for node in iter_plan_nodes(plan))
    shuffle_schemas = [
        node.schema().catalogString() for node in nodes if node.nodeName() == "Exchange"
    ]
    assert shuffle_schemas and not [
        schema for schema in shuffle_schemas if "double" in schema
    ]
    assert not [
        schema
        for schema in shuffle_schemas
        if "folder_slice" in schema and "release_slice" in schema
    ]
