"""End-to-end query tests with all size thresholds lowered to exercise the code paths used on a large cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from marquee import session
from marquee.operators import dictionary, joins, staging, term_join
from marquee.queries import QUERIES
from tests.support import assert_rows_equal, run_reference_sql


@pytest.mark.parametrize(
    "name",
    ["trim_features", "similar_pairs"],
)
def test_results_match_reference_sql_with_small_data_optimisations_disabled(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(dictionary, "MAX_INLINE_BYTES", -1)
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(term_join, "ROUTING_COST", 0)
    with session.override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_rows_equal(
            QUERIES[name](spark, awkward_dir), run_reference_sql(awkward_dir, name)
        )


def make_stub_session(master: str, conf: dict[str, str], checkpoint_dirs: list[str]):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_stub_session("yarn", {}, checkpoint_dirs))
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert session.new_workspace(configured_session, "model").startswith(
        "hdfs:///shared/marquee/model-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]
