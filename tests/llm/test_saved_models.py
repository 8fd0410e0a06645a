from __future__ import annotations

from dataclasses import astuple

import numpy as np
import pytest

from marquee.llm.saved_models import (
    load_quality_model,
    load_whitening,
    save_quality_model,
    save_whitening,
)
from marquee.llm.whitening import Whitening
from tests.llm.corpora import make_corpus_df, make_edge_case_rows
from tests.llm.test_quality import fit_quality_model, make_labelled_docs
from tests.llm.test_whitening import SCHEMA, make_correlated_vectors
from tests.support import assert_rows_equal, rows


@pytest.mark.parametrize("count", [0, 200], ids=["no vectors", "sums beyond 64 bits"])
def test_whitening_model_round_trips_exactly(spark, tmp_path, count):
    df = make_corpus_df(
        spark,
        enumerate((make_correlated_vectors(count, 5, 1e15, 8) + 1e17).tolist()),
        SCHEMA,
    )
    model_dir = str(tmp_path)
    save_whitening(spark, model := Whitening.fit(df, components=3, scale=1), model_dir)
    loaded = load_whitening(spark, model_dir)
    assert all(map(np.array_equal, astuple(loaded), astuple(model)))
    assert_rows_equal(loaded.transform(df), rows(model.transform(df)))
    with pytest.raises(ValueError, match="no quality model"):
        load_quality_model(spark, model_dir)


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    unseen_df = make_corpus_df(
        spark, make_labelled_docs(43, 50)[0] + make_edge_case_rows()
    )
    model_dir = str(tmp_path / "a [model]")
    with pytest.raises(FileNotFoundError):
        load_quality_model(spark, model_dir)
    save_quality_model(spark, model := fit_quality_model(spark, 2), model_dir)
    assert rows(load_quality_model(spark, model_dir).score(unseen_df)) == rows(
        model.score(unseen_df)
    )
