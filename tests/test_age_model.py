"""The age model learns what the trial's viewing says about age."""

from __future__ import annotations

from oracle import tables_dir
from panelview import jobs
from panelview.plans.modeling import held_out_accuracy


def test_age_model_beats_the_commonest_class_on_held_out_people(spark):
    result = held_out_accuracy(jobs.viewer_age_model(spark, tables_dir("sf0.1"))).first()
    assert result.N > 100
    assert result.ACCURACY > result.BASELINE
