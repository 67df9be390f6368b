"""Missing output counts as nothing stored yet; any other failed read stops the job."""

import pytest

from kpiloom.plans import satisfaction
from kpiloom.sources.raw import if_written


def test_only_missing_output_counts_as_empty(spark, tmp_path):
    assert if_written(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("this is no Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        if_written(lambda: spark.read.parquet(str(broken)))


def test_scores_that_a_category_never_gave_stay_in_the_driver_table(spark):
    scores = ", ".join(f"{c} double" for c in satisfaction.SCORES)
    rows = [("a", True, 5.0, *[None] * 5), ("a", False, 1.0, *[None] * 5)]
    found = satisfaction.survey_drivers(spark.createDataFrame(rows, f"service_category string, would_recommend_flag boolean, {scores}"))
    got = {r.score_name: (r.n, r.correlation) for r in found.collect()}
    assert len(got) == 6 and got.pop(satisfaction.SCORES[0]) == (2, pytest.approx(1.0))
    assert set(got.values()) == {(0, None)}
