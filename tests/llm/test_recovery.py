import pytest

import corpus_pipeline
from postkin.llm.queries import REPORTS
from tests.support import assert_survives_shuffle_loss, sample_data_dir


@pytest.mark.exhaustive
def test_results_are_unchanged_after_shuffle_loss(spark):
    assert_survives_shuffle_loss(
        spark, [corpus_pipeline.run, *REPORTS], sample_data_dir("sf0.001")
    )
