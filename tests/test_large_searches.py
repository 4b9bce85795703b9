"""On a table that needs several tasks, every job that tunes fits all rates of a fold in the same passes."""

import pytest

from spendcast.models import boosting, tuning
from spendcast.models.boosting import Boosting
from spendcast.plans import end_to_end, training

RATES, FOLDS = [0.1, 0.5], 2
JOBS = {
    end_to_end.answer_form_from_release: ["purchase", "spend"],
    end_to_end.customer_value_run: ["purchase", "spend"],
    training.fitted_model_importance: ["purchase", "spend"],
    training.resume_model_search: ["purchase", "spend"],
    end_to_end.retrain_and_forecast: ["purchase", "spend"],
    training.tune_purchase_model: ["purchase"],
    training.tune_spend_model: ["spend"],
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_each_fold_is_binned_once_for_all_rates(spark, sample_dir, monkeypatch, job):
    passes, boost_rates = [], tuning.boost_rates

    def watching_boost(rows, target, counts, settings, rates):
        passes.append((target.kind, rates))
        return boost_rates(rows, target, counts, settings, rates)

    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 60)
    monkeypatch.setattr(tuning, "boost_rates", watching_boost)
    settings = Boosting(trees=1, depth=1)
    validation = tuning.CrossValidation(RATES, FOLDS)
    assert job(spark, sample_dir, settings=settings, validation=validation).collect()
    assert sorted(passes) == [(kind, RATES) for kind in JOBS[job] for _ in range(FOLDS)]
