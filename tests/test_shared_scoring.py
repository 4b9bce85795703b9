"""Models trained together at different learning rates are scored in a single pass."""

from spendcast.models import boosting, tuning
from spendcast.models.boosting import Boosting
from spendcast.models.targets import PURCHASE
from tests import datasets


def test_fold_is_read_once_to_score_all_learning_rates(spark, monkeypatch):
    calls = []
    original_score_models = tuning.score_models
    monkeypatch.setattr(boosting, "_ROWS_PER_TASK", 200)
    monkeypatch.setattr(
        tuning,
        "score_models",
        lambda *args: calls.append(args) or original_score_models(*args),
    )
    cv = tuning.CrossValidation((0.01, 0.5), folds=2)
    search = tuning.HyperparameterSearch(
        datasets.make_synthetic_training_df(spark, 600),
        PURCHASE,
        Boosting(trees=3, depth=2),
        cv,
    )

    fits = search.run_rates(search.trials[:2], search.fitting_rows([0])[0])
    ((validation_df, models),) = calls
    assert [fit[1:4] for fit in fits] == [
        (model.learning_rate, 0, *original_score_models(validation_df, [model]))
        for model in models
    ]
