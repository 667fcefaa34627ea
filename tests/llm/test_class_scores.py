"""Scores of word classes against a plain softmax."""

from __future__ import annotations

import numpy as np

from viewpulse.llm import language_model


def test_class_scores_are_those_of_a_plain_softmax():
    rng = np.random.default_rng(3)
    classes = rng.integers(0, language_model.CLASSES, 700)
    for size in (1, 30):
        model = language_model.Model.fresh(rng.dirichlet(np.ones(language_model.CLASSES)))
        model = model._replace(before=model.before * size, after=model.after * size)
        expected = []
        for at in range(language_model.BEFORE, len(classes)):
            context = sum(model.before[classes[at - k - 1]].astype(float) * model.scale[k] for k in range(language_model.BEFORE))
            scores = np.clip(model.after.astype(float) @ context + model.bias, -60, 60)
            expected.append(scores[classes[at]] - np.log(np.exp(scores).sum()))
        assert np.allclose(language_model.log_shares(model, classes), expected, atol=2e-4)
