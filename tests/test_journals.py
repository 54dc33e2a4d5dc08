"""Character models: gradients against differences, and accuracy on held-out lines."""

import numpy as np
import pytest

from bramble.operators import charfit
from bramble.operators.charmodels import weights_from_table
from bramble.plans import journals
from tests.oracle import duck

HELD_OUT_SQL = r"""
SELECT line_id, dense_rank - 1 FROM (SELECT *, dense_rank() OVER (ORDER BY file) AS dense_rank FROM journal_lines)
WHERE line_id % 10 = 0 AND regexp_matches(line, '[^\s\x{85}\x{A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
"""
MODELS = {
    "recurrent": (charfit.initial_recurrent, charfit.recurrent_gradient, charfit.recurrent_scores),
    "feedforward": (charfit.initial_feedforward, charfit.feedforward_gradient, charfit.feedforward_scores),
}


@pytest.mark.parametrize("model", MODELS)
def test_gradient_equals_differences_of_the_loss(model):
    initial, gradient, scores = MODELS[model]
    weights = initial(3, 5, seed=1)
    codes, classes = [np.array(x) for x in ([3, 4, 3], [], [7, 255, 0, 0, 9])], np.array([0, 2, 1])
    loss, change = gradient(weights, codes, classes)
    assert loss == pytest.approx(-np.log(scores(weights, codes)[np.arange(3), classes]).mean())
    for name, matrix in weights.items():
        for cell in [*np.argwhere(np.abs(change[name]) > 0)[:12], *np.argwhere(change[name] == 0)[:2]]:
            cell = tuple(cell)
            ends = []
            for step in (1e-5, -1e-5):
                matrix[cell] += step
                ends.append(gradient(weights, codes, classes)[0])
                matrix[cell] -= step
            assert change[name][cell] == pytest.approx((ends[0] - ends[1]) / 2e-5, abs=1e-7)


@pytest.mark.parametrize("job", [journals.fit_char_rnn, journals.fit_char_feedforward])
def test_predicts_held_out_lines_well(spark, sf001, job):
    got = {r["line_id"]: r for r in job(spark, sf001).collect()}
    want = dict(duck(HELD_OUT_SQL, sf001))
    assert {k: r["class"] for k, r in got.items()} == want
    most_common = max(np.bincount(list(want.values()))) / len(want)
    assert np.mean([r["predicted"] == r["class"] for r in got.values()]) > most_common + 0.25


def test_saved_weights_score_the_same_lines(spark, sf0001, tmp_path):
    got = journals.fit_char_rnn(spark, sf0001, str(tmp_path / "run"), hidden=6, rounds=2)
    lines, _ = journals.coded_lines(spark, sf0001)
    again = journals.score_journal_lines(spark, str(tmp_path / "run" / "weights"), lines.where(journals.held_out()))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
    assert weights_from_table(spark.read.parquet(str(tmp_path / "run" / "weights")))["W"].shape == (262, 6)
    losses = [r["loss"] for r in spark.read.parquet(str(tmp_path / "run" / "losses")).orderBy("round").collect()]
    assert len(losses) == 2 and losses[1] < losses[0]


def test_no_training_lines_leave_the_weights_alone(spark):
    start = charfit.initial_recurrent(2, 3, seed=1)
    none = spark.createDataFrame([], "line_id long, class int, codes array<int>")
    assert charfit.fit_lines(none, start, charfit.recurrent_gradient) == (start, [])


def test_only_steps_before_the_shortest_line_are_masked():
    padded = charfit._padded([np.array([1, 2, 3, 4]), np.array([5, 6]), np.array([7, 8, 9])])
    assert charfit._present(padded)[:, :, 0].tolist() == [[True, False, False], [True, False, True]]
