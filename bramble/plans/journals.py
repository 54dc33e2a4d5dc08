"""Which journal a line comes from, told by its characters alone.

A line's class is the position of its file among the files' names. Blank lines
are dropped and every tenth line id is held out: the models never see it in
training, and their reports hold a prediction for each such line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bramble.operators import charfit, ordering
from bramble.operators.charmodels import weights_from_table
from bramble.operators.iterate import materialize
from bramble.session import work_dir
from bramble.sources.sinks import write_table
from bramble.sources.tables import read_table


def held_out() -> Column:
    return F.col("line_id") % 10 == 0


def coded_lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """``(line_id, class, codes)`` of all lines with text, and the number of classes."""
    lines = read_table(spark, tables_dir, "journal_lines")
    # One row for each file.
    files = lines.select("file").distinct()
    classes = files.select("file", (F.row_number().over(Window.orderBy("file")) - 1).alias("class"))
    written = lines.where(~F.col("line").rlike(r"(?U)^\s*$"))
    coded = charfit.with_codes(written.join(F.broadcast(classes), "file")).select("line_id", "class", "codes")
    return materialize(coded, "journal-codes"), files.count()


def fit_char_rnn(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, hidden: int = 48, rounds: int = 12, seed: int = 7
) -> DataFrame:
    """Train the recurrent classifier; predicted class of every held-out line.

    ``out_dir`` receives ``weights``, the table that later scoring reads, and
    ``losses``, the mean loss of every round. The report is scored with the
    weights as saved.
    """
    out = out_dir or work_dir(spark, "journal-rnn")
    lines, n_classes = coded_lines(spark, tables_dir)
    start = charfit.initial_recurrent(n_classes, hidden, seed)
    weights, losses = charfit.fit_lines(lines.where(~held_out()), start, charfit.recurrent_gradient, rounds, seed=seed)
    write_table(charfit.weights_table(lines, weights), f"{out}/weights")
    write_table(spark.createDataFrame(list(enumerate(losses, 1)), "round INT, loss DOUBLE"), f"{out}/losses")
    return score_journal_lines(spark, f"{out}/weights", lines.where(held_out()))


def score_journal_lines(spark: SparkSession, weights_path: str, lines: DataFrame) -> DataFrame:
    """``(line_id, class, predicted)`` of coded lines by a saved recurrent classifier."""
    weights = weights_from_table(spark.read.parquet(weights_path))
    return charfit.predict_lines(lines, weights, charfit.recurrent_scores)


def fit_char_feedforward(spark: SparkSession, tables_dir: str, hidden: int = 200, rounds: int = 12, seed: int = 7) -> DataFrame:
    """Train the one-hidden-layer classifier; predicted class of every held-out line."""
    lines, n_classes = coded_lines(spark, tables_dir)
    start = charfit.initial_feedforward(n_classes, hidden, seed)
    weights, _ = charfit.fit_lines(lines.where(~held_out()), start, charfit.feedforward_gradient, rounds, seed=seed)
    return charfit.predict_lines(lines.where(held_out()), weights, charfit.feedforward_scores)


def shuffled_epochs(spark: SparkSession, tables_dir: str, epochs: int = 5, seed: int = 42) -> DataFrame:
    """Training order: every labelled line once per epoch, each epoch in a new random order."""
    return ordering.shuffled_epochs(read_table(spark, tables_dir, "journal_lines"), "line_id", epochs, seed)
