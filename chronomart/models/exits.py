"""Predict which keys will be missing from the next extract."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead

from chronomart.functions.comparison import is_distinct_from
from chronomart.functions.time import timestamp_lit
from chronomart.models.classifier import LABEL, Classifier
from chronomart.operators.calendar import Calendar
from chronomart.operators.staging import accepted_rows
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import Table
from chronomart.spec import ROW_ID, RUN_TS

REG_PARAM = 0.001


def predict_exit_probabilities(
    extracts: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, Column],
    model_folder: str,
    quality: Table,
) -> DataFrame:
    """Predict the `exit_probability` of every key in the second-latest run.

    A key exits at a run if it is missing from the next run. `features` are computed from the key's row in each
    run, and an `is_new` feature is added. The model is trained on exits between the earlier runs. The latest
    run is held out and used only for the evaluation metrics written to `quality`.
    """
    runs = Calendar.of_runs(extracts)
    scoring_ts = timestamp_lit(runs.times[-2] if len(runs.times) > 1 else None)
    run_ts = col(RUN_TS)
    key_window = Window.partitionBy(*keys).orderBy(RUN_TS)
    feature_rows = extracts.select(
        ROW_ID, RUN_TS, *keys, *(value.alias(name) for name, value in features.items())
    )
    window_columns = {
        "is_new": is_distinct_from(lag(run_ts).over(key_window), runs.before(run_ts)),
        LABEL: is_distinct_from(lead(run_ts).over(key_window), runs.after(run_ts)),
    }
    examples = materialize(
        accepted_rows(feature_rows, keys).withColumns(window_columns)
    )
    model = Classifier.train(
        examples.filter(run_ts < scoring_ts),
        [*features, "is_new"],
        model_folder,
        REG_PARAM,
    )
    scored = model.score(examples.filter(run_ts == scoring_ts), "exit_probability")
    model.record_quality(scored, "exit_probability", quality)
    return scored.select(*keys, RUN_TS, "exit_probability")
