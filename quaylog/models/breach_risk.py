"""Predict the probability that a chat message indicates an SLA breach."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylog.functions.text import or_empty
from quaylog.models import classifier
from quaylog.sinks.loads import replace_folder

log = logging.getLogger(__name__)


def _is_breach() -> Column:
    return F.col("sla_breach") > 0


def _features() -> Column:
    metadata = {
        "tags": F.col("tags"),
        "group": F.col("group_name"),
        "role": F.col("sender_role"),
        "hour": F.substring("msg_time", 1, 2),
    }
    categorical = [
        F.concat(F.lit(f"{name}="), or_empty(value)) for name, value in metadata.items()
    ]
    return F.concat(classifier.word_features(F.col("message")), F.array(*categorical))


def train_breach_model(chat_df: DataFrame, root: str) -> None:
    """Train on rows with a non-null sla_breach and save the model under `root`."""
    labelled_df = chat_df.filter(F.col("sla_breach").isNotNull())
    model = classifier.train(labelled_df, _features(), {"risk": _is_breach()})
    model.save(chat_df.sparkSession, f"{root}/model")


def with_breach_risk(df: DataFrame, root: str) -> DataFrame:
    """Add a risk column using the saved model. The sla_breach label is not used for scoring."""
    return classifier.load(df.sparkSession, f"{root}/model").with_probabilities(
        df, _features()
    )


def report_auc(scored_df: DataFrame, root: str) -> float | None:
    """Return the ROC AUC of the scored rows, and also log it and write it next to the model."""
    auc = classifier.area_under_roc(scored_df, "risk", _is_breach())
    log.info("area under the ROC curve of the breach model: %s", auc)
    auc_column = F.lit(auc).cast("double").alias("area_under_roc")
    report_df = scored_df.sparkSession.range(0, 1, 1, 1).select(auc_column)
    replace_folder(scored_df.sparkSession, f"{root}/accuracy", report_df.write.json)
    return auc
