"""Predict briefing tags from message text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylog.functions.filters import has_tag
from quaylog.models import classifier

TAGS = ["ACTION", "IMPORTANT", "URGENT"]


def train_tag_model(chat_df: DataFrame, root: str) -> None:
    """Train a multi-label classifier on the tagged rows and save it under `root`."""
    labels = {tag: has_tag(F.col("tags"), tag) for tag in TAGS}
    tagged_df = chat_df.filter(F.col("tags") != "")
    model = classifier.train(
        tagged_df, classifier.word_features(F.col("message")), labels
    )
    model.save(chat_df.sparkSession, f"{root}/model")


def tag_probabilities(chat_df: DataFrame, root: str) -> DataFrame:
    """Score every row and tag with the saved model, returning seq, tag and probability."""
    model = classifier.load(chat_df.sparkSession, f"{root}/model")
    messages_df = chat_df.select("seq", "message")
    scored_df = model.with_probabilities(
        messages_df, classifier.word_features(F.col("message"))
    )
    return scored_df.unpivot("seq", TAGS, "tag", "probability")
