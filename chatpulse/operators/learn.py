"""Learned scoring models trained on annotated chat texts with Spark ML.

Each task (emotion, irony, polarity) is a pipeline of word counts
(:func:`chatpulse.functions.text.words`, hashed into a fixed width), IDF weighting and multinomial logistic regression. Predictions depend
on the text alone, so equal texts get equal labels. The three models chain
into the same cascade as the lexicon: emotion unless ``others``, else irony if
``ironic``, else polarity.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.functions.text import words

EMOTION_LABELS = ["anger", "joy", "sadness", "fear", "disgust", "surprise", "others"]
IRONY_LABELS = ["ironic", "not ironic"]
POLARITY_LABELS = ["POS", "NEG", "NEU"]
TASK_LABELS = {"emotion": EMOTION_LABELS, "irony": IRONY_LABELS, "polarity": POLARITY_LABELS}


def normalized_label(task: str) -> Column:
    """Annotation label for ``task``: trimmed, lower-cased (polarity upper-cased)."""
    raw = F.trim(F.col(task))
    return F.upper(raw) if task == "polarity" else F.lower(raw)


#: Width of the hashed word counts. It bounds the model, whatever the vocabulary.
WORD_FEATURES = 1 << 14


@dataclass
class TaskModel:
    task: str
    model: PipelineModel

    def predict(self, df: DataFrame, text: str = "texto", out: str = "predicted") -> DataFrame:
        """Add ``out`` with the predicted label for ``text``."""
        feats = df.withColumn("_words", F.coalesce(words(F.col(text)), F.array().cast("array<string>")))
        pred = self.model.transform(feats)
        return pred.drop("_words", "_tf", "_x", "rawPrediction", "probability", "prediction").withColumnRenamed(
            "_predicted", out)


def train_task(annotations: DataFrame, task: str, balance: bool = False, reg: float = 0.01,
               max_iter: int = 100) -> TaskModel:
    """Train ``task`` on the train split (null labels skipped; only known labels)."""
    known = TASK_LABELS[task]
    train = (annotations.where(F.col("split") == "train")
             .select(F.col("texto"), normalized_label(task).alias("_y"))
             .where(F.col("_y").isin(*known) & F.col("texto").isNotNull()))
    return fit_texts(task, train, balance, reg, max_iter)


def fit_texts(task: str, train: DataFrame, balance: bool = False, reg: float = 0.01, max_iter: int = 100) -> TaskModel:
    """Train on rows of ``texto`` and its label ``_y``; ``balance`` gives each label the same weight."""
    train = train.withColumn("_words", words(F.col("texto")))
    if balance:
        counts = train.groupBy("_y").agg(F.count(F.lit(1)).alias("_k"))
        # one row per label, so a window over all of them is tiny
        shares = F.sum("_k").over(Window.partitionBy()) / F.count(F.lit(1)).over(Window.partitionBy())
        train = train.join(F.broadcast(counts.select("_y", (shares / F.col("_k")).alias("_w"))), "_y")
    else:
        train = train.withColumn("_w", F.lit(1.0))
    indexer = StringIndexer(inputCol="_y", outputCol="_label", stringOrderType="alphabetAsc")
    stages = [
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=WORD_FEATURES),
        IDF(inputCol="_tf", outputCol="_x", minDocFreq=2),
        indexer,
        LogisticRegression(featuresCol="_x", labelCol="_label", weightCol="_w", maxIter=max_iter, regParam=reg,
                           family="multinomial"),
    ]
    fitted = Pipeline(stages=stages).fit(train)
    idx_model = fitted.stages[2]
    to_label = IndexToString(inputCol="prediction", outputCol="_predicted", labels=idx_model.labels)
    serving = PipelineModel(stages=[fitted.stages[0], fitted.stages[1], fitted.stages[3], to_label])
    return TaskModel(task, serving)


def evaluate_task(annotations: DataFrame, model: TaskModel) -> DataFrame:
    """annotation_id, gold and predicted for test-split rows with a label."""
    test = (annotations.where(F.col("split") == "test")
            .select("annotation_id", "texto", normalized_label(model.task).alias("gold"))
            .where(F.col("gold").isNotNull()))
    return model.predict(test).select("annotation_id", "gold", "predicted")


@dataclass
class LearnedCascade:
    emotion: TaskModel
    irony: TaskModel
    polarity: TaskModel

    @staticmethod
    def train(annotations: DataFrame) -> "LearnedCascade":
        return LearnedCascade(train_task(annotations, "emotion"),
                              train_task(annotations, "irony"),
                              train_task(annotations, "polarity"))

    def label(self, df: DataFrame, text: str = "texto", out: str = "label") -> DataFrame:
        """Cascade label per row: the emotion unless ``others``, else ``ironic``, else the polarity.

        All three models run in one pass over ``df``, which is read once.
        """
        scored = self.polarity.predict(self.irony.predict(self.emotion.predict(df, text, "_e"), text, "_i"), text, "_p")
        label = F.when(F.col("_e") != "others", F.col("_e")).when(F.col("_i") == "ironic", F.col("_i")).otherwise(F.col("_p"))
        return scored.withColumn(out, label).drop("_e", "_i", "_p")


def gold_cascade_label() -> Column:
    """The cascade label of human annotations: emotion unless others, else ironic, else polarity."""
    emo, iro, pol = normalized_label("emotion"), normalized_label("irony"), normalized_label("polarity")
    return F.when(emo != "others", emo).when(iro == "ironic", F.lit("ironic")).otherwise(pol)


def spanish(label: Column) -> Column:
    return labels.translate_label(label, labels.CORRECTED)
