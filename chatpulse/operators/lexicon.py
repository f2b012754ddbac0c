"""Offline lexicon models and the emotion → irony → polarity cascade.

The lexicon has one row per (term, task, label, weight, rank). Terms are
trimmed and lower-cased; rows identical after that count once. A term matches
a text when it equals one of the text's words (:func:`chatpulse.functions.text.words`).

* emotion: label of the matching emotion term with the least rank, ties to the
  alphabetically least label; no match gives ``others``.
* irony: ``ironic`` when any irony term matches, else ``not ironic``.
* polarity: sum of the weights of the matching polarity rows (a term counts
  once per text); positive ``POS``, negative ``NEG``, zero ``NEU``.

The cascade answers with the emotion unless it is ``others``; then ``ironic``
if the irony model says so; else the polarity. Later models only see texts the
earlier ones left undecided.

Two execution paths give identical results:

* :class:`InlineLexicon` (the normal case): the compiled lexicon is small and
  bounded (checked against ``MAX_INLINE_TERMS``), so it is embedded in the plan
  as literal term arrays and each text is scored by array intersections with
  its words — a narrow, shuffle-free, code-generated projection that streams
  as well as it batches.
* :func:`cascade_by_join`: for lexicons beyond the bound, words are exploded,
  joined to the lexicon on the term and aggregated back per row key.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions import labels
from chatpulse.functions.text import words
from chatpulse.sources.sinks import land

EMOTION, IRONY, POLARITY = "emotion", "irony", "polarity"
OTHERS = "others"
IRONIC, NOT_IRONIC = "ironic", "not ironic"
POS, NEG, NEU = "POS", "NEG", "NEU"

# Largest compiled lexicon embedded in a plan as literal arrays; larger
# lexicons use the join path.
MAX_INLINE_TERMS = 2_000


def compiled_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per (task, term): best emotion entry, summed polarity weight.

    Identical normalized rows count once: the weight is summed over the set
    of distinct (label, weight, rank) entries of the term, in one aggregation.
    """
    norm = (lexicon.select(F.lower(F.trim(F.col("term"))).alias("term"), "task", "label",
                           F.col("weight").cast("int").alias("weight"), F.col("rank").cast("int").alias("rank"))
            .where(F.col("term").isNotNull() & (F.col("term") != "")))
    entries = F.collect_set(F.struct("label", "weight", "rank"))
    return (norm.groupBy("task", "term")
            .agg(F.min(F.struct("rank", "label")).alias("best"),
                 F.aggregate(entries, F.lit(0), lambda acc, e: acc + F.coalesce(e["weight"], F.lit(0))).alias("weight")))


class LexiconTooLarge(ValueError):
    pass


@dataclass(frozen=True)
class InlineLexicon:
    """A compiled lexicon small enough to embed in query plans."""

    emotion: dict = dc_field(default_factory=dict)   # term -> (rank, label)
    irony: frozenset = frozenset()
    polarity: dict = dc_field(default_factory=dict)  # term -> summed weight

    @staticmethod
    def load(lexicon: DataFrame, max_terms: int = MAX_INLINE_TERMS) -> "InlineLexicon":
        """Compile ``lexicon`` on the cluster and fetch it after checking its size."""
        # one bounded fetch: never more than max_terms + 1 rows reach the driver
        rows = compiled_lexicon(lexicon).limit(max_terms + 1).collect()
        if len(rows) > max_terms:
            raise LexiconTooLarge(f"lexicon has more than {max_terms} terms")
        emotion, irony, polarity = {}, set(), {}
        for row in rows:
            if row.task == EMOTION:
                emotion[row.term] = (row.best["rank"], row.best["label"])
            elif row.task == IRONY:
                irony.add(row.term)
            elif row.task == POLARITY:
                polarity[row.term] = row.weight
        return InlineLexicon(emotion, frozenset(irony), polarity)

    # --- per-model expressions over a column of distinct words -------------
    # Built from array builtins (arrays_overlap, array_intersect), which run
    # inside whole-stage code generation, instead of lambdas over maps.

    @staticmethod
    def _terms(terms) -> Column:
        return F.array(*[F.lit(t) for t in sorted(terms)])

    def emotion_of(self, toks: Column) -> Column:
        """Label of the matching emotion term with the least (rank, label); ``others`` when none."""
        groups: dict[tuple[int, str], list[str]] = {}
        for term, key in self.emotion.items():
            groups.setdefault(key, []).append(term)
        expr = None
        for key in sorted(groups):
            hit = F.arrays_overlap(toks, self._terms(groups[key]))
            expr = F.when(hit, F.lit(key[1])) if expr is None else expr.when(hit, F.lit(key[1]))
        none = F.when(toks.isNotNull(), F.lit(OTHERS))
        return none if expr is None else F.when(toks.isNotNull(), expr.otherwise(F.lit(OTHERS)))

    def ironic_of(self, toks: Column) -> Column:
        if not self.irony:
            return F.when(toks.isNotNull(), F.lit(False))
        return F.arrays_overlap(toks, self._terms(self.irony))

    def score_of(self, toks: Column) -> Column:
        """Sum of the weights of matching polarity terms (each term once per text)."""
        by_weight: dict[int, list[str]] = {}
        for term, weight in self.polarity.items():
            if weight:
                by_weight.setdefault(int(weight), []).append(term)
        score = F.when(toks.isNotNull(), F.lit(0))
        for weight in sorted(by_weight):
            score = score + F.lit(weight) * F.size(F.array_intersect(toks, self._terms(by_weight[weight])))
        return score.cast("int")

    def hits_polarity(self, toks: Column) -> Column:
        """True when any polarity term matches (whatever the summed score)."""
        if not self.polarity:
            return F.when(toks.isNotNull(), F.lit(False))
        return F.arrays_overlap(toks, self._terms(self.polarity))

    def with_cascade(self, df: DataFrame, text: Column) -> DataFrame:
        """Add ``label`` and ``stage`` for ``text`` (null text gives nulls).

        Words are extracted once per row, and each model runs only on rows the
        earlier models left undecided: irony only after ``others``, polarity
        only after ``not ironic``.
        """
        toks = F.col("_words")
        emotion, ironic, score = F.col("_emotion"), F.col("_ironic"), F.col("_score")
        df = df.withColumn("_words", words(text))
        df = df.withColumn("_emotion", self.emotion_of(toks))
        df = df.withColumn("_ironic", F.when(emotion == OTHERS, self.ironic_of(toks)))
        df = df.withColumn("_score", F.when((emotion == OTHERS) & ~ironic, self.score_of(toks)))
        label = F.when(emotion != OTHERS, emotion).when(ironic, F.lit(IRONIC)).otherwise(polarity_label(score))
        stage = (F.when(emotion != OTHERS, F.lit(EMOTION)).when(ironic, F.lit(IRONY))
                 .when(score.isNotNull(), F.lit(POLARITY)))
        return df.withColumns({"label": label, "stage": stage}).drop("_words", "_emotion", "_ironic", "_score")


def polarity_label(score: Column) -> Column:
    return F.when(score > 0, POS).when(score < 0, NEG).when(score.isNotNull(), NEU)


def cascade_by_join(df: DataFrame, key: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """Cascade label and stage per ``key`` row of ``df``, for lexicons of any size.

    Returns ``key`` columns plus ``emotion``, ``ironic``, ``score``,
    ``in_polarity`` (whether any polarity term matched), ``label`` and
    ``stage``. Rows with null text get null results.
    """
    # landed, so that the planner knows its size and broadcasts it when it can
    comp = land(compiled_lexicon(lexicon), "lexicon")
    toks = (df.select(*key, F.explode_outer(words(F.col(text))).alias("term"),
                      F.col(text).isNull().alias("_null_text")))
    hits = toks.join(comp, "term", "left")
    agg = (hits.groupBy(*key)
           .agg(F.first("_null_text").alias("_null_text"),
                F.min(F.when(F.col("task") == EMOTION, F.col("best"))).alias("_best"),
                F.max(F.col("task") == IRONY).alias("_ironic"), F.max(F.col("task") == POLARITY).alias("_polar"),
                F.sum(F.when(F.col("task") == POLARITY, F.col("weight")).otherwise(0)).cast("int").alias("_score")))
    null_text = F.col("_null_text")
    emotion = F.when(~null_text, F.coalesce(F.col("_best.label"), F.lit(OTHERS)))
    ironic = F.when(~null_text, F.coalesce(F.col("_ironic"), F.lit(False)))
    score = F.when(~null_text, F.col("_score"))
    polar = F.when(~null_text, F.coalesce(F.col("_polar"), F.lit(False)))
    out = agg.select(*key, emotion.alias("emotion"), ironic.alias("ironic"), score.alias("score"),
                     polar.alias("in_polarity"))
    label = (F.when(F.col("emotion") != OTHERS, F.col("emotion"))
             .when(F.col("ironic"), F.lit(IRONIC))
             .otherwise(polarity_label(F.col("score"))))
    stage = (F.when(F.col("emotion") != OTHERS, F.lit(EMOTION))
             .when(F.col("ironic"), F.lit(IRONY))
             .when(F.col("emotion").isNotNull(), F.lit(POLARITY)))
    return out.withColumn("label", label).withColumn("stage", stage)


class Scorer:
    """The offline cascade over a lexicon, choosing the inline or join path by size."""

    def __init__(self, lexicon: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS):
        self.lexicon = lexicon
        try:
            self.inline: InlineLexicon | None = InlineLexicon.load(lexicon, max_inline_terms)
        except LexiconTooLarge:
            self.inline = None

    def with_models(self, df: DataFrame, text: str, key: list[str]) -> DataFrame:
        """Add what each model alone says of column ``text``: ``emotion``, ``ironic``, ``score``, ``in_polarity``.

        ``key`` must identify rows uniquely.
        """
        if self.inline is None:
            models = cascade_by_join(df, key, text, self.lexicon).drop("label", "stage")
            return df.join(models, key)
        toks = F.col("_words")
        return df.withColumn("_words", words(F.col(text))).withColumns({
            "emotion": self.inline.emotion_of(toks), "ironic": self.inline.ironic_of(toks),
            "score": self.inline.score_of(toks), "in_polarity": self.inline.hits_polarity(toks)}).drop("_words")

    def with_cascade(self, df: DataFrame, text: str, key: list[str], mode: str = labels.CORRECTED,
                     score_when: Column | None = None) -> DataFrame:
        """Add ``label``, ``stage`` and ``sentimiento`` for column ``text``.

        ``score_when`` limits scoring to matching rows (others get nulls), so
        invalid or empty records never reach the models. ``key`` must
        identify rows uniquely; it is only used on the join path.
        """
        gate = F.lit(True) if score_when is None else score_when
        if self.inline is not None:
            out = self.inline.with_cascade(df, F.when(gate, F.col(text)))
        else:
            scored_in = df.where(gate).select(*key, text)
            scored = cascade_by_join(scored_in, key, text, self.lexicon).select(*key, "label", "stage")
            out = df.join(scored, key, "left")
        return out.withColumn("sentimiento_scored", labels.translate_label(F.col("label"), mode))
