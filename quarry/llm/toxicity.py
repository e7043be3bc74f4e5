"""Score texts for toxicity with a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import id_and_text

# Letters of other scripts and signs that pass for Latin letters, then digits and signs used in place of letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
}
STEM_LENGTHS = range(4, 9)


def fold(text: Column) -> Column:
    """Lower-cased words with lookalikes replaced, one blank before, between and after them."""
    plain = F.translate(F.lower(text), "".join(LOOKALIKES), "".join(LOOKALIKES.values()))
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(plain, r"[^\p{L}\p{M}]+", " ")), F.lit(" "))


def terms(folded: Column) -> Column:
    """Distinct words, written ``" word "``, and their first letters, written ``" stem"``."""
    words = F.array_distinct(F.filter(F.split(folded, " "), lambda w: F.length(w) > 2))
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.lit(" "), F.left(w, F.lit(n))))
             for n in STEM_LENGTHS]
    return F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(F.lit(" "), w, F.lit(" "))), *stems))


@dataclass
class Lexicon:
    """Terms with their weights, phrases in which they are harmless, and the logistic curve over a text's figures."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    curve: tuple[float, float, float] = (-3.0, 1.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found


def hits(automaton: ahocorasick.Automaton, folded: str) -> dict[int, float]:
    """Weight of the longest term at each place of a folded text, without those inside an exception phrase."""
    found: dict[int, float] = {}
    harmless = []
    for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        if weight is None:
            harmless.append((end - length + 1, end))
        else:
            found[end - length + 1] = weight
    for start, end in harmless:
        for place in range(start, end):
            found.pop(place, None)
    return found


def figures(folded: Column, lexicon: Lexicon) -> Column:
    """Weight of all hits, and that weight per word, both as logarithms."""
    @F.pandas_udf("array<double>")
    def weigh(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for part in texts:
            totals = [(sum(hits(automaton, text).values()), text.count(" ")) for text in part]
            yield pd.Series([np.log1p([total, 100 * total / words]) for total, words in totals], dtype=object)

    return weigh(folded)


def learn_lexicon(labelled: DataFrame, most_terms: int = 5_000, least_rows: int = 5, least_weight: float = 2.0) -> Lexicon:
    """Learn from ``label, text`` rows, where label 1 is toxic and 0 is not.

    A term's weight is the logarithm of the odds by which it tells label 1 from
    label 0, less two standard errors. It enters the lexicon with ``least_rows`` toxic documents and
    ``least_weight``. A stem that is already told by a shorter one is left out. Two-word
    phrases around a term that are mostly found in harmless documents become
    exceptions.
    """
    rows = labelled.withColumn("folded", fold(F.col("text"))).select("label", "folded")
    totals = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})
    odds = lambda part, whole: F.log((part + 0.5) / (whole - part + 0.5))
    doubt = 2 * F.sqrt(1 / (F.col("in_toxic") + 0.5) + 1 / (F.col("in_clean") + 0.5))
    counts = rows.select("label", F.explode(terms(F.col("folded"))).alias("term")).groupBy("term").agg(
        F.sum("label").alias("in_toxic"), F.sum(1 - F.col("label")).alias("in_clean"))
    strong = (counts.filter(F.col("in_toxic") >= least_rows)
              .select("term", (odds(F.col("in_toxic"), toxic) - odds(F.col("in_clean"), clean) - doubt).alias("weight"))
              .filter(F.col("weight") >= least_weight).orderBy(F.desc("weight"), "term").limit(most_terms).collect())
    weights: dict[str, float] = {}
    for row in sorted(strong, key=lambda row: (len(row.term), row.term)):
        if not any(weights.get(row.term[:n], 0) >= row.weight - 1 for n in range(5, len(row.term))):
            weights[row.term] = row.weight
    known = Lexicon(weights)

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = known.automaton()
        for batch in batches:
            found = []
            for label, text in zip(batch["label"], batch["folded"]):
                around = set()
                for start in hits(automaton, text):
                    end = text.index(" ", start + 1)
                    around |= {text[text.rfind(" ", 0, start):end + 1], text[start:text.find(" ", end + 1) + 1]}
                found += [(phrase, label) for phrase in around if phrase.count(" ") == 3]
            yield pd.DataFrame(found, columns=["phrase", "label"])

    told = rows.mapInPandas(phrases, "phrase string, label int").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("share"))
    harmless = told.filter((F.col("rows") >= least_rows) & (F.col("share") < toxic / (toxic + clean)))
    known.exceptions = [row.phrase for row in harmless.orderBy(F.desc("rows"), "phrase").limit(most_terms).collect()]
    points = rows.select(F.col("label").cast("double").alias("label"), array_to_vector(figures(F.col("folded"), known)).alias("features"))
    curve = LogisticRegression(maxIter=50, regParam=1e-3).fit(points)
    known.curve = (float(curve.intercept), *map(float, curve.coefficients))
    return known


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
                    most_rows: int = 12_000) -> DataFrame:
    """``label, text`` of at most ``most_rows`` labelled documents, picked by a hash of the id, so the labels may be broadcast."""
    picked = (labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows))
    return id_and_text(docs, id_col, text_col).join(F.broadcast(picked), "doc_id").select("label", "text")


def toxicity_scores(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` of every text, the score from 0 to 1.

    Null and empty texts get the score of a text without hits. Rows are scored
    alone, so repeated rows get equal scores.
    """
    told = id_and_text(docs, id_col, text_col).select("doc_id", figures(fold(F.col("text")), lexicon).alias("figures"))
    base, total, share = lexicon.curve
    return told.select("doc_id", (1 / (1 + F.exp(-(base + total * F.get("figures", F.lit(0)) + share * F.get("figures", F.lit(1)))))).alias("score"))
