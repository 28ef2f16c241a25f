"""Language identification by known words, backing off to shorter and shorter character n-grams."""

from __future__ import annotations

import re
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.llm.words import find_words, process_cache, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
#: Runs of word characters that are no digits; they may hold signs such as fractions, which are no letters.
WORDS = re.compile(r"[^\W\d_]+")
KNOWN_TOKENS = 500_000


class LanguageModel(NamedTuple):
    """Log frequency of words and padded character n-grams (``longest`` to 1) in each language.

    ``rows`` maps a word, or an n-gram after a zero byte, to a row of ``scores`` (a column per language).
    """

    name: str
    languages: list[str]
    rows: dict[str, int]
    scores: np.ndarray
    longest: int

    def rows_of(self, word: str) -> list[int]:
        """The word's own row if it is known, else those of its longest n-grams of which any is known."""
        row = self.rows.get(word)
        if row is not None:
            return [row]
        padded = f" {word} "
        for n in range(min(self.longest, len(padded)), 0, -1):
            found = [r for i in range(len(padded) - n + 1) if (r := self.rows.get("\0" + padded[i:i + n])) is not None]
            if found:
                return found
        return []

    def score_token(self, token: str) -> tuple[np.ndarray, bool]:
        """Summed scores of the words in a token, and whether it has a letter."""
        words = letter_runs(token.lower())
        total = np.zeros(len(self.languages))
        for word in words:
            if found := self.rows_of(word):
                total += self.scores[found].mean(axis=0) if len(found) > 1 else self.scores[found[0]]
        return total, bool(words)


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  documents_per_language: int = 2000, words: int = 50_000, ngrams: int = 50_000, longest: int = 4) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled documents (rows with a null label or text are skipped).

    The fit reads a bounded sample: about ``documents_per_language`` documents per label, picked
    by a hash of the id. The model keeps the ``words`` most frequent words and the ``ngrams`` most frequent
    n-grams of those words, so its size is bounded too.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")) \
        .where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel("none", [], {}, np.zeros((0, 0)), longest)
    part = F.create_map(*[F.lit(x) for lang in languages for x in (lang, documents_per_language / sizes[lang])])
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(place < part[F.col("lang")])
    counts = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("total"), *[
            F.count(F.when(F.col("lang") == lang, 1)).alias(f"n{i}") for i, lang in enumerate(languages)])
    )
    frequent = counts.orderBy(F.desc("total"), "word").limit(words).toArrow()
    names = frequent["word"].to_pylist()
    by_word = np.stack([frequent[f"n{i}"].to_numpy() for i in range(len(languages))], axis=1).astype(float)
    grams, by_gram = gram_counts(names, by_word, longest, ngrams)
    scores = np.concatenate([log_frequency(by_word), log_frequency(by_gram)])
    rows = {name: i for i, name in enumerate([*names, *grams])}
    return LanguageModel(f"{languages} {len(rows)} {scores.sum():.9f}", languages, rows, scores, longest)


def gram_counts(words: list[str], by_word: np.ndarray, longest: int, limit: int) -> tuple[list[str], np.ndarray]:
    """The most frequent n-grams of the padded words (after a zero byte) and their counts per language."""
    places: dict[str, int] = {}
    gram_of, word_of = [], []
    for i, word in enumerate(words):
        padded = f" {word} "
        for n in range(1, longest + 1):
            for at in range(len(padded) - n + 1):
                gram_of.append(places.setdefault("\0" + padded[at:at + n], len(places)))
                word_of.append(i)
    counts = np.stack([np.bincount(gram_of, by_word[word_of, i], len(places)) for i in range(by_word.shape[1])], axis=1) \
        if places else np.zeros((0, by_word.shape[1]))
    kept = np.argsort(-counts.sum(axis=1), kind="stable")[:limit]
    names = list(places)
    return [names[i] for i in kept.tolist()], counts[kept]


def log_frequency(counts: np.ndarray) -> np.ndarray:
    """Smoothed log share of each row within its column."""
    return np.log(counts + 0.5) - np.log(counts.sum(axis=0) + 0.5 * max(len(counts), 1))


def letter_runs(text: str) -> list[str]:
    """Runs of letters: characters whose Unicode category begins with L."""
    runs = WORDS.findall(text)
    if text.isascii() or all(run.isalpha() for run in runs):
        return runs
    return "".join(c if c.isalpha() else " " for run in runs for c in [*run, " "]).split()


class TokenScores:
    """Scores of the tokens met so far in this Python process, found by hash; it starts again when full."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.scores = np.zeros((0, len(self.model.languages) + 1), np.float32)

    def find(self, hashes: np.ndarray, spell) -> np.ndarray:
        """Scores of distinct sorted hashes, and in the last column whether there is a letter."""
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        known[at < len(self.hashes)] = self.hashes[at[at < len(self.hashes)]] == hashes[at < len(self.hashes)]
        out = np.empty((len(hashes), self.scores.shape[1]), np.float32)
        out[known] = self.scores[at[known]]
        new = np.flatnonzero(~known)
        for i, token in zip(new.tolist(), spell(new)):
            out[i, :-1], out[i, -1] = self.model.score_token(token)
        if len(self.hashes) + len(new) > KNOWN_TOKENS:
            self.clear()
        merged = np.append(self.hashes, hashes[new])
        order = np.argsort(merged)
        self.hashes, self.scores = merged[order], np.concatenate([self.scores, out[new]])[order]
        return out


def classify(model: LanguageModel, column: pa.Array) -> tuple[list[str], list[float]]:
    """Language and its posterior probability for each text."""
    cache = process_cache("language scores")
    if model.name not in cache:
        cache.clear()
        cache[model.name] = TokenScores(model)
    languages, sure = [], []
    for _, _, data, offsets in text_slices(column):
        words = find_words(data, offsets)
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)

        def spell(which):
            return [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(words.starts[first[which]], words.ends[first[which]])]

        scores = cache[model.name].find(distinct, spell)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.texts))
        sums = np.stack([np.bincount(text, scores[inverse, i], len(offsets) - 1) for i in range(scores.shape[1])], axis=1)
        for row in sums:
            if not row[-1] or not model.languages:
                languages.append(UNKNOWN)
                sure.append(0.0)
                continue
            odds = np.exp(row[:-1] - row[:-1].max())
            languages.append(model.languages[int(odds.argmax())])
            sure.append(float(odds.max() / odds.sum()))
    return languages, sure


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, lang_pred and score (the language's posterior probability).

    The whole text counts. A word known to the model adds its log frequency in each language; an
    unseen word adds the mean over its longest character n-grams of which any is known.

    Texts that are null or have no letter get ``und`` and 0, as does every text if nothing could be learned.
    Ties go to the first language by name; repeated rows are rated alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def rate(batches):
        own = LanguageModel(*shared.value)
        for batch in batches:
            languages, sure = classify(own, batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(sure, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    rated = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).mapInArrow(rate, "id long, lang_pred string, score double")
    return rated.withColumnRenamed("id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds`` (0 for a null id)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds, F.lit(0))


def drop_unidentified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that have an identified language; the rest have no text, no letter or no clear winner.

    Each row is judged by its own text and passes through whole, so null and repeated ids make no difference.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def keep(batches):
        own = LanguageModel(*shared.value)
        for batch in batches:
            languages, sure = classify(own, batch.column(text_col))
            yield batch.filter(pa.array([lang != UNKNOWN and score >= least_score for lang, score in zip(languages, sure)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
