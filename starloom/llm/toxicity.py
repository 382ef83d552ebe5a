"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, desc, expr

from starloom.llm.corpus import (
    DOC_KEY_EXPRS,
    store,
    materialize_with_stats,
    with_struct_fields,
    join_doc_results,
)
from starloom.llm.folding import TextNormalizer
from starloom.llm.words import apply_in_chunks, iter_text_chunks

# Seed terms: common English insults and milder words of contempt.
INSULTS = (
    "asshole bastard bitch cretin dimwit dumbass halfwit idiot imbecile jackass loser moron scum"
    " scumbag"
).split()
CONTEMPT = (
    "despicable disgusting dumb filthy hateful pathetic stupid vile worthless".split()
)
# Benign phrases that contain a seed term.
EXCEPTION_PHRASES = (
    "bastard sword",
    "dumb luck",
    "filthy rich",
    "idiot proof",
    "pond scum",
    "soap scum",
    "winner and loser",
    "winner or loser",
)
# Smoothing added to every word count, so that a single match can't flag a short text as toxic.
PADDING_WORDS = 50
# A stem is learned only if it occurs in several distinct words in toxic documents.
STEM_LENGTHS = range(3, 9)
MIN_WORDS_PER_STEM = 5

_STEPS_PER_DOUBLING = 4
_WORDS_PER_FLUSH = 200_000
_TERMS_PER_PASS = 50_000


@dataclass(frozen=True)
class Lexicon:
    """Words or phrases with positive weights, and exception phrases in which they are ignored.

    A term ending in * is a stem and matches any longer word with that prefix. A text is toxic if
    its total matched weight divided by the square root of its word count is at least ``threshold``.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.2

    def __post_init__(self):
        if min([self.threshold, *self.weights.values()]) <= 0:
            raise ValueError("weights and the threshold must be positive")


SEED_LEXICON = Lexicon(
    dict.fromkeys(INSULTS, 1.0) | dict.fromkeys(CONTEMPT, 0.5), EXCEPTION_PHRASES
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``is_toxic`` (toxicity >= 0.5) and normalized ``toxic_terms``.

    Only the highest-weighted match at each word counts, and terms are listed by descending weight.
    Null and empty texts score 0. Requires no shuffle.
    """
    scored = with_struct_fields(docs, _toxicity_column(lexicon))
    return scored.withColumn("is_toxic", col("toxicity") >= 0.5)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = SEED_LEXICON,
    min_documents: int = 3,
    min_precision: float = 0.7,
    max_terms: int = 50_000,
) -> Lexicon:
    """Extend ``start`` with words and stems that predict toxicity, and calibrate the threshold.

    ``labels`` has doc_id and toxic (0 or 1). Null labels and ids are ignored, and a document is
    toxic if any of its labels is. Duplicate texts with the same label count once in word counts.
    A word in ``start`` is dropped if it occurs in more clean texts than toxic ones. With no labels,
    ``start`` is returned. Every task holds the lexicon in memory, so needing more than
    ``max_terms`` new terms raises ValueError. The number of candidate terms is unlimited.
    """
    doc_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy(expr(DOC_KEY_EXPRS["doc_id"]))
        .agg(expr("max(toxic) > 0 AS toxic"))
    )
    texts = docs.selectExpr(DOC_KEY_EXPRS["doc_id"], "text")
    labeled_docs = join_doc_results(texts, materialize_with_stats(doc_labels)).where(
        "toxic IS NOT NULL"
    )
    normalized_terms = dict(
        zip(start.weights, map(str.strip, TextNormalizer()(list(start.weights))))
    )
    is_known = col("word").isin(list(normalized_terms.values()))
    is_predictive = expr(
        f"toxic >= {min_documents} AND toxic >= {min_precision} * (toxic + clean)"
    )
    word_counts = _document_frequencies(_deduplicate_examples(texts, labeled_docs))
    term_counts = store(_with_stems(word_counts).where(is_predictive | is_known))
    benign_words = {
        row.word for row in term_counts.where(is_known).where("clean > toxic").collect()
    }
    seed_weights = {
        term: start.weights[term]
        for term in normalized_terms
        if normalized_terms[term] not in benign_words
    }
    start = replace(start, weights=seed_weights)
    weight_expr = f"toxic / (toxic + clean + {min_documents}) AS weight"
    candidates = term_counts.where(is_predictive).selectExpr("word", weight_expr)
    is_seed_term = col("word").isin(list(start.weights))
    weights = {**start.weights, **dict(candidates.where(is_seed_term).collect())}

    # Any rare word in a toxic text with many near-duplicates looks predictive. Keep a term only if
    # it is in some toxic document's top two by weight, which lower-weighted batches cannot change.
    for batch in _batch_terms_by_weight(candidates.where(~is_seed_term)):
        candidate_weights = weights | batch
        top_terms_df = (
            score_toxicity(
                labeled_docs.where("toxic"), replace(start, weights=candidate_weights)
            )
            .selectExpr("explode(slice(toxic_terms, 1, 2))")
            .distinct()
        )
        top_terms = {term for (term,) in top_terms_df.collect()}
        retained_terms = top_terms.union(start.weights)
        weights = {
            term: candidate_weights[term]
            for term in candidate_weights
            if term in retained_terms
        }
        if len(weights) - len(start.weights) > max_terms:
            raise ValueError(
                f"the labels call for over {max_terms} new terms; raise max_terms"
            )
    return (
        _calibrate_threshold(replace(start, weights=weights), labeled_docs)
        if top_terms
        else start
    )


class LexiconMatcher:
    """Matches a lexicon's terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._fold = TextNormalizer()
        self._threshold = lexicon.threshold
        self._automaton = ahocorasick.Automaton()
        # If terms normalize to the same string, the highest weight is added last and overwrites.
        entries = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
        entries += [(phrase, 0.0) for phrase in lexicon.exceptions]
        for normalized, (term, weight) in zip(
            self._fold([term for term, _ in entries]), entries
        ):
            if name := normalized.strip():
                pattern, name = (
                    (f" {name}", f"{name}*")
                    if term.endswith("*")
                    else (normalized, name)
                )
                self._automaton.add_word(pattern, (len(pattern), weight, name))
        self._automaton.make_automaton()

    def assess(self, texts: pa.Array) -> pa.StructArray:
        scores, terms = [], []
        for text in self._fold(texts.to_pylist()):
            matches = self._matches(text) if len(self._automaton) else []
            padded_length = text.count(" ") - 1 + PADDING_WORDS
            density = sum(weight for weight, _ in matches) / padded_length**0.5
            scores.append(density / (density + self._threshold))
            terms.append(
                [
                    term
                    for _, term in sorted({(-weight, term) for weight, term in matches})
                ]
            )
        columns = {
            "toxicity": scores,
            "toxic_terms": pa.array(terms, pa.list_(pa.string())),
        }
        return pa.record_batch(columns).to_struct_array()

    def _matches(self, text: str) -> list[tuple[float, str]]:
        """Return each word's highest (weight, term) match, ignoring those in exception phrases."""
        matches = [
            (end - length, weight, end, term)
            for end, (length, weight, term) in self._automaton.iter(text)
            if text[end] == " " or text[end + 1] != " "
        ]
        exception_spans = sorted(
            (start, end) for start, weight, end, _ in matches if not weight
        )
        exception_starts = [start for start, _ in exception_spans]
        max_exception_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        best_matches = {
            start: (weight, term)
            for start, weight, end, term in sorted(matches)
            if max_exception_ends[bisect_right(exception_starts, start)] < end
        }
        return list(best_matches.values())


def _toxicity_column(lexicon: Lexicon) -> Column:
    matcher = LexiconMatcher(lexicon)

    @arrow_udf("toxicity double, toxic_terms array<string>")
    def score_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(matcher.assess, texts)

    return score_udf("text")


def _deduplicate_examples(texts: DataFrame, labeled_docs: DataFrame) -> DataFrame:
    """Return distinct (text, toxic) pairs, deduplicating by hash to avoid shuffling the texts."""
    first_occurrences = (
        labeled_docs.selectExpr(*DOC_KEY_EXPRS.values(), "toxic")
        .groupBy(*DOC_KEY_EXPRS, "toxic")
        .count()
        .groupBy("version", "toxic")
        .agg(
            expr("min(doc_id) AS doc_id"),
            expr("min_by(count, doc_id) > 1 AS is_repeated"),
        )
    )
    first_occurrences = materialize_with_stats(first_occurrences)
    joined = join_doc_results(texts, first_occurrences)
    unique_examples = joined.where("NOT is_repeated").select("text", "toxic")
    if first_occurrences.frame.where("is_repeated").isEmpty():
        return unique_examples
    return unique_examples.union(
        joined.where("is_repeated").select("text", "toxic").distinct()
    )


def _batch_terms_by_weight(terms: DataFrame) -> Iterator[dict[str, float]]:
    """Yield task-sized {word: weight} batches by descending weight. The last may be empty."""
    remaining = terms
    while True:
        batch = remaining.orderBy(desc("weight"), "word").take(_TERMS_PER_PASS)
        yield dict(batch)
        if len(batch) < _TERMS_PER_PASS:
            return
        last_word, last_weight = batch[-1]
        is_remaining_tie = (col("weight") == last_weight) & (col("word") > last_word)
        remaining = terms.where((col("weight") < last_weight) | is_remaining_tie)


def _document_frequencies(labeled_docs: DataFrame) -> DataFrame:
    """Return (word, toxic, clean): each normalized word's document frequency per class."""
    normalize = TextNormalizer()

    def flush_counts(counts: dict[bool, Counter]) -> Iterator[pa.RecordBatch]:
        for is_toxic, counter in counts.items():
            if counter:
                labels = np.full(len(counter), is_toxic)
                columns = [
                    pa.array(list(counter)),
                    labels,
                    pa.array(list(counter.values())),
                ]
                yield pa.record_batch(columns, ["word", "is_toxic", "documents"])
                counter.clear()

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}
        for chunk in iter_text_chunks(batches):
            for text, is_toxic in zip(
                normalize(chunk["text"].to_pylist()), chunk["toxic"].to_pylist()
            ):
                counts[is_toxic].update(set(text.split()))
            if sum(map(len, counts.values())) > _WORDS_PER_FLUSH:
                yield from flush_counts(counts)
        yield from flush_counts(counts)

    return (
        labeled_docs.mapInArrow(
            count_words, "word string, is_toxic boolean, documents bigint"
        )
        .groupBy("word")
        .agg(
            expr("sum(if(is_toxic, documents, 0)) AS toxic"),
            expr("sum(if(is_toxic, 0, documents)) AS clean"),
        )
    )


def _with_stems(word_counts: DataFrame) -> DataFrame:
    """Add a row for each stem, summing the counts of the words that share it."""
    stem_exprs = [
        f"if(length(word) > {size}, left(word, {size}) || '*', NULL)"
        for size in STEM_LENGTHS
    ]
    return (
        word_counts.withColumn(
            "word", expr(f"explode(array(word, {', '.join(stem_exprs)}))")
        )
        .where("word IS NOT NULL")
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            count_if(word_counts["toxic"] > 0).alias("toxic_words"),
        )
        .where(f"toxic_words >= {MIN_WORDS_PER_STEM} OR NOT endswith(word, '*')")
    )


def _calibrate_threshold(lexicon: Lexicon, labeled_docs: DataFrame) -> Lexicon:
    """Set the threshold to the median of those that misclassify the fewest labeled documents."""
    log_odds = "log2(toxicity / (1 - toxicity))"
    histogram = (
        score_toxicity(labeled_docs, lexicon)
        .where("toxicity > 0 AND toxicity < 1")
        .groupBy(expr(f"floor({_STEPS_PER_DOUBLING} * {log_odds}) AS step"), "toxic")
        .count()
        .collect()
    )
    steps = [step for step, _, _ in histogram]
    errors = {
        cutoff: sum(
            count for step, is_toxic, count in histogram if is_toxic != (step >= cutoff)
        )
        for cutoff in range(min(steps) - _STEPS_PER_DOUBLING, max(steps) + 2)
    }
    best_cutoffs = [
        cutoff for cutoff in errors if errors[cutoff] == min(errors.values())
    ]
    scale_factor = 2 ** (best_cutoffs[len(best_cutoffs) // 2] / _STEPS_PER_DOUBLING)
    return replace(lexicon, threshold=lexicon.threshold * scale_factor)
