"""Train a toxicity model from labelled documents: select the terms, then fit the weights for each match kind."""

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import asdict, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    log,
    rtrim,
    size,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casewatch.llm.labels import MAX_TRAINING_ROWS, sample_labels
from casewatch.llm.lexicon import STEM_MARK, Lexicon
from casewatch.llm.quality_model import logistic_regression
from casewatch.llm.texts import (
    map_text_batches,
    cache_per_worker,
    split_batches_by_bytes,
    text_bytes,
)
from casewatch.llm.toxicity import (
    EXACT,
    INSULTS,
    PRIOR_CONTEXTS,
    PRIOR_SUPPORT,
    PRIOR_WEIGHTS,
    SLICE_BYTES,
    Hit,
    ToxicityScanner,
    ToxicityModel,
    find_matching_words,
    prior_weights,
    matched_spelling,
    words_of,
)
from casewatch.workspace import broadcast_if_small, materialize

STEM_LENGTHS = range(3, 9)
# Minimum ratio of toxic to clean documents containing a term.
TOXIC_PER_CLEAN = 4
# The plausible count of a misspelling is a constant, plus a fraction of the term's exact matches, plus a fraction
# of all matches. Fewer than 1 / PLAUSIBLE_OF_ALL spellings can exceed that count.
PLAUSIBLE_USES = 10
PLAUSIBLE_OF_TERM = 0.1
PLAUSIBLE_OF_ALL = 1e-5

# Log-likelihood ratio high enough that no word reaches it by chance, even in a vocabulary of many millions.
_SIGNIFICANCE_THRESHOLD = 19.0
# The equivalent threshold for the few hundred words that share a prefix with a term, such as its inflections.
_SIGNIFICANT_RELATIVE, _RELATIVE_LETTERS = 7.0, 4
_MIN_GAIN = 2
_N_SALT_BUCKETS = 16
_COUNT_BATCH_BYTES = 4 * 1024 * 1024
# Scale of the prior on the two `support` coefficients.
_SUPPORT_SPREAD = 4.0
_HIT_FIELDS = {
    "word": pa.string(),
    "term": pa.string(),
    "kind": pa.int32(),
    "context": pa.string(),
}
_HITS_TYPE = pa.list_(pa.struct(_HIT_FIELDS | {"log_density": pa.float64()}))
_MATCH_TYPE = pa.struct(
    {"spelling": pa.string(), "term": pa.string(), "setting": pa.int64()}
)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = INSULTS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Extend `seed_terms` with words and stems that predict toxicity, and fit the weights for each match kind.

    Training uses at most `max_training_rows` of `labels` (doc_id, toxic). Rows with the same doc_id share a label,
    and examples are deduplicated by text and label. Every word in these examples is considered. Misspelling
    frequencies are computed over all of `docs`. With no usable labels, the result has the seed terms at their
    prior weights, and an empty DataFrame gives the default model.
    """
    sampled_labels = sample_labels(labels, "toxic", max_training_rows)
    seeds = set(seed_terms)
    labelled = docs.select("doc_id", text_bytes().alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(
        labelled.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    )
    base_rate = examples.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()[0]
    candidates = _extract_toxic_occurrences(examples).join(
        broadcast_if_small(materialize(_find_candidate_terms(examples))), "form"
    )
    occurrences = materialize(
        candidates.groupBy("form", "n_clean", "doc_id").agg(
            F.min("setting").alias("setting")
        )
    )
    learned = frozenset(_select_terms(occurrences, base_rate, seeds) - seeds)
    model = _fit_weights(
        examples,
        ToxicityModel(prior_weights(sorted(seeds | learned)), learned_terms=learned),
    )
    return replace(model, common_spellings=_common_spellings(docs, list(model.weights)))


def _context_hash(prev_word: str, next_word: str) -> int:
    """Hash the words on either side of an occurrence. Duplicate and near-duplicate texts share these hashes."""
    return zlib.crc32(f"{prev_word} {next_word}".encode())


def _word_and_stems(word: str) -> list[str]:
    return [
        word,
        *(word[:length] + STEM_MARK for length in STEM_LENGTHS if length < len(word)),
    ]


def _find_candidate_terms(examples: DataFrame) -> DataFrame:
    """Return each word or stem (`form`) found mostly in toxic documents, with its count in clean ones (`n_clean`)."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _COUNT_BATCH_BYTES):
            counts_by_label = defaultdict(Counter)
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                counts_by_label[label].update(set(words_of(text)))
            for label, doc_freqs in counts_by_label.items():
                words = pa.array(list(doc_freqs), pa.string())
                totals = pa.array(doc_freqs.values(), pa.int64())
                columns = [words, pa.repeat(label, len(doc_freqs)), totals]
                yield pa.record_batch(columns, names=["word", "label", "n"])

    stems = [
        when(F.length("word") > n, concat(left("word", lit(n)), lit(STEM_MARK)))
        for n in STEM_LENGTHS
    ]
    word_counts = examples.mapInArrow(count_words, "word string, label long, n long")
    forms = word_counts.withColumn("form", explode(array("word", *stems))).dropna()
    totals = forms.groupBy("form").agg(
        expr("sum(n * label) AS n_toxic"), expr("sum(n * (1 - label)) AS n_clean")
    )
    candidates = totals.where(
        col("n_toxic") >= greatest(lit(2), TOXIC_PER_CLEAN * col("n_clean"))
    )
    return candidates.select("form", "n_clean")


def _extract_toxic_occurrences(examples: DataFrame) -> DataFrame:
    """Return one row per word or stem in each toxic document, with the `_context_hash` of one occurrence."""

    def extract_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words, hash_by_form = ["", *words_of(text.as_py()), ""], {}
                for word, pos in {
                    word: pos for pos, word in enumerate(words) if word
                }.items():
                    hash_by_form |= dict.fromkeys(
                        _word_and_stems(word),
                        _context_hash(words[pos - 1], words[pos + 1]),
                    )
                forms = pa.array(list(hash_by_form), pa.string())
                hashes = pa.array(hash_by_form.values(), pa.int64())
                yield pa.record_batch(
                    {
                        "form": forms,
                        "doc_id": pa.repeat(doc_id, len(hash_by_form)),
                        "setting": hashes,
                    }
                )

    return examples.where("label = 1").mapInArrow(
        extract_forms, "form string, doc_id long, setting long"
    )


def _count_occurrences(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Count occurrences (`n_uses`) and distinct context hashes (`n_settings`) per key, salting to handle skew."""
    by_context = occurrences.groupBy(*keys, "setting").agg(
        expr("count(*) AS n_uses"), expr("1 AS n_settings")
    )
    sums = expr("sum(n_uses) AS n_uses"), expr("sum(n_settings) AS n_settings")
    return (
        by_context.groupBy(*keys, col("setting") % _N_SALT_BUCKETS)
        .agg(*sums)
        .groupBy(*keys)
        .agg(*sums)
    )


def _select_terms(
    occurrences: DataFrame, base_rate: float, seeds: Iterable[str] = ()
) -> set[str]:
    """Select terms to cover the toxic documents that the seeds miss, then add individually significant words.

    Documents are counted by distinct context hash, so a rare word in a cluster of near-duplicates counts once.
    """
    totals = materialize(
        _count_occurrences(occurrences, "form", "n_clean").withColumnRenamed(
            "n_settings", "n_toxic"
        )
    )
    covered_ids = occurrences.where(col("form").isin(*seeds)).select("doc_id")
    uncovered = occurrences.join(covered_ids, "doc_id", "left_anti")
    terms = _greedy_set_cover(
        uncovered.join(broadcast_if_small(totals.select("form", "n_toxic")), "form")
    )

    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    is_eligible = (2 * n_toxic > col("n_uses")) & (n_toxic >= TOXIC_PER_CLEAN * n_clean)
    words = totals.where(is_eligible & ~col("form").endswith(STEM_MARK))
    llr = _log_likelihood_ratio(n_toxic, n_clean, base_rate)

    def collect_new_terms(condition: Column) -> set[str]:
        return {
            form
            for (form,) in words.where(condition).select("form").collect()
            if terms.isdisjoint(_word_and_stems(form))
        }

    terms |= collect_new_terms(llr > _SIGNIFICANCE_THRESHOLD)
    shares_prefix = substring("form", 1, _RELATIVE_LETTERS).isin(
        *(term[:_RELATIVE_LETTERS] for term in terms)
    )
    return terms | collect_new_terms(shares_prefix & (llr > _SIGNIFICANT_RELATIVE))


def _greedy_set_cover(occurrences: DataFrame) -> set[str]:
    """Select terms by repeatedly taking the form with the highest marginal gain on the uncovered documents.

    Gains never increase, so a form that ranks first in all of its documents is selected regardless of order.
    Each iteration selects all such forms at once, using only grouped counts.
    """
    # Among forms that cover the same documents, prefer the longest because it is the most specific.
    length = F.length(rtrim("form", lit(STEM_MARK)))
    gain = col("n_settings") - TOXIC_PER_CLEAN * col("n_clean")
    terms = set()
    rank_key = struct(
        array(-gain, -col("n_toxic"), -length).alias("priority"), "form", "n_uses"
    )
    while True:
        occurrences = materialize(occurrences)
        candidates = _count_occurrences(
            occurrences, "form", "n_clean", "n_toxic"
        ).where(gain >= _MIN_GAIN)
        rankings = materialize(candidates.select("form", rank_key.alias("standing")))
        if not (n_forms := rankings.count()):
            return terms
        occurrences = occurrences.join(broadcast_if_small(rankings, n_forms), "form")
        best_per_doc = occurrences.groupBy("doc_id").agg(
            F.min("standing").alias("best")
        )
        selected = materialize(
            best_per_doc.groupBy("best.form", "best.n_uses")
            .count()
            .where("count = n_uses")
        )
        terms.update(forms := [row.form for row in selected.collect()])
        covered_ids = occurrences.join(
            broadcast_if_small(selected, len(forms)), "form"
        ).select("doc_id")
        occurrences = occurrences.drop("standing").join(
            covered_ids, "doc_id", "left_anti"
        )


def _log_likelihood_ratio(n_toxic: Column, n_clean: Column, base_rate: float) -> Column:
    outcomes = (n_toxic, base_rate), (n_clean, 1 - base_rate)
    return sum(
        when(n > 0, n * log(n / (n_toxic + n_clean) / rate)).otherwise(0)
        for n, rate in outcomes
    )


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Set each weight to the smoothed toxic rate of the documents with that type of hit, then fit `support`."""
    exact_hits_col = F.filter("hits", lambda hit: hit["kind"] == EXACT)
    is_learned = transform(
        exact_hits_col, lambda hit: hit["term"].isin(*model.learned_terms)
    )
    # Keep the texts whose exact hits are all learned terms, to rescan them once the weights are fitted.
    text_to_rescan = when(array_min(is_learned), col("text"))
    scanned = materialize(
        _with_hits(examples, model).withColumn("text", text_to_rescan)
    )
    hits = scanned.select(
        "doc_id", "label", (size(exact_hits_col) > 0).alias("has_term"), inline("hits")
    )

    # A fuzzy hit is informative only when the document has no exact hit that explains its label.
    exact_hits = hits.where(col("kind") == EXACT)
    fuzzy_hits = hits.where("NOT has_term")
    benign_words = materialize(
        _count_labels(fuzzy_hits, "word")
        .where("n - n_toxic >= 2 AND n > 2 * n_toxic")
        .select("word")
    )
    informative_hits = exact_hits.unionByName(
        fuzzy_hits.join(broadcast_if_small(benign_words), "word", "left_anti")
    )
    counts = {
        (term, kind): (n, n_toxic)
        for term, kind, n, n_toxic in _count_labels(
            informative_hits, "term", "kind"
        ).collect()
    }
    # There is no prior knowledge of a learned term's fuzzy matches, so pool all learned terms to estimate its prior.
    pooled_priors = list(PRIOR_WEIGHTS)
    for kind, prior in enumerate(PRIOR_WEIGHTS):
        term_counts = [
            (0, 0),
            *(counts.get((term, kind), (0, 0)) for term in model.learned_terms),
        ]
        pooled_priors[kind] = _smoothed_toxic_rate(*map(sum, zip(*term_counts)), prior)
    weights = {
        term: tuple(
            _smoothed_toxic_rate(*counts.get((term, kind), (0, 0)), prior)
            for kind, prior in enumerate(priors)
        )
        for term, priors in (
            model.weights | dict.fromkeys(model.learned_terms, pooled_priors)
        ).items()
    }

    distinct_contexts = array_distinct(exact_hits_col["context"])
    single_context_docs = scanned.where(size(distinct_contexts) == 1).withColumn(
        "context", get(distinct_contexts, 0)
    )
    contexts = dict(PRIOR_CONTEXTS)
    for context, n, n_toxic in _count_labels(single_context_docs, "context").collect():
        contexts[context] = _smoothed_toxic_rate(n, n_toxic, PRIOR_CONTEXTS[context])
    allowlist = model.innocent_words | {row.word for row in benign_words.collect()}
    fitted_model = replace(
        model, weights=weights, contexts=contexts, innocent_words=allowlist
    )
    return replace(
        fitted_model, support=_fit_support(scanned.dropna(subset="text"), fitted_model)
    )


def _with_hits(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `hits` column with each text's deduplicated hits, keeping the highest density for each."""
    get_scanner = cache_per_worker(
        examples.sparkSession, ToxicityScanner, asdict(model)
    )

    def deduplicate_hits(hits: list[Hit]) -> list[tuple]:
        sorted_hits = sorted(hits, key=lambda hit: hit.log_density)
        return list(
            {
                hit[: len(_HIT_FIELDS)]: (*hit[: len(_HIT_FIELDS)], hit.log_density)
                for hit in sorted_hits
            }.values()
        )

    hits_col = map_text_batches(
        lambda texts: map(deduplicate_hits, get_scanner().hits(texts)),
        _HITS_TYPE,
        SLICE_BYTES,
    )
    return examples.withColumn("hits", hits_col)


def _fit_support(examples: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit a logistic regression of the label on each text's peak exact-hit log density, with a non-negative slope."""
    peak = expr(
        f"round(array_max(filter(hits, hit -> hit.kind = {EXACT}).log_density), 2) AS peak"
    )
    histogram = (
        _with_hits(examples, model)
        .select(peak, "label")
        .groupBy("peak", "label")
        .count()
        .collect()
    )
    if not histogram:
        return PRIOR_SUPPORT
    peaks, labels, counts = zip(*sorted(histogram))
    features = _SUPPORT_SPREAD * np.column_stack(
        [np.ones(sum(counts)), np.repeat(peaks, counts)]
    )
    intercept, slope = _SUPPORT_SPREAD * logistic_regression(
        features, np.repeat(labels, counts)
    )
    if slope < 0:
        [intercept], slope = (
            _SUPPORT_SPREAD
            * logistic_regression(features[:, :1], np.repeat(labels, counts)),
            0,
        )
    return float(intercept), float(slope)


def _common_spellings(docs: DataFrame, terms: list[str]) -> dict[str, float]:
    """Map each implausibly frequent misspelling to the ratio of its plausible count to its distinct context count."""
    get_lexicon = cache_per_worker(docs.sparkSession, Lexicon, terms)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            batch_matches = set()
            for _, prev_word, word, next_word in find_matching_words(
                get_lexicon(), batch["text"].to_pylist()
            ):
                edits, term = get_lexicon().match(word)
                batch_matches.add(
                    (
                        matched_spelling(word, term) if edits else None,
                        term,
                        _context_hash(prev_word, next_word),
                    )
                )
            yield pa.RecordBatch.from_struct_array(pa.array(batch_matches, _MATCH_TYPE))

    matches = docs.select(text_bytes().alias("text")).mapInArrow(
        find_matches, from_arrow_schema(pa.schema(_MATCH_TYPE))
    )
    counts = materialize(_count_occurrences(matches, "spelling", "term"))
    n_matches = counts.agg(F.sum("n_settings")).first()[0] or 0
    exact_counts = broadcast(
        counts.where("spelling IS NULL").selectExpr("term", "n_settings AS n_exact")
    )
    n_plausible = (
        PLAUSIBLE_USES
        + PLAUSIBLE_OF_TERM * zeroifnull("n_exact")
        + PLAUSIBLE_OF_ALL * n_matches
    )
    ratios = (
        counts.dropna()
        .join(exact_counts, "term", "left")
        .withColumn("share", n_plausible / col("n_settings"))
    )
    return dict(
        ratios.where("share < 1").groupBy("spelling").agg(F.min("share")).collect()
    )


def _smoothed_toxic_rate(n: int, n_toxic: int, prior: float) -> float:
    """Return the toxic rate, smoothed towards `prior` with a pseudocount of one document."""
    return (n_toxic + prior) / (n + 1)


def _count_labels(df: DataFrame, *keys: str) -> DataFrame:
    """Count the distinct documents (`n`) and toxic documents (`n_toxic`) per key."""
    deduplicated = df.select(*keys, "doc_id", "label").distinct()
    return deduplicated.groupBy(*keys).agg(
        count("*").alias("n"), F.sum("label").alias("n_toxic")
    )
