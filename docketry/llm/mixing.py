"""Mixing a corpus to target weights per domain, where a document may belong partly to several.

A domain is whatever a labelled table says: a source, a language, a subject. Everything here is built-in expressions,
and only a few numbers per domain are ever collected.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from docketry.llm.frames import (
    replicate_documents,
    doc_id,
    sample_labelled_texts,
    row_key,
    text_or_empty,
)
from docketry.reporting import log as logger
from docketry.scratch import materialize

MAX_DOMAINS = 64
WORD_BUCKETS = 1 << 16

_WORDS_EXPR = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)"
_BUCKET_EXPR = f"xxhash64(word) & {WORD_BUCKETS - 1} AS bucket"
_SMOOTHING = 0.05
_STEPS_PER_CHECKPOINT = 10
_MIN_IMPROVEMENT = 1e-3


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes on hashed words. `likelihoods` has a row per bucket at most, so it can be broadcast."""

    domains: list[str]
    log_priors: list[float]
    likelihoods: DataFrame

    def memberships(self, docs: DataFrame, evidence_words: int = 12) -> DataFrame:
        """doc_id, row_key, n_tokens (words) and `posteriors`, in the order of `domains`, for each document.

        All words are read, but together they weigh as `evidence_words` at most; naive Bayes would otherwise be sure of
        any long text, even a mixed one. A null or wordless text gets the priors. Rows that are equal in id and text
        are one document.
        """
        numbers = range(len(self.domains))
        words = docs.select(doc_id(), row_key(), text_or_empty()).selectExpr(
            "doc_id", "row_key", f"posexplode_outer({_WORDS_EXPR}) AS (place, word)"
        )
        means = (
            avg(when(isnotnull("place"), zeroifnull(f"domain_{n}"))).alias(f"mean_{n}")
            for n in numbers
        )
        summed = (
            words.selectExpr("doc_id", "row_key", "place", _BUCKET_EXPR)
            .join(broadcast(self.likelihoods), "bucket", "left")
            .groupBy("doc_id", "row_key")
            .agg(
                zeroifnull(F.max("place") + 1).cast("bigint").alias("n_tokens"), *means
            )
        )
        evidence = least("n_tokens", lit(evidence_words))
        logits = array(
            *(self.log_priors[n] + evidence * zeroifnull(f"mean_{n}") for n in numbers)
        )
        return (
            summed.withColumn("logits", logits.cast("array<double>"))
            .selectExpr(
                "*",
                "transform(logits, logit -> exp(logit - array_max(logits))) AS odds",
            )
            .selectExpr(
                "*",
                "transform(odds, own -> own / aggregate(odds, 0D, (a, b) -> a + b)) AS posteriors",
            )
            .select("doc_id", "row_key", "n_tokens", "posteriors")
        )


def train_domain_classifier(
    docs: DataFrame, labelled: DataFrame, max_labels: int = 20_000
) -> DomainClassifier:
    """Learn `labelled.domain` from the whole texts of at most `max_labels` documents, chosen by a hash.

    Null ids and domains are ignored, and so is a domain whose examples have no words.
    """
    examples = sample_labelled_texts(
        docs,
        labelled.select("doc_id", col("domain").cast("string")),
        "domain",
        max_labels,
    )
    words = examples.selectExpr("domain", f"explode({_WORDS_EXPR}) AS word").selectExpr(
        "domain", _BUCKET_EXPR
    )
    counts = materialize(words.groupBy("domain", "bucket").count(), "domain-words")
    totals = dict(sorted(counts.groupBy("domain").sum("count").take(MAX_DOMAINS + 1)))
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"the labelled table has more than {MAX_DOMAINS} domains")
    shares = (
        F.sum(when(col("domain") == name, col("count")).otherwise(0)) / n
        for name, n in totals.items()
    )
    smoothed = (
        F.log((1 - _SMOOTHING) * share + _SMOOTHING / WORD_BUCKETS) for share in shares
    )
    columns = (column.alias(f"domain_{n}") for n, column in enumerate(smoothed))
    likelihoods = counts.groupBy("bucket").agg(F.sum("count").alias("words"), *columns)
    return DomainClassifier(
        list(totals),
        [log(n / sum(totals.values())) for n in totals.values()],
        likelihoods,
    )


def expected_tokens(rated: DataFrame, domain_count: int) -> list[float]:
    """Per domain, the tokens that a draw at the documents' rates is expected to hold."""
    sums = (
        f"zeroifnull(sum(rate * n_tokens * posteriors[{n}]))"
        for n in range(domain_count)
    )
    return rated.selectExpr(f"array({', '.join(sums)})", "count(*)").first()[0]


def fit_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    token_factor: float = 1.0,
    max_rate: float = inf,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> DataFrame:
    """Add to stored memberships a nonnegative `rate`, by projected gradient descent on squared errors.

    The targets split `token_factor` times the corpus's tokens in proportion to `weights`. Errors are divided by their
    domain's size and gradients by their document's, which makes 1 a safe step size. Each step is one aggregation. The
    descent ends when every domain is within `tolerance` of the budget from its target; if the targets are out of reach
    it ends near the least error, with a warning. Without tokens or domains all rates stay equal. Rates have no upper
    bound unless `max_rate` sets one, which can put the target of a small domain out of reach.
    """
    sizes = expected_tokens(memberships.withColumn("rate", lit(1.0)), len(weights))
    rated = memberships.withColumn("rate", lit(float(min(token_factor, max_rate))))
    budget = token_factor * sum(sizes)
    if not budget or not sum(weights):
        return rated
    targets = [budget * weight / sum(weights) for weight in weights]
    last_loss = float("inf")
    for step in range(1, max_steps + 1):
        errors = [
            found - wanted
            for found, wanted in zip(expected_tokens(rated, len(weights)), targets)
        ]
        if max(map(abs, errors)) <= tolerance * budget:
            return rated
        slopes = [error / max(size, 1) for error, size in zip(errors, sizes)]
        loss = sum(slope * error for slope, error in zip(slopes, errors))
        if last_loss - loss < _MIN_IMPROVEMENT * min(loss, tolerance * budget):
            break
        last_loss = loss
        descended = col("rate") - sum(
            col("posteriors")[n] * slope for n, slope in enumerate(slopes)
        )
        rated = rated.withColumn(
            "rate", least(greatest(descended, lit(0.0)), lit(max_rate))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            rated = materialize(rated, "rates")
    logger.warning(
        "the mix misses a target by %.2g of all tokens", max(map(abs, errors)) / budget
    )
    return rated


def plan_mix(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    other_weight: float = 0.0,
    token_factor: float = 1.0,
    max_rate: float = inf,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each document appears in a mix with the given weights per domain.

    `labelled` has doc_id and domain for some of the documents. A domain without a weight has `other_weight`, and a
    weight without a domain is ignored. Returns per document, which rows equal in id and text count as one of: doc_id,
    row_key, n_tokens, posteriors by domain, rate, and `copies`, the rate rounded up or down by a seeded hash. A null or
    wordless text has no tokens and is rated like an average document. Without labels nothing is reweighted. A document
    is repeated as often as the weights call for, unless `max_rate` limits that.
    """
    if min(*weights.values(), other_weight, token_factor, max_rate) < 0:
        raise ValueError("weights, token_factor and max_rate must not be negative")
    classifier = train_domain_classifier(docs, labelled)
    memberships = materialize(classifier.memberships(docs), "memberships")
    ordered_weights = [
        weights.get(domain, other_weight) for domain in classifier.domains
    ]
    chance = shiftrightunsigned(xxhash64("row_key", lit(seed)), 24) / 2.0**40
    return fit_rates(memberships, ordered_weights, token_factor, max_rate).withColumns(
        {
            "posteriors": map_from_arrays(
                lit(classifier.domains).cast("array<string>"), "posteriors"
            ),
            "copies": floor(col("rate") + chance).cast("int"),
        }
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The rows of `docs` with all their columns, each as often as the plan says."""
    return replicate_documents(docs, plan, col("copies"))
