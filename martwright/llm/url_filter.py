"""Allow or block URLs using explicit rules, falling back to a trained model.

The model is a logistic regression on the hashed character n-grams of host and path. It is fitted on
a small labelled table, and its fixed-size weight vector is broadcast, so scoring needs no shuffle.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from martwright.llm.arrays import chunk_bounds, lengths_to_offsets, concat_ranges, mix64
from martwright.llm.corpus import ascii_lower

ALLOW, BLOCK = "allow", "block"
NUM_FEATURES = 1 << 18
NGRAM_SIZES = (3, 4, 5)
MAX_EXAMPLES = 10_000
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> list[Column]:
    """Extract `host` (ASCII-lowercased) and `path`. Both are empty if `url` is null or lacks `://`."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_PATH_PATTERN, n) for n in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching rule, such as 'example.org/en/', breaking ties by rule order.

    A rule matches its domain and all subdomains when the URL path starts with the rule's path.
    """
    matches = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, path_prefix = rule.partition("/")
        in_domain = (host == domain) | host.endswith(f".{domain}")
        matches.append(when(in_domain & path.startswith(slash + path_prefix), rule))
    return coalesce(*matches, lit(None).cast("string"))


class _Features(NamedTuple):
    """A sparse feature matrix in COO format, with one row for each of `count` URLs."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def block_chances(self, weights: np.ndarray) -> np.ndarray:
        margins = np.bincount(
            self.rows, self.values * weights[self.columns], self.count
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)


def _extract_features(hosts: pa.Array, paths: pa.Array) -> _Features:
    """Hash host and path n-grams, normalised by length so a long path can't outweigh its host."""
    url_indices, entries = np.arange(len(hosts)), []
    for field_id, parts in enumerate([hosts, paths], 1):
        padded_parts = [f"^{part}$" for part in pc.ascii_lower(parts).to_pylist()]
        lengths = np.array([len(part) for part in padded_parts], np.int64)
        code_points = np.frombuffer("".join(padded_parts).encode("utf-32-le"), "<u4")
        hashes = np.full(len(code_points) + 1, field_id << 32, np.uint64)
        for size in range(1, max(NGRAM_SIZES) + 1):
            hashes = mix64(hashes[:-1] + code_points[size - 1 :])
            if size in NGRAM_SIZES:
                counts = np.maximum(lengths - size + 1, 0)
                rows = np.repeat(url_indices, counts)
                columns = (
                    hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
                    % NUM_FEATURES
                )
                entries.append((rows, columns.astype(np.int64), lengths[rows] ** -0.5))
    return _Features(len(hosts), *map(np.concatenate, zip(*entries)))


def _fit(
    features: _Features, labels: np.ndarray, reg_param: float, num_iterations: int
) -> np.ndarray:
    """Minimise the L2-regularised log loss with Nesterov's accelerated gradient descent.

    Class weights are balanced and there is no intercept, so no URL is blocked without evidence.
    """
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    compact = features._replace(columns=columns)
    sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels]

    def loss_gradient(residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            columns,
            compact.values * (sample_weights * residuals)[compact.rows],
            len(active_columns),
        )

    # The weighted Gram matrix is non-negative, so its largest row sum bounds the loss's curvature.
    curvature = (
        loss_gradient(np.bincount(compact.rows, compact.values)).max(initial=0) / 4
        + reg_param
    )
    current = lookahead = np.zeros(len(active_columns))
    for step in range(num_iterations):
        gradient = (
            loss_gradient(compact.block_chances(lookahead) - labels)
            + reg_param * lookahead
        )
        previous = current
        current = lookahead - gradient / curvature
        lookahead = current + step / (step + 3) * (current - previous)
    weights = np.zeros(NUM_FEATURES)
    weights[active_columns] = current
    return weights


class UrlModel:
    def __init__(self, weights: Broadcast):
        self.weights = weights

    def block_chance(self, host: Column, path: Column) -> Column:
        weights = self.weights

        @arrow_udf("double")
        def predict_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            urls = pc.binary_join_element_wise(hosts, paths, pa.scalar("", hosts.type))
            chunk_probabilities = [
                _extract_features(hosts[bounds], paths[bounds]).block_chances(
                    weights.value
                )
                for bounds in chunk_bounds(urls, 1 << 19)
            ]
            return pa.array(np.concatenate([[], *chunk_probabilities]))

        return predict_probability(host, path)


def fit_url_model(
    labelled_urls: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    reg_param: float = 1e-4,
    num_iterations: int = 200,
) -> UrlModel:
    """Fit a model on at most `max_examples` rows of `labelled_urls` (url, blocked), sampled by hash.

    Unlabelled rows and duplicates are dropped, and a URL with both labels counts towards both
    classes. With no examples, every URL gets a block probability of 0.5.
    """
    examples = (
        labelled_urls.select(
            *split_url(col("url")), col("blocked").cast("boolean").cast("int")
        )
        .dropna()
        .distinct()
        .orderBy(xxhash64("host", "path", "blocked"))
        .limit(max_examples)
        .toArrow()
    )
    features = _extract_features(
        examples["host"].combine_chunks(), examples["path"].combine_chunks()
    )
    weights = _fit(features, examples["blocked"].to_numpy(), reg_param, num_iterations)
    return UrlModel(labelled_urls.sparkSession.sparkContext.broadcast(weights))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str]
) -> DataFrame:
    """Classify `pages` (page_id, url), returning page_id, host, path, rule, verdict and block_chance.

    `rules` maps each rule to 'allow' or 'block'. If no rule matches, a URL is blocked when its block
    probability exceeds 0.5; null or malformed URLs have no n-grams and are allowed. Rows are
    classified independently, so null and duplicate ids are preserved. Other columns are ignored,
    and empty input produces empty output.
    """
    host = col("host")
    path = col("path")
    block_probability = col("block_chance")
    rule_verdicts = [
        when(col("rule") == rule, verdict) for rule, verdict in rules.items()
    ]
    verdict = coalesce(
        *rule_verdicts, when(block_probability > 0.5, BLOCK).otherwise(ALLOW)
    )
    return (
        pages.select("page_id", *split_url(col("url")))
        .withColumn("rule", longest_matching_rule(host, path, rules))
        .withColumn("block_chance", model.block_chance(host, path))
        .select(
            "page_id", host, path, "rule", verdict.alias("verdict"), block_probability
        )
    )
