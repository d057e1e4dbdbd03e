"""Allow or block URLs using host and path rules, falling back to gradient-boosted trees on URL features."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import (
    bind,
    column,
    lower_ascii,
    make_unique_column_name,
    with_struct_fields,
)
from martwright.operators.joins import lookup_join
from martwright.runtime import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Each suffix's block rate is smoothed towards a prior of 0.5, weighted as this many URLs.
_SUFFIX_PRIOR = 20
_N_FOLDS = 5


class UrlClassifier:
    """A gradient-boosted tree classifier that predicts the probability that a URL should be blocked."""

    def __init__(
        self,
        suffixes: DataFrame,
        trees: GBTClassificationModel | None,
        blocked_share: float,
    ):
        self.suffixes = suffixes
        self.trees = trees
        self.blocked_share = blocked_share

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        *,
        max_rows: int = 100_000,
        n_trees: int = 15,
        depth: int = 4,
        seed: int = 0,
    ) -> UrlClassifier:
        """Train on the ``url`` and ``blocked`` columns, ignoring rows where either is null.

        Host suffix statistics use all rows. The trees are fitted on a hash-based sample of at most ``max_rows``
        distinct rows, using out-of-fold statistics to prevent target leakage. If the sample does not contain both
        classes, every URL is scored with the sample's block rate, or 0 if the sample is empty.
        """
        deduplicated = materialize(
            labelled.select("url", F.col("blocked").cast("int")).dropna().distinct()
        )
        with_folds = deduplicated.withColumns(
            {
                "suffix": _suffix(F.col("url")),
                "fold": F.pmod(F.hash("url"), F.lit(_N_FOLDS)),
            }
        )
        out_of_fold_masks = [F.col("fold") != fold for fold in range(_N_FOLDS + 1)]
        is_blocked = F.col("blocked") == 1
        out_of_fold_features = [
            _suffix_features(F.count_if(mask), F.count_if(mask & is_blocked))
            for mask in out_of_fold_masks
        ]
        suffix_stats = materialize(
            with_folds.groupBy("suffix").agg(
                F.array(*out_of_fold_features).alias("without_fold")
            )
        )

        sample = with_folds.orderBy(F.xxhash64(F.lit(seed), "url", "blocked")).limit(
            max_rows
        )
        features = F.concat(
            lexical_features(F.col("url")), F.col("without_fold")[F.col("fold")]
        )
        train_df = materialize(
            lookup_join(sample, suffix_stats, "suffix").select(
                features.alias("features"), "blocked"
            )
        )
        block_rate = train_df.agg(F.avg("blocked")).first()[0] or 0.0
        model = None
        if 0 < block_rate < 1:
            estimator = GBTClassifier(
                labelCol="blocked",
                maxIter=n_trees,
                maxDepth=depth,
                stepSize=0.3,
                seed=seed,
            )
            model = estimator.fit(
                train_df.withColumn("features", array_to_vector("features"))
            )
        return cls(
            suffix_stats.select("suffix", F.col("without_fold")[_N_FOLDS]),
            model,
            block_rate,
        )

    def score(self, pages: DataFrame, url_col: str = "url") -> DataFrame:
        """Add or replace ``block_score``. A null URL is scored as an empty string."""
        if self.trees is None:
            return pages.withColumn("block_score", F.lit(self.blocked_share))
        temp_cols = [
            make_unique_column_name(pages, name)
            for name in ("_suffix", "_known", "_features", "_probability")
        ]
        suffix_col, stats_col, features_col, probability_col = temp_cols
        joined = lookup_join(
            pages.withColumn(suffix_col, _suffix(column(url_col))),
            self.suffixes.toDF(suffix_col, stats_col),
            suffix_col,
        )
        features = F.concat(
            lexical_features(column(url_col)),
            F.coalesce(stats_col, _suffix_features(F.lit(0), F.lit(0))),
        )
        model = self.trees
        column_params = {
            model.featuresCol: features_col,
            model.probabilityCol: probability_col,
        }
        disabled_outputs = {model.predictionCol: "", model.rawPredictionCol: ""}
        scored = model.transform(
            joined.withColumn(features_col, array_to_vector(features)),
            column_params | disabled_outputs,
        )
        return scored.withColumn(
            "block_score", vector_to_array(F.col(probability_col))[1]
        ).drop(*temp_cols)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    classifier: UrlClassifier,
    *,
    min_score: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add the :func:`match_rules` columns and ``block_score``, with a non-null ``verdict`` on every row.

    If no rule matches, a URL is blocked when its score exceeds ``min_score``. The verdict depends only on the URL, so
    duplicate rows and nulls in other columns do not affect it. Empty input returns no rows.
    """
    evaluated = match_rules(classifier.score(pages, url_col), rules, url_col=url_col)
    predicted_verdict = F.when(F.col("block_score") > min_score, BLOCK).otherwise(ALLOW)
    return evaluated.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def match_rules(
    pages: DataFrame, rules: DataFrame, *, url_col: str = "url"
) -> DataFrame:
    """Add or replace ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none).

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and can be any size. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. Block rules win ties on length. Rules containing a
    null are ignored. A URL that is null or lacks ``://`` has an empty host and path.
    """
    url = column(url_col)
    host_path_col = make_unique_column_name(pages, "_place")
    best_rule_col = make_unique_column_name(pages, "_best")
    rules = rules.select(
        lower_ascii(F.col("host")).alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    ).dropna()
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    parsed = pages.withColumn(
        host_path_col,
        F.struct(url_host(url).alias("host"), _extract_url_part(url, 2).alias("path")),
    )
    domains = F.array(
        *[
            F.substring_index(F.col(host_path_col)["host"], ".", -n)
            for n in range(1, max_labels + 1)
        ]
    )
    candidate_domains = parsed.select(
        host_path_col, F.explode(F.array_distinct(domains)).alias("domain")
    )
    matches = lookup_join(candidate_domains, rules, "domain", "inner").filter(
        F.startswith(F.col(host_path_col)["path"], "prefix")
    )
    rule_name = F.concat("domain", "prefix")
    best_matches = matches.groupBy(host_path_col).agg(
        F.max(F.struct(F.length(rule_name), "verdict", rule_name.alias("rule"))).alias(
            best_rule_col
        )
    )
    output_fields = F.struct(
        f"{host_path_col}.host",
        f"{host_path_col}.path",
        f"{best_rule_col}.rule",
        f"{best_rule_col}.verdict",
    )
    return with_struct_fields(
        lookup_join(parsed, best_matches, host_path_col), output_fields
    ).drop(host_path_col, best_rule_col)


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the path, query or fragment, lowercasing ASCII letters."""
    return lower_ascii(_extract_url_part(url, 1))


def lexical_features(url: Column) -> Column:
    """Return a feature array of lengths, depths, digit ratios, entropies, and parameter and separator counts."""

    def extract_features(parts: Column) -> Column:
        full_url, host, path, query = (parts[index] for index in range(4))
        features = [
            *(F.length(part) for part in (full_url, host, path, query)),
            *(
                _count(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))
                for part in (full_url, host, path)
            ),
            *(_entropy(part) for part in (full_url, host)),
            _count(path, "[^/]+"),
            _count(host, r"\."),
            _count(host, "-"),
            _count(query, "[^&]+"),
            _count(full_url, "%[0-9A-Fa-f]{2}|@"),
            F.length(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})\z", 1)),
        ]
        return F.array(*features).cast("array<double>")

    return bind(
        F.array(
            F.coalesce(url, F.lit("")),
            url_host(url),
            _extract_url_part(url, 2),
            _extract_url_part(url, 3),
        ),
        extract_features,
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_REGEX, group)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text's characters, in bits."""
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
    )
    return F.aggregate(
        probabilities,
        F.lit(0.0),
        lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0)),
    )


def _suffix(url: Column) -> Column:
    """Return the host's last label (its top-level domain), without the port."""
    return F.substring_index(F.substring_index(url_host(url), ".", -1), ":", 1)


def _suffix_features(n_urls: Column, n_blocked: Column) -> Column:
    """Return a suffix's smoothed block rate and the order of magnitude of its labelled URL count."""
    block_rate = (n_blocked + _SUFFIX_PRIOR / 2) / (n_urls + _SUFFIX_PRIOR)
    return F.array(block_rate, F.floor(F.log10(n_urls + 1)).cast("double"))
