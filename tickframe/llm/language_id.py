"""Identify the language of web pages by combining four signals with Bayes' rule.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The text likelihood comes from a byte trigram model. The reliability of declared languages and each
host's language distribution are estimated from the crawl itself, by summing text-only predictions.
Priors are smoothed hierarchically: host towards domain, domain towards top-level domain (TLD), and
TLD towards the whole crawl, with a boost for the language of the TLD's country. For long texts the
text likelihood dominates; short or empty ones are decided by the other signals.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import (
    to_byte_buffer,
    map_texts,
    sizes_to_offsets,
    iter_slices,
)
from tickframe.llm.corpus import skew_safe_join, to_valid_utf8
from tickframe.sources.tables import materialize, small_table

UNDETERMINED_LANGUAGE = "und"

# The model is a matrix of languages by hashed trigrams, so these two constants bound its size.
MAX_LANGUAGES = 256
_TRIGRAM_BITS = 16

# Country-code TLDs, keyed by the country's main language.
COUNTRY_SUFFIXES = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de li",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "fr mc",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

# Prior odds, which crawl data can outweigh: how much a country-code TLD favours its language, and
# how much more likely a page is to declare its true language than any given other one.
_COUNTRY_ODDS = 20.0
_DECLARATION_ODDS = 30.0
# Pseudo-count: the weight of each prior, in pages, at the next level of the hierarchy.
_SMOOTHING_PAGES = 5.0
_TRIGRAM_SMOOTHING = 0.1

_HOST_LEVELS = ("suffix", "domain", "host")
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
)
_HTML_ENTITY_PATTERN = re.compile(r"&#?\w{1,32};?")
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?content\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*[^/?#:\s.])"
)
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed byte trigrams, with one row per entry of sorted ``languages``."""

    languages: Sequence[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, text: Column) -> Column:
        """Return an array column with the log-likelihood of the full text under each language.

        HTML character references, such as ``&auml;`` and ``&#228;``, are decoded before scoring.
        """

        def score_texts(texts: pa.Array) -> pa.Array:
            trigrams, offsets = _hash_trigrams(_unescape_html(texts))
            text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
            sums = [
                np.bincount(text_indices, row[trigrams], len(texts))
                for row in self.log_probabilities
            ]
            # Each byte appears in three trigrams, so divide by 3 to count it once.
            scores = np.column_stack(sums).ravel() / 3
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(sums), scores
            )

        return map_texts(score_texts, "array<double>", text)


def _unescape_html(texts: pa.Array) -> pa.Array:
    has_ampersand = pc.match_substring(texts, "&")
    unescaped = [
        _HTML_ENTITY_PATTERN.sub(lambda match: unescape(match[0]), text)
        for text in texts.filter(has_ampersand).to_pylist()
    ]
    return pc.replace_with_mask(texts, has_ampersand, pa.array(unescaped, texts.type))


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed trigram centred on each letter byte, and each text's trigram offsets."""
    letter_lookup = np.arange(256, dtype=np.uint32)
    letter_lookup[: ord("a")] = letter_lookup[ord("z") + 1 : 0x80] = 0
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = to_byte_buffer(padded)
    letter_bytes = letter_lookup[data]
    packed = (
        np.roll(letter_bytes, 1) << 16 | letter_bytes << 8 | np.roll(letter_bytes, -1)
    )
    hashed = packed[letter_bytes > 0] * np.uint32(2654435761) >> (32 - _TRIGRAM_BITS)
    return hashed.astype(np.intp), sizes_to_offsets(letter_bytes > 0)[offsets]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _TRIGRAM_BITS, np.int64))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_slice in iter_slices(texts):
                totals[language] += np.bincount(
                    _hash_trigrams(texts[text_slice])[0], None, 1 << _TRIGRAM_BITS
                )
    for language, counts in totals.items():
        observed = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": language << _TRIGRAM_BITS | observed, "count": counts[observed]}
        )


def fit_text_model(labelled: DataFrame) -> TextModel:
    """Fit a trigram model on each full ``text``, labelled by a ``lang`` code such as ``en``.

    Rows with a null or empty language or text are skipped, and duplicate rows are each counted.
    Every model also includes ``UNDETERMINED_LANGUAGE``, which has a uniform trigram distribution.
    It scores highest for text unlike all the trained languages, such as text in another script. A
    language needs about 10 KB of training text before unseen trigrams count strongly against it.
    """
    code = F.regexp_extract(F.lower("lang"), "[a-z]+", 0).alias("code")
    texts = labelled.select(code, to_valid_utf8("text").alias("text")).filter(
        "code != '' AND text != ''"
    )
    codes = texts.select("code").distinct().take(MAX_LANGUAGES + 1)
    if len(codes) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    languages = sorted({UNDETERMINED_LANGUAGE, *(row.code for row in codes)})

    indexed = texts.withColumn(
        "language", F.array_position(F.lit(languages), F.col("code")) - 1
    )
    partial_counts = indexed.drop("code").mapInArrow(
        _count_trigrams, "cell long, count long"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.full((len(languages), 1 << _TRIGRAM_BITS), _TRIGRAM_SMOOTHING)
    counts.ravel()[cell_counts["cell"].to_numpy()] += cell_counts["count"].to_numpy()
    return TextModel(
        languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
    )


def _normalise_weights(weights: Column | str) -> Column:
    """Scale an array column so that its elements sum to 1."""
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda total, weight: total + weight,
        lambda total: F.transform(weights, lambda weight: weight / total),
    )


def _extract_first_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def _softmax(scores_col: str) -> Column:
    return _normalise_weights(
        F.transform(scores_col, lambda score: F.exp(score - F.array_max(scores_col)))
    )


def _extract_page_features(pages: DataFrame, model: TextModel) -> DataFrame:
    """Materialize each page's host, declared language and text likelihoods, dropping the HTML."""
    html = to_valid_utf8("html")
    declared = F.coalesce(
        *(_extract_first_match(html, pattern) for pattern in _LANG_DECLARATION_PATTERNS)
    )
    parsed = pages.select(
        "page_id",
        _extract_first_match(F.lower("url"), _HOST_PATTERN).alias("host"),
        F.lower(declared).alias("declared_lang"),
        model.log_likelihoods(F.regexp_replace(html, _MARKUP_PATTERN, " ")).alias(
            "text_scores"
        ),
    )
    domain = F.coalesce(_extract_first_match("host", _DOMAIN_PATTERN), "host")
    has_text = F.array_min("text_scores") < 0
    # Pages without text get zero votes, so they do not affect the priors of other pages.
    votes = F.when(has_text, _softmax("text_scores")).otherwise(
        F.lit([0.0] * len(model.languages))
    )
    columns = {
        "domain": domain,
        "suffix": F.substring_index("host", ".", -1),
        "votes": votes,
    }
    return materialize(parsed.withColumns(columns), "language-evidence")


def _sum_votes_by(features: DataFrame, key: str, languages: Sequence[str]) -> DataFrame:
    sums = F.array(*(F.sum(F.col("votes")[i]) for i in range(len(languages))))
    return (
        features.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(sums.alias(f"{key}_votes"))
    )


def _compute_crawl_statistics(
    features: DataFrame, languages: Sequence[str]
) -> tuple[list, list]:
    """Estimate P(language) and P(declared | language), which has one row per declared language."""
    num_languages = len(languages)
    counts = np.zeros((num_languages + 1, num_languages))
    for declared, votes in _sum_votes_by(features, "declared", languages).collect():
        counts[declared] = votes
    language_counts = counts.sum(0) + _SMOOTHING_PAGES / num_languages
    prior_odds = 1 + (_DECLARATION_ODDS - 1) * np.eye(num_languages)
    declared_counts = counts[1:] + _SMOOTHING_PAGES * prior_odds / prior_odds.sum(0)
    return (language_counts / language_counts.sum()).tolist(), (
        declared_counts / declared_counts.sum(0)
    ).tolist()


def _with_host_prior(
    features: DataFrame, languages: Sequence[str], global_prior: list
) -> DataFrame:
    """Add a ``prior`` column, refined from TLD to domain to host.

    Each level excludes the pages counted at the next level, and a page never contributes to its
    own prior (leave-one-out).
    """
    pages = features
    for level in _HOST_LEVELS:
        totals = materialize(
            _sum_votes_by(features, level, languages), f"{level}-languages"
        )
        pages = skew_safe_join(pages, totals, [level], "page_id", "left")
    tld_matches = [
        F.col("suffix").isin(COUNTRY_SUFFIXES.get(lang, "").split())
        for lang in languages
    ]
    boosted = [
        F.when(is_match, _COUNTRY_ODDS * p).otherwise(p)
        for is_match, p in zip(tld_matches, global_prior)
    ]
    pages = pages.withColumn("prior", F.array(*boosted)).withColumn(
        "prior", _normalise_weights("prior")
    )
    for parent_col, child_col in pairwise(
        [*(f"{level}_votes" for level in _HOST_LEVELS), "votes"]
    ):
        weights = F.transform(
            "prior",
            lambda prior, i: F.greatest(
                F.col(parent_col)[i] - F.col(child_col)[i], F.lit(0.0)
            )
            + _SMOOTHING_PAGES * prior,
        )
        pages = pages.withColumn("prior", weights).withColumn(
            "prior", _normalise_weights("prior")
        )
    return pages


def identify_languages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Predict ``lang`` and its ``confidence`` for each row of ``page_id``, ``url`` and ``html``.

    Also returns the ``host`` and the prediction from each signal on its own: ``text_lang``,
    ``declared_lang`` and ``host_lang``.

    Null or empty HTML has no text or declared language, and long pages are scored in full. A null
    or unparseable URL falls back to the crawl-wide prior. A declared language that is not in the
    model is reported but not used. Ties are broken alphabetically. The id is passed through
    unchanged and may be null. Duplicate rows are each counted and get identical results. Other
    columns are ignored, regardless of name. Empty input gives empty output.
    """
    languages = F.lit(list(model.languages))
    declared_index = F.coalesce(
        F.array_position(languages, F.col("declared_lang")), F.lit(0)
    )
    features = _extract_page_features(pages, model).withColumn(
        "declared", declared_index.cast("int")
    )
    global_prior, declared_probs = _compute_crawl_statistics(features, model.languages)
    # Small enough to broadcast: one row per language, plus one for pages that declare none of them.
    declared_lookup = small_table(
        pages.sparkSession,
        "declared int, chances array<double>",
        list(enumerate([[1.0] * len(global_prior), *declared_probs])),
    )
    enriched = _with_host_prior(features, model.languages, global_prior)
    enriched = enriched.join(F.broadcast(declared_lookup), "declared")
    scores = F.transform(
        "text_scores",
        lambda score, i: score + F.log(F.col("chances")[i] * F.col("prior")[i]),
    )

    def argmax_language(scores_col: str) -> Column:
        return languages[F.array_position(scores_col, F.array_max(scores_col)) - 1]

    return enriched.withColumn("scores", scores).select(
        "page_id",
        argmax_language("scores").alias("lang"),
        F.round(F.array_max(_softmax("scores")), 9).alias("confidence"),
        "host",
        F.when(F.array_max("votes") > 0, argmax_language("votes")).alias("text_lang"),
        "declared_lang",
        argmax_language("prior").alias("host_lang"),
    )
