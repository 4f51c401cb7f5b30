"""Detect toxic passages as maximal scoring segments of token log-odds.

Each token is scored by the log-odds of its frequency in toxic versus clean text, with Dirichlet
priors. Stems are counted too, so rare or unseen variants of an insult share the evidence of related
forms. Tokens without clear evidence get one slightly negative default score. A linear scan finds
every maximal scoring segment of a text, and an extreme value distribution fitted to clean text
gives each segment's surprisal for a text of that length. This detects short toxic passages in long
texts without flagging a text for its length alone. The surprisals are summed into document-level
evidence, which logistic regression maps to a probability.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from hoistway.functions.names import column
from hoistway.llm.rows import pack_row, unpack_row
from hoistway.llm.segments import ExtremeValueLaw, Segment, maximal_segments
from hoistway.llm.tasks import (
    MemoCache,
    map_column,
    cache_per_worker,
    iter_slices,
    text_or_empty,
)
from hoistway.operators.skew import ensure_min_parallelism
from hoistway.storage import checkpoint, read_text, require_path, write_text

_TOKEN = re.compile(r"\w+")

# Sentinel token whose count is the total over all tokens.
_ALL_TOKENS = ""

# A stem such as "idio*" matches every token with that prefix.
_SHORTEST_STEM, _LONGEST_STEM = 4, 8
_STEM_WILDCARD = "*"

_N_FOLDS = 5
_MAX_CACHED_TOKENS = 1 << 15

# To enter the lexicon, a form needs this many toxic occurrences and must pass a G-test at p = 0.001.
_MIN_TOXIC_COUNT = 3
_MIN_G_STATISTIC = 10.83

# A passage is significant if at most 1 in 20 clean texts of that length has one scoring as high.
_SURPRISE_THRESHOLD = math.log(20)

_PASSAGE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "surprise": pa.float64()}
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)})


class Lexicon(NamedTuple):
    """Log-odds for the forms (tokens or stems) marked as toxic, and a default for other tokens."""

    marked: dict[str, float]
    other: float

    def log_odds(self, token: str) -> float:
        form_scores = [
            self.marked[form] for form in token_forms(token) if form in self.marked
        ]
        return max(form_scores, default=self.other)


class Calibration(NamedTuple):
    """Parameters that map segment scores to the probability that a text is toxic."""

    law: ExtremeValueLaw = ExtremeValueLaw()
    slope: float = 0.0
    intercept: float = -math.inf

    def evidence(self, scores: Sequence[float], n_tokens: int) -> float:
        """Combine the significant segments using Fisher's method, on a log scale.

        Falls back to the highest-scoring segment if none is significant.
        """
        surprisals = [self.law.surprise(score, n_tokens) for score in scores]
        significant = [value for value in surprisals if value >= _SURPRISE_THRESHOLD]
        if significant or not surprisals:
            return math.log1p(sum(significant))
        e_value = math.exp(min(-max(surprisals), 50))
        return math.log1p(-math.log(-math.expm1(-e_value)))

    def probability(self, scores: Sequence[float], n_tokens: int) -> float:
        return _sigmoid(self.slope * self.evidence(scores, n_tokens) + self.intercept)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon = field(default_factory=lambda: Lexicon({}, -1.0))
    calibration: Calibration = Calibration()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file so it can be reused to score later batches."""
        distribution_params = self.calibration.law._asdict()
        params = {
            **self.lexicon._asdict(),
            **self.calibration._asdict(),
            "law": distribution_params,
        }
        write_text(
            spark,
            path,
            json.dumps(params, ensure_ascii=False, indent=1, sort_keys=True),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        require_path(spark, path)
        params = json.loads(read_text(spark, path))
        return cls(
            Lexicon(params["marked"], params["other"]),
            Calibration(
                ExtremeValueLaw(**params["law"]), params["slope"], params["intercept"]
            ),
        )


def fit_toxicity(
    df: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    prior: float = 1.0,
    min_odds: float = 25.0,
    max_examples: int = 100_000,
    max_tokens: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the texts in `df` that are labelled 1 (toxic) or 0 (clean) in `labels`.

    At most `max_examples` labelled ids are sampled by hash, so they can be broadcast to avoid
    shuffling the corpus. `max_tokens` caps the lexicon size, keeping the most significant forms.
    `prior` is the Dirichlet pseudo-count of each form. A token counts once per text, so repetition
    in one text cannot add it to the lexicon. A lexicon form must be at least `min_odds` times more
    likely in toxic text, which excludes common words from languages or topics with a slightly
    higher toxicity rate. Calibration uses out-of-fold scores.

    Null ids and labels are ignored, an id with both labels is toxic, and identical texts are
    deduplicated. If either class has no examples, the model scores every text as 0.
    """
    if prior <= 0 or min_odds <= 1:
        raise ValueError("The prior must be above 0 and min_odds above 1")
    sampled_labels_df = (
        labels.select(column(key).alias("id"), column(label).cast("int").alias("label"))
        .filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(expr("max(label) = 1 AS toxic"))
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts_df = df.select(column(key).alias("id"), column(text).alias("text"))
    examples_df = checkpoint(
        texts_df.join(broadcast(sampled_labels_df), "id")
        .groupBy(text_or_empty("text").alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", pmod(F.hash("text"), lit(_N_FOLDS)))
    )
    examples_df = ensure_min_parallelism(examples_df)
    *fold_lexicons, full_lexicon = _fit_lexicons(
        examples_df, prior, math.log(min_odds), max_tokens
    )
    return ToxicityModel(
        full_lexicon, _calibrate(examples_df, fold_lexicons, math.log(min_odds))
    )


def score_toxicity(
    df: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    score: str = "score",
    passages: str = "passages",
) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic, and its significant `passages`.

    Each passage has a start and an exclusive end, both in code points, and a `surprise` value.
    Scoring depends only on the text, which may be of any length. A null or empty text gets no
    passages and the lowest score. All rows are preserved, including duplicates; existing columns
    with the output names are replaced.
    """
    get_scorers = _broadcast_scorers(df.sparkSession, [model.lexicon])
    calibration = model.calibration

    def score_batch(texts: pa.Array) -> list[tuple]:
        return [
            _score_text(text, get_scorers()[0], calibration)
            for text in texts.to_pylist()
        ]

    scored_df = pack_row(
        df, verdict=map_column(text_or_empty(text), score_batch, _RESULT_TYPE)
    )
    return unpack_row(
        scored_df, **{score: col("verdict.score"), passages: col("verdict.passages")}
    )


def drop_toxic(
    df: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, with their columns unchanged."""
    scored_df = score_toxicity(pack_row(df, text=column(text)), model)
    return unpack_row(scored_df.filter(col("score") < threshold))


def token_forms(token: str) -> list[str]:
    """Return a token's stems, shortest first, followed by the token itself."""
    lengths = range(_SHORTEST_STEM, min(len(token), _LONGEST_STEM) + 1)
    return [*(token[:length] + _STEM_WILDCARD for length in lengths), token]


def _tokens(text: str) -> list[str]:
    # The dotted capital I is the only letter that grows when lowercased, which would shift offsets.
    return _TOKEN.findall(text.replace("İ", "i").lower())


class _Scorer:
    """A per-worker scorer that looks up only tokens sharing a prefix with a lexicon form."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._start_of = itemgetter(slice(_SHORTEST_STEM))
        self._starts = set(map(self._start_of, lexicon.marked))
        self._log_odds = MemoCache(lexicon.log_odds, _MAX_CACHED_TOKENS)
        self._other = lexicon.other

    def scan(self, text: str) -> tuple[list[Segment], int]:
        """Return a text's maximal scoring segments and its token count."""
        tokens = _tokens(text)
        prefix_matches = map(self._starts.__contains__, map(self._start_of, tokens))
        indices = np.flatnonzero(np.fromiter(prefix_matches, bool, len(tokens)))
        scores = np.full(len(tokens), self._other)
        scores[indices] = [self._log_odds[tokens[index]] for index in indices.tolist()]
        return maximal_segments(scores), len(tokens)


def _score_text(
    text: str, scorer: _Scorer, calibration: Calibration
) -> tuple[float, list[tuple]]:
    segments, n_tokens = scorer.scan(text)
    passages, spans = [], None
    for start, end, score in segments:
        if (
            surprisal := calibration.law.surprise(score, n_tokens)
        ) >= _SURPRISE_THRESHOLD:
            spans = spans or [match.span() for match in _TOKEN.finditer(text)]
            passages.append((spans[start][0], spans[end - 1][1], surprisal))
    return (
        calibration.probability([segment.score for segment in segments], n_tokens),
        passages,
    )


def _broadcast_scorers(
    spark: SparkSession, lexicons: Sequence[Lexicon]
) -> Callable[[], list[_Scorer]]:
    lexicon_tuples = [tuple(lexicon) for lexicon in lexicons]
    return cache_per_worker(
        spark,
        lambda tuples: [_Scorer(Lexicon(*fields)) for fields in tuples],
        lexicon_tuples,
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        doc_frequencies = defaultdict(Counter)
        for example in chunk.to_pylist():
            doc_frequencies[example["fold"], example["toxic"]].update(
                set(_tokens(example["text"]))
            )
        for (fold, toxic), counts in doc_frequencies.items():
            counts[_ALL_TOKENS] = counts.total()
            yield pa.record_batch(
                {
                    "token": list(counts),
                    "fold": np.full(len(counts), fold),
                    "toxic": np.full(len(counts), toxic),
                    "uses": list(counts.values()),
                }
            )


def _form_counts(examples_df: DataFrame) -> DataFrame:
    """Count each form's toxic and clean occurrences, holding out each fold in turn.

    The `without` column is the held-out fold, or `_N_FOLDS` for the counts over all examples.
    """
    partial_counts_df = examples_df.mapInArrow(
        _count_tokens, "token string, fold bigint, toxic boolean, uses bigint"
    )
    folds = range(_N_FOLDS + 1)
    token_counts_df = partial_counts_df.groupBy("token").agg(
        *[
            expr(f"sum(if(fold != {fold} AND {condition}, uses, 0)) AS {label}_{fold}")
            for label, condition in (("toxic", "toxic"), ("clean", "NOT toxic"))
            for fold in folds
        ]
    )
    stem_exprs = ", ".join(
        f"if(length(token) >= {length}, left(token, {length}) || '{_STEM_WILDCARD}', NULL)"
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    )

    def sum_excluding_fold(fold: int) -> Column:
        return struct(
            *[F.sum(f"{label}_{fold}").alias(label) for label in ("toxic", "clean")]
        )

    # Token counts are final here, so a token too rare for the lexicon only contributes to its stems.
    keep_condition = (
        f"toxic_{_N_FOLDS} >= {_MIN_TOXIC_COUNT} OR token = '{_ALL_TOKENS}'"
    )
    return (
        token_counts_df.selectExpr(
            "*",
            f"explode(array({stem_exprs}, if({keep_condition}, token, NULL))) AS form",
        )
        .filter("form IS NOT NULL")
        .groupBy("form")
        .agg(array(*map(sum_excluding_fold, folds)).alias("counts"))
        .select("form", posexplode("counts").alias("without", "own"))
        .filter((col("own.toxic") >= _MIN_TOXIC_COUNT) | (col("form") == _ALL_TOKENS))
    )


def _fit_lexicons(
    examples_df: DataFrame, prior: float, min_score: float, max_tokens: int
) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples."""
    counts_df = checkpoint(_form_counts(examples_df))
    totals_df = counts_df.filter(col("form") == _ALL_TOKENS).selectExpr(
        "without", "own AS total"
    )
    totals_df = totals_df.filter("total.toxic > 0 AND total.clean > 0")

    def class_fraction_expr(label: str) -> str:
        return f"(total.{label} / (total.toxic + total.clean))"

    def log_frequency_expr(label: str) -> str:
        return f"ln((own.{label} + {prior}D * {class_fraction_expr(label)}) / total.{label})"

    def deviance_expr(label: str) -> str:
        expected = f"(own.toxic + own.clean) * {class_fraction_expr(label)}"
        return f"2 * own.{label} * ln(greatest(own.{label}, 1) / ({expected}))"

    lexicon_rows = (
        counts_df.join(broadcast(totals_df), "without")
        .selectExpr(
            "without",
            "form",
            f"{log_frequency_expr('toxic')} - {log_frequency_expr('clean')} AS log_odds",
            f"{deviance_expr('toxic')} + {deviance_expr('clean')} AS g",
            "own.toxic / (total.toxic + 1) AS toxic_share",
            "own.clean / (total.clean + 1) AS clean_share",
        )
        .filter((col("g") >= _MIN_G_STATISTIC) & (col("log_odds") >= min_score))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY without ORDER BY g DESC, form) AS place",
        )
        .filter(col("place") <= max_tokens)
        .collect()
    )
    return [
        _build_lexicon([row for row in lexicon_rows if row.without == fold])
        for fold in range(_N_FOLDS + 1)
    ]


def _build_lexicon(rows: Sequence[Row]) -> Lexicon:
    form_scores = {row.form: row.log_odds for row in rows}

    def is_outermost(form: str) -> bool:
        return form == next(
            filter(form_scores.__contains__, token_forms(form.rstrip(_STEM_WILDCARD)))
        )

    # Forms overlap, so skip those covered by another lexicon stem to avoid double-counting tokens.
    outermost_rows = [row for row in rows if is_outermost(row.form)]
    log_other_toxic = math.log1p(-math.fsum(row.toxic_share for row in outermost_rows))
    log_other_clean = math.log1p(-math.fsum(row.clean_share for row in outermost_rows))
    return Lexicon(form_scores, log_other_toxic - log_other_clean)


def _calibrate(
    examples_df: DataFrame, fold_lexicons: Sequence[Lexicon], min_score: float
) -> Calibration:
    get_scorers = _broadcast_scorers(examples_df.sparkSession, fold_lexicons)

    def scan_batch(rows: pa.StructArray) -> list[tuple]:
        scans = (
            get_scorers()[row["fold"]].scan(row["text"]) for row in rows.to_pylist()
        )
        return [
            ([segment.score for segment in segments], n_tokens)
            for segments, n_tokens in scans
        ]

    scan_type = pa.struct({"scores": pa.list_(pa.float64()), "n_tokens": pa.int64()})
    scanned_df = checkpoint(
        examples_df.select(
            "toxic",
            map_column(struct("fold", "text"), scan_batch, scan_type).alias("scan"),
        )
    )
    calibration = Calibration(
        _fit_extreme_value_law(
            scanned_df.filter("NOT toxic").select("scan.*"), min_score
        )
    )

    def compute_evidence(scans: pa.StructArray) -> list[float]:
        return [calibration.evidence(**scan) for scan in scans.to_pylist()]

    # Evidence is on a log scale, so rounding leaves at most a few thousand rows to collect.
    histogram = (
        scanned_df.withColumn(
            "evidence", map_column(col("scan"), compute_evidence, pa.float64())
        )
        .groupBy(F.round("evidence", 2))
        .agg(count_if("toxic"), count("*"))
        .collect()
    )
    return calibration._replace(
        **_fit_logistic_curve(*np.array(sorted(histogram), float).reshape(-1, 3).T)
    )


def _fit_extreme_value_law(clean_df: DataFrame, min_score: float) -> ExtremeValueLaw:
    """Estimate the segment rate and score tail decay of clean text using peaks over threshold.

    One pseudo-observation shrinks the decay towards 1, its theoretical value for log-odds.
    """
    excess_expr = (
        f"aggregate(scores, 0D, (total, score) -> total + score - {min_score}D)"
    )
    totals = clean_df.selectExpr(
        "sum(n_tokens)", "sum(size(scores))", f"sum({excess_expr})"
    ).first()
    n_tokens, n_segments, total_excess = ((value or 0) + 1 for value in totals)
    decay = n_segments / total_excess
    return ExtremeValueLaw(decay, math.log(n_segments / n_tokens) + decay * min_score)


def _fit_logistic_curve(
    evidence: np.ndarray, n_toxic: np.ndarray, n_texts: np.ndarray
) -> dict[str, float]:
    """Fit a univariate logistic regression.

    A small L2 penalty keeps the weights finite under perfect separation.
    """
    if not 0 < n_toxic.sum() < n_texts.sum():
        return {}
    features = np.column_stack([evidence, np.ones_like(evidence)])
    weights = np.zeros(2)
    penalty = np.diag([0.05, 0.001])
    for _ in range(200):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (n_texts * probs - n_toxic) + penalty @ weights
        hessian = features.T * (n_texts * probs * (1 - probs)) @ features + penalty
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    if weights[0] < 0:
        return {"intercept": math.log(n_toxic.sum() / (n_texts - n_toxic).sum())}
    return {"slope": float(weights[0]), "intercept": float(weights[1])}


def _sigmoid(log_odds: float | np.ndarray) -> float | np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
