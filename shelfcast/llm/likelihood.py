"""Document likelihood scoring with a unigram subword model.

A text's probability is the sum over all of its possible subword segmentations. Pieces never cross
word boundaries, so the sum factorizes into one term per word. Spark therefore counts the words,
evaluates the lattice once per distinct word, and joins the scores back to the documents.

The set of pieces comes from an existing vocabulary and is fixed. Piece probabilities are
initialized from the vocabulary's scores and can be adapted to the training documents using
expectation-maximization (EM).
"""

import math
from dataclasses import dataclass, replace
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.formulas import aliased_exprs
from shelfcast.llm.blocks import BLOCK_BYTES, WORD_PATTERN, Columns, map_blocks
from shelfcast.llm.corpus import Corpus, working_tables
from shelfcast.llm.lattice import Lattice, Vocabulary
from shelfcast.sources.scratch import materialize

_BROADCAST_WORD_BYTES = 32
_LATTICE_BYTES = BLOCK_BYTES // 4


@dataclass(frozen=True)
class ScoringConfig:
    """Scoring settings. Set ``adaptation_steps`` to 0 to use the vocabulary's scores unchanged.

    During adaptation, those scores act as a prior with a total pseudocount of ``prior_pieces``.
    ``smoothing`` is added to each count in the word-level baseline. ``broadcast_words`` caps the
    number of broadcast words; it affects performance but not results.
    """

    adaptation_steps: int = 1
    prior_pieces: float = 10_000.0
    smoothing: float = 0.1
    broadcast_words: int = 1_000_000


DEFAULT_SCORING_CONFIG = ScoringConfig()


def _explode_tokens(texts_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each text into one row per raw word, plus an empty end-of-text token."""
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN), 0)
    return texts_df.select(
        *passthrough_cols, F.explode(F.array_append(words, "")).alias("spelling")
    )


def _compute_expected_counts(vocabulary: Vocabulary, words: pa.RecordBatch) -> Columns:
    counts = Lattice(vocabulary, words["text"]).expected_counts(
        words["train_count"].to_numpy()
    )
    piece_ids = np.flatnonzero(counts)
    return {"piece": piece_ids, "uses": counts[piece_ids]}


def adapt_vocabulary(
    vocabulary: Vocabulary, words: DataFrame, config: ScoringConfig
) -> Vocabulary:
    """Adapt piece probabilities with EM, using the ``text`` and ``train_count`` of ``words``."""
    prior = config.prior_pieces * np.exp(vocabulary.log_probs)
    train_words_df = words.filter("train_count > 0")
    for _ in range(config.adaptation_steps):
        e_step = partial(_compute_expected_counts, vocabulary)
        counts_df = map_blocks(
            train_words_df, e_step, "piece int, uses double", _LATTICE_BYTES
        )
        totals = counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        piece_counts = prior.copy()
        piece_counts[totals["piece"].to_numpy()] += totals["uses"].to_numpy()
        vocabulary = replace(
            vocabulary, log_probs=np.log(piece_counts / piece_counts.sum())
        )
    return vocabulary


def _score_words(vocabulary: Vocabulary, words: pa.RecordBatch) -> Columns:
    scores = Lattice(vocabulary, words["text"]).log_likelihoods() / math.log(10)
    return {"text": words["text"], "train_count": words["train_count"], "score": scores}


def _look_up(
    tokens_df: DataFrame, lexicon_df: DataFrame, min_broadcast_count: int
) -> DataFrame:
    """Join tokens to the lexicon, broadcasting frequent words to avoid shuffling skewed keys."""
    is_frequent = f"uses >= {min_broadcast_count} AND octet_length(spelling) <= {_BROADCAST_WORD_BYTES}"
    frequent_df = F.broadcast(lexicon_df.filter(is_frequent))
    rare_tokens_df = tokens_df.join(frequent_df, "spelling", "left_anti")
    rare_joined_df = rare_tokens_df.join(
        lexicon_df.filter(f"NOT ({is_frequent})"), "spelling"
    )
    return tokens_df.join(frequent_df, "spelling").unionByName(rare_joined_df)


def score_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    is_training: Column,
    config: ScoringConfig = DEFAULT_SCORING_CONFIG,
) -> DataFrame:
    """Score all documents, training only on rows where ``is_training`` is true.

    Tokens are a document's ASCII-lowercased words plus an end-of-text token. Returns per document:

    - ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``base_score``, the baseline log10 probability under smoothed whole-word counts;
    - ``score``, the log10 probability under the subword model, summed over all segmentations.

    Null or empty texts contain only the end-of-text token. Long texts are not truncated. Rows where
    ``is_training`` is null are held out. If there are no training rows, the vocabulary's scores are
    used unchanged. Duplicate rows count once per occurrence in both training and scoring, and null
    IDs are treated like any other. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    held_out = (~F.coalesce(is_training, F.lit(False))).alias("held_out")
    corpus = Corpus.of(
        documents.select("doc_id", F.col("text").cast("string"), held_out)
    )
    texts_df = corpus.rows.select("row_key", "document.*")
    with working_tables(corpus.spark, "likelihood") as store:
        count_cols = aliased_exprs(
            uses="count(*)", train_count="count_if(NOT held_out)"
        )
        raw_words_df = (
            _explode_tokens(texts_df, "held_out").groupBy("spelling").agg(*count_cols)
        )
        lowercased = F.translate("spelling", ascii_uppercase, ascii_lowercase)
        raw_words_df = store(raw_words_df.withColumn("text", lowercased))
        words_df = store(
            raw_words_df.groupBy("text").agg(
                *aliased_exprs(train_count="sum(train_count)")
            )
        )
        num_tokens = raw_words_df.agg(F.sum("uses")).first()[0] or 0
        num_train_tokens, train_vocab_size = words_df.selectExpr(
            "zeroifnull(sum(train_count))", "count_if(train_count > 0)"
        ).first()

        score_batch = partial(
            _score_words, adapt_vocabulary(vocabulary, words_df, config)
        )
        schema = "text string, train_count long, score double"
        word_scores_df = map_blocks(words_df, score_batch, schema, _LATTICE_BYTES)
        lexicon_df = store(
            raw_words_df.drop("train_count").join(word_scores_df, "text").drop("text")
        )

        token_scores_df = _look_up(
            _explode_tokens(texts_df, "row_key"),
            lexicon_df,
            num_tokens // config.broadcast_words + 1,
        )
        log_normalizer = math.log10(
            num_train_tokens + config.smoothing * (train_vocab_size + 1)
        )
        doc_scores_df = token_scores_df.groupBy("row_key").agg(
            *aliased_exprs(
                n_tokens="count(*)",
                n_known="count_if(train_count > 0)",
                train_tokens=f"{num_train_tokens}L",
                base_score=f"sum(log10(train_count + {config.smoothing}d) - {log_normalizer!r}d)",
                score="sum(score)",
            )
        )
        doc_scores_df = materialize(doc_scores_df, "scores")
    return (
        texts_df.select("row_key", "doc_id", "held_out")
        .join(doc_scores_df, "row_key")
        .drop("row_key")
    )
