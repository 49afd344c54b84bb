"""Word-level language identification, with support for code-switched text.

A conditional random field (CRF) assigns each word a probability per language. Labels are only
available per document, so transitions are learned from sequences spliced from several documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from probelake.llm.arrays import (
    byte_lengths,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    split_words,
    iter_text_slices,
)
from probelake.llm.crf import FEATURE_BITS, LinearChainCRF
from probelake.llm.frames import sanitized_text

UNDETERMINED = "und"

# Sequences per training step, words per sequence, and mean words per single-language span.
_SEQUENCES = 96
_SEQUENCE_WORDS = 32
_RUN_WORDS = 16
_LEARNING_RATE, _TRANSITION_RATE = 0.1, 0.5

# Minimum count and share of a word's occurrences in a language for it to enter that lexicon.
_LEXICON_COUNT, _LEXICON_SHARE = 5, 0.8

# Inference batch budget: bytes of text multiplied by the number of languages.
_LABELLING_BYTES = 16 << 20

_SPAN = pa.struct({"lang": pa.string(), "first_word": pa.int64(), "words": pa.int64()})
_PREDICTION = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN)}
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted CRF and the language for each of its label indices."""

    languages: list[str]
    chain: LinearChainCRF

    def identify(self, text: Column) -> Column:
        """Predict `(lang, score, spans)` for each row, using only its full text.

        Words without letters are ignored. `lang` is the language with the largest expected share of
        words, with ties broken by name, and `score` is that share. `spans` lists the
        single-language spans as `(lang, first_word, words)`. The result is `und` with score 0 if
        the text is null or has no letters, or if the model has no languages.
        """

        @F.arrow_udf(from_arrow_type(_PREDICTION))
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            max_bytes = _LABELLING_BYTES // max(4, len(self.languages))
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        self._judge(texts[chunk])
                        for chunk in iter_text_slices(texts, max_bytes)
                    ]
                )

        return predict_language(F.make_valid_utf8(F.coalesce(text, F.lit(""))))

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        words, codes, lengths = _encode_words(texts)
        release_memory()
        if not (len(codes) and self.languages):
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION)
        names = pa.array([*self.languages, UNDETERMINED])
        marginals = self.chain.label(words, codes, lengths)
        text_idx = np.repeat(np.arange(len(texts)), lengths)
        expected_counts = np.stack(
            [np.bincount(text_idx, probs, len(texts)) for probs in marginals.T], axis=1
        )
        top_labels = np.where(
            lengths > 0, expected_counts.argmax(axis=1), len(self.languages)
        )
        scores = np.minimum(expected_counts.max(axis=1) / np.maximum(lengths, 1), 1.0)

        labels = marginals.argmax(axis=1)
        starts = np.flatnonzero(np.diff(text_idx * len(names) + labels, prepend=-1))
        first_words = starts - sizes_to_offsets(lengths)[text_idx[starts]]
        span_arrays = [
            names.take(labels[starts]),
            first_words,
            np.diff(starts, append=len(labels)),
        ]
        spans = to_list_array(
            pa.StructArray.from_arrays(span_arrays, fields=list(_SPAN)),
            np.bincount(text_idx[starts], minlength=len(texts)),
        )
        return pa.StructArray.from_arrays(
            [names.take(top_labels), scores, spans], fields=list(_PREDICTION)
        )


def fit_identifier(
    labelled_df: DataFrame,
    sample_rows: int = 8000,
    excerpt_chars: int = 500,
    steps: int = 120,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit an identifier on the rows of `labelled_df(text, lang)` that have a label and a letter.

    Training runs on the driver over a bounded sample: at most `sample_rows` distinct texts,
    balanced across languages, with one excerpt of `excerpt_chars` characters from each. Rows and
    excerpt offsets are chosen by a hash of the text, so sampling is deterministic. Each of the
    `steps` of gradient ascent uses about 3,000 words; allow roughly 30 steps per language.
    """
    sample = _sample(labelled_df, sample_rows, excerpt_chars, seed)
    encoded_langs = sample["lang"].combine_chunks().dictionary_encode()
    languages = encoded_langs.dictionary.to_pylist()
    words, codes, lengths = _encode_words(sample["excerpt"].combine_chunks())
    labels = np.repeat(encoded_langs.indices.to_numpy(), lengths)

    counts = np.zeros((len(words), max(1, len(languages))), np.int32)
    np.add.at(counts, (codes, labels), 1)
    in_lexicon = counts.max(axis=1) >= np.maximum(
        _LEXICON_COUNT, _LEXICON_SHARE * counts.sum(axis=1)
    )
    crf = LinearChainCRF(
        lexicon=words.filter(in_lexicon),
        lexicon_labels=pa.array(counts.argmax(axis=1)[in_lexicon]),
        weights=np.zeros((1 << FEATURE_BITS, len(languages)), np.float32),
        transitions=np.zeros((len(languages), len(languages))),
    )

    # AdaGrad: each weight's learning rate decays with its accumulated squared gradients.
    rng = np.random.default_rng(seed)
    weight_accum, transition_accum = map(np.ones_like, (crf.weights, crf.transitions))
    for _ in range(steps if len(codes) else 0):
        positions = _sample_spliced_positions(len(codes), rng)
        weight_grad, transition_grad = crf.gradient(
            words.take(codes[positions]),
            labels[positions],
            np.full(_SEQUENCES, _SEQUENCE_WORDS),
        )
        weight_accum += weight_grad**2
        transition_accum += transition_grad**2
        crf.weights += _LEARNING_RATE * weight_grad / np.sqrt(weight_accum)
        crf.transitions += (
            _TRANSITION_RATE * transition_grad / np.sqrt(transition_accum)
        )
    return LanguageIdentifier(languages, crf)


def filter_by_language_score(
    documents: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose top language has an expected share of words above `min_score`."""
    return documents.where(identifier.identify(F.col("text"))["score"] > min_score)


def _sample(
    labelled_df: DataFrame, sample_rows: int, excerpt_chars: int, seed: int
) -> pa.Table:
    df = labelled_df.select(F.col("lang").cast("string"), sanitized_text()).dropna(
        subset="lang"
    )
    lang_counts = df.groupBy("lang").count().take(sample_rows + 1)
    if len(lang_counts) > sample_rows:
        raise ValueError("there are more languages than sample_rows")
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    )
    # Keys are uniform on [0, language row count), so a cutoff gives a balanced stratified sample.
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 11)
    sample_key = (
        row_hash / 2**53 * count_by_lang.cast("map<string, long>")[F.col("lang")]
    )
    start = 1 + row_hash % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    return (
        df.withColumn("ticket", sample_key)
        .where((F.col("ticket") < sample_rows) & F.col("text").rlike(r"\p{L}"))
        .select(
            "lang", "ticket", F.substring("text", start, excerpt_chars).alias("excerpt")
        )
        .distinct()
        .orderBy("ticket", "lang")
        .limit(sample_rows)
        .toArrow()
        .sort_by([("lang", "ascending"), ("ticket", "ascending")])
    )


def _sample_spliced_positions(
    num_words: int, random: np.random.Generator
) -> np.ndarray:
    """Sample word positions for one training step, as contiguous spans at random offsets."""
    num_positions = _SEQUENCES * _SEQUENCE_WORDS
    boundaries = np.flatnonzero(random.random(num_positions) < 1 / _RUN_WORDS)
    lengths = np.diff(boundaries, prepend=0, append=num_positions)
    return (
        concat_ranges(random.integers(num_words, size=len(lengths)), lengths)
        % num_words
    )


def _encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary (lowercased, letters only), word codes, and word count per text."""
    tokens, lengths = split_words(texts)
    encoded = tokens.dictionary_encode()
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(encoded.dictionary, r"\PL+", "")
    )
    has_letter = byte_lengths(normalized) > 0
    codes = encoded.indices.to_numpy()
    token_mask = has_letter[codes]
    lengths = np.diff(sizes_to_offsets(token_mask)[sizes_to_offsets(lengths)])
    return (
        normalized.filter(has_letter),
        sizes_to_offsets(has_letter)[codes[token_mask]],
        lengths,
    )
