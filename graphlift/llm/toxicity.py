"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar in :mod:`graphlift.llm.clause_grammar` weights each insult or threat by its context in
the clause: who is addressed, and whether it is negated or reported speech. Each clause is parsed in
the language with the most matching cue words. Labelled documents are used to learn corpus-specific
insults, as words and stems, and to calibrate the clause weights to a probability.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from graphlift.llm import arrays
from graphlift.llm.attack_words import CUES, Cues
from graphlift.llm.clause_grammar import (
    BELITTLING,
    CURSE,
    HARM,
    INSULT,
    OTHER,
    PAUSE,
    QUOTE,
    REFLEXIVE,
    STOP,
    TARGET,
    Transducer,
    attack_grammar,
)
from graphlift.llm.frames import sample_labelled_docs, materialize_lookup_table
from graphlift.llm.logistic import fit_logistic, sigmoid
from graphlift.storage.scratch import ScratchTable, materialize

MAX_EXAMPLES = 20_000

_CLAUSE = re.compile(r"[^.!?;\n。！？]+")
_TOKEN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|[,"“”„«»]""")
_PUNCTUATION = {",": (PAUSE,)} | dict.fromkeys('"“”„«»', (QUOTE,))
# Normalize leetspeak and repeated letters, as in "1d1ot" and "looooser".
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
_ELISION = re.compile("^[dl]'")
_STEM_LENGTHS = range(3, 10)
# A learned term needs at least _MIN_USES occurrences in toxic documents. The non-toxic fraction of
# its occurrences must be at least _MIN_CONTRAST times lower than that of all words.
_MIN_USES, _MIN_CONTRAST = 3, 3
_MIN_GAIN = 1.0
_RIDGE_PENALTY = 0.1
_ASSESSMENT_SCHEMA = (
    "struct<score: double, clauses: array<struct<text: string, weight: double>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar, lexicon and calibration for toxicity scoring. The defaults need no training.

    ``insults`` maps additional words, or stems ending in ``*``, to weights up to 1. ``calibration``
    holds the intercept and the coefficients for the log-scaled total clause weight and its density.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: tuple[float, float, float] = (-3.0, 3.0, 1.0)
    cues: Mapping[str, Cues] = field(default_factory=CUES.copy)
    grammar: Transducer = field(default_factory=attack_grammar)

    def assess(self, text: Column | str) -> Column:
        """Return the ``score`` of each full text, from 0 to 1, and the matched ``clauses``.

        Null or empty text has no clauses and gets the same score as any text without matches.
        Scoring is deterministic. A word repeated within a clause counts once. A task needs about
        15 times the size of its longest text in memory.
        """
        return arrays.map_texts(self._assess_block, _ASSESSMENT_SCHEMA, text)

    def _assess_block(self, texts: pa.Array) -> pa.Array:
        features, clauses = self._read(texts)
        return arrays.to_struct_array(
            score=sigmoid(features @ self.calibration), clauses=clauses
        )

    def _evidence_block(self, texts: pa.Array) -> pa.Array:
        return arrays.matrix_to_list_array(self._read(texts)[0])

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        lexicon = _Lexicon(self.cues.values(), self.insults)
        features = []
        clauses = []
        for text in texts.to_pylist():
            tokens = _tokenize(text)
            paragraphs = text.split("\n") if lexicon.may_attack(set(tokens)) else ()
            clauses.append(
                [match for para in paragraphs for match in self._matches(para, lexicon)]
            )
            total = sum(weight for _, weight in clauses[-1])
            features.append(
                (total, 100 * total / (len(tokens) - tokens.count(",") + 50))
            )
        clauses_type = pa.list_(
            pa.struct({"text": pa.string(), "weight": pa.float64()})
        )
        return np.insert(np.log1p(features), 0, 1, axis=1), pa.array(
            clauses, clauses_type
        )

    def _matches(
        self, paragraph: str, lexicon: "_Lexicon"
    ) -> Iterator[tuple[str, float]]:
        clauses, tagged_tokens = _CLAUSE.findall(paragraph), []
        for index, clause in enumerate(clauses):
            tagged_tokens += (
                (index, *token) for token in lexicon.read(_tokenize(clause))
            )
        max_weights = defaultdict(lambda: defaultdict(float))
        for position, weight in self.grammar.attacks(
            symbol for _, _, symbol in tagged_tokens
        ):
            index, word, _ = tagged_tokens[position]
            max_weights[index][word] = max(
                max_weights[index][word], weight * (lexicon[word] or 1)
            )
        for index, weights in max_weights.items():
            yield clauses[index].strip(), sum(weights.values())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on 0/1 ``toxic`` labels, joined to the documents' ``text`` on ``doc_id``.

    At most ``max_examples`` labelled documents are used, and all of their words and stems
    are considered. Null, unmatched and conflicting labels are ignored, and duplicate rows count
    once. Returns the default model unless both classes are present.
    """
    examples = materialize(
        sample_labelled_docs(docs, labels, "toxic", max_examples).hint("rebalance")
    )
    model = ToxicityModel(_learn_toxic_terms(examples))
    feature_col = arrays.map_texts(
        model._evidence_block, "array<double>", "text"
    ).alias("evidence")
    sample = examples.select("doc_id", "label", feature_col).toArrow().sort_by("doc_id")
    targets = sample["label"].to_numpy()
    if len(set(targets)) < 2:
        return ToxicityModel()
    features = np.array(sample["evidence"].to_pylist())
    prior = np.array(model.calibration)
    weights = fit_logistic(features, targets, _RIDGE_PENALTY, prior)
    if (weights[1:] < 0).any():
        # More attacks must never lower the score, so fix negative coefficients at zero and refit.
        active = np.append(True, weights[1:] >= 0)
        weights = np.zeros(len(prior))
        weights[active] = fit_logistic(
            features[:, active], targets, _RIDGE_PENALTY, prior[active]
        )
    return replace(model, calibration=tuple(weights.tolist()))


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(text.lower().replace("’", "'"))


class _Lexicon(dict):
    """Insult weights by word across all languages, computed and cached on first lookup."""

    def __init__(self, languages: Iterable[Cues], insults: Mapping[str, float]):
        self._languages = [
            {word: tags for tags, words in cues.items() for word in words.split()}
            | _PUNCTUATION
            for cues in languages
        ]
        self._hostile = self._words_for(BELITTLING, CURSE, HARM)
        self._targets = self._words_for(TARGET, REFLEXIVE)
        self._insults = insults
        self._openings = {term[: _STEM_LENGTHS[0]] for term in insults}
        super().__init__(
            (word, 1) for words in self._words_for(INSULT) for word in words
        )

    def may_attack(self, words: set[str]) -> bool:
        """Return whether the words include an insult, or both a hostile word and a target."""
        targeted = (
            words & hostile and words & targets
            for hostile, targets in zip(self._hostile, self._targets)
        )
        return any(map(self.__getitem__, words)) or any(targeted)

    def read(self, clause: list[str]) -> Iterator[tuple[str, int]]:
        """Yield a clause's words tagged with their grammar symbols, followed by ``STOP``."""
        words = set(clause)
        cues = max(self._languages, key=lambda language: len(words & language.keys()))
        for word in clause:
            tags = cues.get(word, (OTHER,))
            # Training labels can show that a word is an insult even without a target.
            if self[word] and tags[0] in (OTHER, BELITTLING, CURSE):
                tags = (INSULT,)
            yield from ((word, symbol) for symbol in tags)
        yield "", STOP

    def _words_for(self, *tags: int) -> list[set[str]]:
        return [
            {word for word in cues if {*cues[word]} & {*tags}}
            for cues in self._languages
        ]

    def __missing__(self, word: str) -> float:
        self[word] = 0
        if word[: _STEM_LENGTHS[0]] in self._openings:
            forms = (word, *(f"{word[:length]}*" for length in _STEM_LENGTHS))
            self[word] = max(self._insults.get(form, 0) for form in forms)
        if _REPEATED_CHARS.search(word) if word.isalpha() else not word.isdigit():
            self[word] = self[_normalize_spelling(word)] or self[word]
        return self[word]


def _normalize_spelling(word: str) -> str:
    return _REPEATED_CHARS.sub(
        r"\1", _ELISION.sub("", word).translate(_LEETSPEAK_TABLE)
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = [list(set(_tokenize(text)) - {","}) for text in texts.to_pylist()]
    return pa.array(words, pa.list_(pa.string()))


def _learn_toxic_terms(examples: DataFrame) -> dict[str, float]:
    """Learn the words and stems that predict the toxic label, weighted by their precision."""
    tokenized = examples.withColumn(
        "words", arrays.map_texts(_distinct_words, "array<string>", "text")
    )
    # Merge near-duplicates (same bottom-k hashes) into one document with the union of their words.
    # Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    min_hashes = F.slice(
        sort_array(transform("words", lambda word: xxhash64(word))), 1, 6
    )
    clustered = tokenized.withColumn("doc_id", xxhash64("label", min_hashes))
    exploded = clustered.select(
        "doc_id", "label", explode_outer("words").alias("word")
    ).dropna()
    table = ScratchTable()
    doc_words = table.save(exploded.distinct(), harmless=1 - avg("label"))
    counts = doc_words.groupBy("word").agg(
        F.sum("label").alias("toxic"), count("label").alias("uses")
    )
    stems = (
        when(F.length("word") >= length, concat(substring("word", 1, length), lit("*")))
        for length in _STEM_LENGTHS
    )
    forms = (
        materialize(counts).withColumn("term", explode(array("word", *stems))).dropna()
    )
    term_stats = forms.groupBy("term").agg(
        F.sum("toxic").alias("support"),
        F.max("toxic").alias("best_word"),
        (F.sum("toxic") / (F.sum("uses") + 1)).alias("precision"),
    )
    # A stem must cover several words; if one dominates, that word alone risks fewer false positives.
    generalizes = ~col("term").endswith("*") | (2 * col("best_word") <= col("support"))
    has_contrast = _MIN_CONTRAST * (1 - col("precision")) <= lit(
        table.metrics["harmless"]
    )
    is_reliable = (col("support") >= _MIN_USES) & has_contrast
    candidates = materialize_lookup_table(term_stats.filter(generalizes & is_reliable))
    word_terms = forms.select("word", "term").join(candidates, "term")
    matches = doc_words.join(
        materialize(word_terms.select("word", "term", "precision")), "word"
    )
    return _select_terms(
        matches.toArrow().sort_by([("term", "ascending"), ("doc_id", "ascending")])
    )


def _select_terms(matches: pa.Table) -> dict[str, float]:
    """Greedily select terms by marginal gain: evidence added to toxic minus non-toxic examples.

    Evidence has diminishing returns, so words that merely co-occur with insults are not selected.
    """
    encoded_terms = matches["term"].combine_chunks().dictionary_encode()
    terms = encoded_terms.dictionary.to_pylist()
    term_ids = encoded_terms.indices.to_numpy()
    doc_ids = np.unique(matches["doc_id"].to_numpy(), return_inverse=True)[1]
    word_ids = matches["word"].combine_chunks().dictionary_encode().indices.to_numpy()
    doc_word_ids = np.unique(doc_ids * len(matches) + word_ids, return_inverse=True)[1]
    sign = 2 * matches["label"].to_numpy() - 1
    rows_by_term = _group_indices_by_value(term_ids)
    rows_by_doc = _group_indices_by_value(doc_ids)
    covered = np.zeros(len(matches), bool)
    evidence = np.zeros(len(matches))
    selected = {}

    def compute_gains(rows: np.ndarray) -> np.ndarray:
        doc_term_keys = doc_ids[rows] * len(terms) + term_ids[rows]
        _, first, group_ids = np.unique(
            doc_term_keys, return_index=True, return_inverse=True
        )
        num_uncovered = np.bincount(group_ids, ~covered[doc_word_ids[rows]])
        idx = rows[first]
        return np.bincount(
            term_ids[idx],
            sign[idx] * np.log1p(num_uncovered / (1 + evidence[doc_ids[idx]])),
            len(terms),
        )

    # Among terms covering the same words, prefer the longest, which risks the fewest false positives.
    tie_break = np.array([len(term) for term in terms]) * 1e-6
    gains = compute_gains(np.arange(len(matches)))
    while terms:
        best = int(np.argmax(gains.round(9) + tie_break))
        if gains[best] < _MIN_GAIN:
            break
        new_rows = rows_by_term[best][~covered[doc_word_ids[rows_by_term[best]]]]
        selected[terms[best]] = matches["precision"][new_rows[0]].as_py()
        # Gains change only in documents containing the selected term, so rare terms are cheap.
        affected_rows = np.concatenate(
            [rows_by_doc[doc] for doc in np.unique(doc_ids[new_rows])]
        )
        gains -= compute_gains(affected_rows)
        np.add.at(evidence, doc_ids[new_rows], 1)
        covered[doc_word_ids[new_rows]] = True
        gains += compute_gains(affected_rows)
    return selected


def _group_indices_by_value(values: np.ndarray) -> list[np.ndarray]:
    return np.split(
        np.argsort(values, kind="stable"), np.cumsum(np.bincount(values))[:-1]
    )
