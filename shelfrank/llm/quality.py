"""Quality filtering by weak supervision.

Each rule votes that a text is good or bad, or abstains. No labels are needed: expectation-maximisation
uses the agreement between rules to estimate each rule's accuracy on good and bad texts (Dawid and Skene,
"Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm", 1979). Texts are filtered
on their posterior probability of being good, so a single unreliable rule cannot reject a text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.quality_signals import SIGNALS, compute_signals
from shelfrank.llm.texts import slice_batches

# Hard filter for texts that are too short or too repetitive, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# The corpus is aggregated to one count per vote pattern, giving at most 3**MAX_RULES rows.
MAX_RULES = 12

# Prior vote accuracy on good and bad texts; a bad text violates only some of the rules. The prior is
# weighted as a fixed pseudo-count plus a small fraction of the corpus size. It keeps the two latent
# classes aligned with good and bad even when the corpus contains only one of them.
_PRIOR_ACCURACY = np.array([[0.99], [0.4]])
_PRIOR_GOOD_FRACTION = 0.85
_BELIEF_TEXTS, _BELIEF_SHARE = 10, 0.002


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL conditions on `SIGNALS`. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        """SQL expression that evaluates to 1 for good, -1 for bad and 0 for abstain."""
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule("length", "n_words >= 50", "n_words < 10"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words + 1 AND 7.5 * n_words",
        "word_chars NOT BETWEEN 2.5 * n_words AND 10 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters > 0.9 * word_chars", "n_letters < 0.75 * word_chars"),
    Rule(
        "letter_words",
        "n_letter_words > 0.95 * n_words",
        "n_letter_words < 0.8 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations < 0.02 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    Rule(
        "sentences",
        "n_words >= 20 AND n_sentence_ends BETWEEN 0.02 * n_words AND 0.25 * n_words",
        "n_words >= 50 AND n_sentence_ends NOT BETWEEN 0.005 * n_words AND 0.5 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines > 1 AND n_dup_lines < 0.1 * n_lines",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.05 * n_words",
        "n_repeat_words > 0.15 * n_words",
    ),
    Rule(
        "top_word",
        "n_words >= 20 AND n_top_word < 0.12 * n_words",
        "n_words >= 20 AND n_top_word > 0.25 * n_words",
    ),
    Rule("stutter", "n_stutters < 0.05 * n_words", "n_stutters > 0.3 * n_words"),
)


def with_signals(docs: DataFrame) -> DataFrame:
    """Add the `SIGNALS` columns computed from `text`, overwriting existing ones. Null text counts as empty."""

    def signals_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_signals(batch["text"])
                for batch in slice_batches([pa.record_batch([texts], ["text"])])
            ]
        )

    signals = F.arrow_udf(signals_udf, ", ".join(f"{name} long" for name in SIGNALS))(
        "text"
    )
    return docs.withColumns({name: signals[name] for name in SIGNALS})


@dataclass(frozen=True)
class LabelModel:
    """Estimated fraction of good texts, and each rule's accuracy on good (row 0) and bad (row 1) texts."""

    rules: Sequence[Rule]
    good_share: float
    accuracies: np.ndarray
    iterations: int

    @classmethod
    def fit(cls, signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
        """Fit the model to the votes on all rows, including duplicates. Empty input yields the prior."""
        if len(rules) > MAX_RULES:
            raise ValueError(f"at most {MAX_RULES} rules can vote")
        votes = signals.selectExpr(
            f"array({', '.join(rule.vote for rule in rules)}) AS votes"
        )
        pattern_counts = votes.groupBy("votes").count().toArrow()
        patterns = (
            pattern_counts["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(rules))
        )
        order = np.lexsort(patterns.T)
        return cls.from_tally(
            rules, patterns[order], pattern_counts["count"].to_numpy()[order]
        )

    @classmethod
    def from_tally(
        cls,
        rules: Sequence[Rule],
        votes: np.ndarray,
        counts: np.ndarray,
        tolerance: float = 1e-9,
    ) -> LabelModel:
        """Run expectation-maximisation on vote pattern counts until it converges within `tolerance`."""
        pseudo_count = _BELIEF_TEXTS + _BELIEF_SHARE * counts.sum()
        model = cls(
            rules,
            _PRIOR_GOOD_FRACTION,
            np.repeat(_PRIOR_ACCURACY, len(rules), axis=1),
            0,
        )
        while True:
            prior, good_weights, bad_weights = model._log_odds()
            n_good = counts / (
                1
                + np.exp(
                    -prior - (votes > 0) @ good_weights - (votes < 0) @ bad_weights
                )
            )
            n_correct = np.stack(
                [n_good @ (votes > 0), (counts - n_good) @ (votes < 0)]
            )
            n_votes = np.stack([n_good, counts - n_good]) @ (votes != 0)
            accuracies = (n_correct + pseudo_count * _PRIOR_ACCURACY) / (
                n_votes + pseudo_count
            )
            good_share = float(
                (n_good.sum() + pseudo_count * _PRIOR_GOOD_FRACTION)
                / (counts.sum() + pseudo_count)
            )
            max_delta = max(
                abs(good_share - model.good_share),
                np.abs(accuracies - model.accuracies).max(),
            )
            model = cls(rules, good_share, accuracies, model.iterations + 1)
            if max_delta < tolerance:
                return model

    def judge(self, signals: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Score each row, adding `p_good`, `objections` (rules that voted bad), `base_failed` and `kept`.

        `kept` is true if the row passes the base filter and `p_good` is at least `min_probability`.
        """
        prior, good_weights, bad_weights = self._log_odds()
        evidence = (
            f"CASE WHEN {rule.bad} THEN {bad_weight:.17e} WHEN {rule.good} THEN {good_weight:.17e} ELSE 0 END"
            for rule, good_weight, bad_weight in zip(
                self.rules, good_weights, bad_weights
            )
        )
        p_good = F.expr(f"1 / (1 + exp(-({prior:.17e} + {' + '.join(evidence)})))")
        violated_rules = F.concat_ws(
            ",", *(F.when(F.expr(rule.bad), rule.name) for rule in self.rules)
        )
        base_failed = F.expr(BASE_FAILURE_CONDITION)
        flag_columns = {
            "base_failed": base_failed,
            "kept": ~base_failed & (p_good >= min_probability),
        }
        return signals.withColumns(
            {"p_good": p_good, "objections": violated_rules, **flag_columns}
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good text, and each rule's log-odds weights for good and bad votes."""
        good_accuracy, bad_accuracy = self.accuracies
        prior = np.log(self.good_share / (1 - self.good_share))
        return (
            prior,
            np.log(good_accuracy / (1 - bad_accuracy)),
            np.log((1 - good_accuracy) / bad_accuracy),
        )
