"""A weighted lexicon of abusive terms, matched with an Aho-Corasick automaton."""

from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8, pandas_udf

from skyledger.llm.folding import fold, spelling_variants

PASSAGE_WORDS = 300

# Abusive English terms, weighted higher when benign use is rare. A trailing * matches any suffix.
_SEED_TERMS = {
    1.0: "asshole*, bastard*, bitch*, cretin*, dickhead*, dimwit*, dumbass*, fuck*, go to hell, "
    "halfwit*, idiot*, imbecile*, jackass*, kill yourself, moron, moronic, morons, motherfuck*, "
    "piece of shit, scumbag*, slut, sluts, wanker*, whore*",
    0.8: "loser, losers, pathetic, scum, shit, shitty, shut up, stupid, worthless",
    0.5: "clown, creep, disgusting, dumb, fool, freak, garbage, hate you, jerk, trash, ugly, "
    "vermin",
}
SEED_WEIGHTS = {
    term: weight for weight, row in _SEED_TERMS.items() for term in row.split(", ")
}

# Allowlist of phrases in which these terms are benign.
EXCEPTIONS = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "dumb terminal*",
    "feature creep",
    "freak accident*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "scope creep",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "ugly duckling",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, with an allowlist of phrases in which matches are ignored.

    Entries match whole words in the folded text. A trailing ``*`` matches any suffix.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS

    def measure(self, text: Column) -> Column:
        """Return a struct of match statistics: ``words``, ``hits``, total ``weight`` and ``peak``.

        ``peak`` is the maximum total weight in any window of ``PASSAGE_WORDS`` words. When several
        entries start at the same word, only the longest counts. Null text is treated as empty.
        """

        @pandas_udf("words bigint, hits bigint, weight double, peak double")
        def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            automaton = self._automaton()
            for texts in batches:
                stats = [_match(automaton, fold(text or "")) for text in texts]
                yield pd.DataFrame(stats, columns=["words", "hits", "weight", "peak"])

        # Mark the UDF nondeterministic so Spark does not rerun it for every filter on the result.
        return match.asNondeterministic()(make_valid_utf8(text))

    def _automaton(self) -> ahocorasick.Automaton:
        """Build an automaton of patterns to ``(length, weight)``, with ``None`` exception weights."""
        entries = {**self.weights, **dict.fromkeys(self.exceptions)}
        keys = {
            fold(entry).rstrip() if entry.endswith("*") else fold(entry): weight
            for entry, weight in entries.items()
        }
        variants = {
            variant: weight
            for key, weight in keys.items()
            for variant in spelling_variants(key)
        }
        automaton = ahocorasick.Automaton()
        for key, weight in (variants | keys).items():
            if key.strip():
                automaton.add_word(key, (len(key), weight))
        automaton.make_automaton()
        return automaton


def _match(
    automaton: ahocorasick.Automaton, folded: str
) -> tuple[int, int, float, float]:
    weight_by_start, excluded = {}, set()
    # Matches are ordered by end offset, so a longer match overwrites one with the same start.
    for last, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        start = last - length + 1
        if weight is None:
            excluded.update(range(start, last))
        else:
            weight_by_start[start] = weight
    starts = sorted(
        start for start in weight_by_start.keys() - excluded if weight_by_start[start]
    )
    word_positions = list(
        accumulate(folded.count(" ", *span) for span in pairwise([0, *starts]))
    )
    prefix_sums = list(accumulate(map(weight_by_start.get, starts), initial=0.0))
    window_ends = (
        bisect_left(word_positions, pos + PASSAGE_WORDS) for pos in word_positions
    )
    peak = max(
        (prefix_sums[j] - prefix_sums[i] for i, j in enumerate(window_ends)),
        default=0.0,
    )
    return folded.count(" ") - 1, len(starts), prefix_sums[-1], peak
