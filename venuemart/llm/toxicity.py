"""Toxicity from a learned lexicon, its misspellings, and the words around each hit.

The lexicon holds words and word beginnings (stems) that labelled toxic texts use and clean ones do
not. It is a trie; walking a word through the trie and a Levenshtein automaton at once finds terms
that the word spells within an edit. The pairs of trie node and edits that the walk can be in are
turned into single states as they are met, so that a word costs one table look-up per letter.
A hit inside quotation marks, or just after a reporting word, counts for less than open abuse.
Hits are weighed within passages, and a text is as toxic as its passages are on average of their
odds: one abusive passage tells in a long text, while stray hits far from each other do not add up.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuemart.llm.samples import labelled_texts

WORD = re.compile(r"\w+")
END = "$"  # closes a whole word; a term without it is a stem
CONTEXT = 80  # characters on either side of a hit
PASSAGE = 2048  # characters within which hits add up; each passage starts in the middle of the one before
CACHE = 300_000  # words and automaton states remembered by a task
#: Words that introduce somebody else's words, in the languages of the corpus.
REPORTING = "said says wrote quote quoted called sagte schrieb zitat dijo escribió cita dit écrit citation".split()
OPENS = re.compile(r"""["“„«][^"”»]*$""")
CLOSES = re.compile(r"""[^"“„«]*["”»]""")
REPORTS = re.compile(rf"\b(?:{'|'.join(REPORTING)})\b\W+(?:\w+\W+){{0,3}}$", re.IGNORECASE)


Match = tuple[int, str]  # edits, term


class FuzzyLexicon:
    """A trie of terms that finds the one a word spells with the fewest edits.

    ``terms`` maps each term to the edits it allows (0 or 1, or more). An edit is a wrong, missing or
    extra letter, or a swap of two neighbours, at any place. ``match`` returns (edits, term) of the
    nearest term, or None. ``ordinary`` words are never taken for misspellings.

    Besides the nodes of the trie, the walk can be at ``~node``: the last two letters before the node
    are swapped in the word, and the second of them is still to come.
    """

    def __init__(self, terms: dict[str, int], ordinary: frozenset[str] = frozenset()):
        self.terms, self.ordinary = terms, ordinary
        self._children: list[dict[str, int]] = [{}]
        self._allowed = [max(terms.values(), default=0)]  # most edits of any term at or below the node
        self._ends: list[str | None] = [None]  # the term that ends here
        self._before = [""]  # the last letter but one of the way to the node
        for term, edits in terms.items():
            node = 0
            for before, letter in zip(["", *term], term, strict=False):
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._allowed.append(0)
                    self._ends.append(None)
                    self._before.append(before)
                node = self._children[node][letter]
                self._allowed[node] = max(self._allowed[node], edits)
            self._ends[node] = term
        self._forget()

    def __getstate__(self):
        return {"terms": self.terms, "ordinary": self.ordinary}

    def __setstate__(self, state):
        self.__init__(**state)

    def _forget(self) -> None:
        self._states: list[tuple[dict[int, int], Match | None]] = []
        self._numbers: dict[tuple, int] = {}
        self._steps: list[dict[str, int]] = []
        self._words: dict[str, Match | None | bool] = {}
        self._start = self._number({0: 0}, None)

    def _number(self, places: dict[int, int], stem: Match | None) -> int:
        """The number of the state with these (node, edits) pairs and nearest term passed so far."""
        open_places = list(places.items())
        while open_places:  # letters that the word leaves out
            node, edits = open_places.pop()
            if node >= 0:
                for letter, child in self._children[node].items():
                    if letter != END and edits + 1 <= self._allowed[child] and edits + 1 < places.get(child, 99):
                        places[child] = edits + 1
                        open_places.append((child, edits + 1))
        for node, edits in places.items():
            if node >= 0 and (term := self._ends[node]) is not None and edits <= self.terms[term]:
                stem = min(stem or (edits, term), (edits, term))
        key = (tuple(sorted(places.items())), stem)
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            self._states.append((places, stem))
            self._steps.append({})
        return self._numbers[key]

    def _step(self, state: int, letter: str) -> int:
        places, stem = self._states[state]
        after: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self._allowed[max(node, ~node)] and edits < after.get(node, 99):
                after[node] = edits

        for node, edits in places.items():
            if node < 0:
                if letter == self._before[~node]:
                    reach(~node, edits)
                continue
            for other, child in self._children[node].items():
                if other == letter:
                    reach(child, edits)
                elif END not in (other, letter):
                    reach(child, edits + 1)
                    if letter in self._children[child]:
                        reach(~self._children[child][letter], edits + 1)
            if letter != END:
                reach(node, edits + 1)
        return self._number(after, stem)

    def match(self, word: str) -> Match | None:
        found = self._words.get(word, False)
        if found is not False:
            return found
        if len(self._words) + len(self._states) > CACHE:
            self._forget()
        state = self._start
        for letter in word + END:
            after = self._steps[state].get(letter)
            if after is None:
                after = self._steps[state][letter] = self._step(state, letter)
            state = after
            if not self._states[state][0]:
                break
        found = self._states[state][1]
        if found and found[0] and word in self.ordinary:
            found = None
        self._words[word] = found
        return found


class ToxicityModel:
    """Log odds of a passage being toxic: a base, plus what each different word that hits says.

    The odds of a text are the mean of its passages' odds, so that they do not grow with its length.
    ``weights`` has the log-likelihood ratio of each term; ``misspelt`` and ``quoted`` are the
    shares of it that a misspelling and a hit in somebody else's words keep.
    """

    def __init__(self, lexicon: FuzzyLexicon, weights: dict[str, float], misspelt: float = 0.8, quoted: float = 0.3):
        self.lexicon, self.weights, self.misspelt, self.quoted = lexicon, weights, misspelt, quoted
        self.base = self.without = 0.0  # log odds before any hit is counted, and of a text without one

    def hits(self, text: str | None) -> list[tuple[int, int, str, int, bool]]:
        """(start, end, term, edits, quoted) of every hit in the text."""
        text = text or ""
        match = self.lexicon.match
        found = {w: hit for w in set(WORD.findall(text.lower())) if (hit := match(w)) is not None}
        if not found:
            return []
        return [
            (m.start(), m.end(), hit[1], hit[0], _quoted(text, m.start(), m.end()))
            for m in WORD.finditer(text)
            if (hit := found.get(m[0].lower()))
        ]

    def score(self, text: str | None) -> float:
        half = PASSAGE // 2
        last = max(0, -(-len(text or "") // half) - 2)
        passages: dict[int, dict[str, float]] = {}
        for start, end, term, edits, quoted in self.hits(text):
            weight = self.weights[term] * (self.misspelt if edits else 1) * (self.quoted if quoted else 1)
            word = text[start:end]
            for at in {max(0, start // half - 1), min(last, start // half)}:
                said = passages.setdefault(at, {})
                said[word] = max(said.get(word, 0.0), weight)
        odds = (last + 1 - len(passages)) * math.exp(self.without)
        odds += sum(math.exp(min(30.0, self.base + sum(said.values()))) for said in passages.values())
        odds /= last + 1
        return odds / (1 + odds)


def _quoted(text: str, start: int, end: int) -> bool:
    left = text[max(0, start - CONTEXT) : start]
    return bool(REPORTS.search(left) or (OPENS.search(left) and CLOSES.match(text, end, end + CONTEXT)))


def _beginnings(word: str) -> list[str]:
    """The word, closed, and its beginnings of 4 to 16 letters."""
    return [(word + END)[:n] for n in range(4, min(len(word) + 1, 16) + 1)]


def learn_terms(texts: list[str], labels: list[int], support: int = 4) -> dict[str, float]:
    """Words and stems that toxic texts use and few clean texts do, with their log-likelihood ratio.

    A term needs ``support`` different words before it, since the rare words of one toxic text
    that was copied many times always follow the same ones.
    """
    after: dict[str, set[str]] = {}
    used: Counter[str] = Counter()
    for text, label in zip(texts, labels, strict=True):
        if label:
            own = WORD.findall(text.lower())
            for before, word in zip(["", *own], own, strict=False):
                for p in _beginnings(word):
                    after.setdefault(p, set()).add(before)
            used.update({p for w in set(own) for p in _beginnings(w)})
    toxic = {p: min(len(words), used[p]) for p, words in after.items() if min(len(words), used[p]) >= support}
    clean: Counter[str] = Counter()
    known: dict[str, list[str]] = {}
    for text, label in zip(texts, labels, strict=True):
        if not label:
            own = set(WORD.findall(text.lower()))
            known.update({w: [p for p in _beginnings(w) if p in toxic] for w in own if w not in known})
            clean.update({p for w in own for p in known[w]})
    share = (sum(1 for y in labels if not y) + 1) / (sum(map(bool, labels)) + 1)
    ratio = lambda p: toxic[p] * share / (clean[p] + 3)  # 3: rare words prove little
    good = {p for p in toxic if ratio(p) >= 8}
    longer: dict[str, list[str]] = {}
    for p in good:
        longer.setdefault(p[:-1], []).append(p)
    terms = set()
    for p in good:
        if p[:-1] in good:
            continue  # its beginning stands for it
        while more := [q for q in longer.get(p, []) if toxic[q] >= 0.8 * toxic[p]]:
            p = more[0]
        terms.add(p)
    return {p: math.log(ratio(p)) for p in sorted(terms)}


def fit_model(texts: list[str], labels: list[int], edits: int = 1) -> ToxicityModel:
    """Learns the terms, which of them may be misspelled, and how much each of them says.

    A term allows misspellings where the clean texts hold at most three words that are an edit away
    from it, and these are spared; where there are more, other ordinary words are likely near, too. Quoted hits keep the share of texts with nothing but quoted hits
    that are toxic, smoothed towards 0.3, since there may be few examples.
    """
    terms = learn_terms(texts, labels)
    clean_words = {w for t, y in zip(texts, labels, strict=True) if not y for w in WORD.findall(t.lower())}
    fuzzy = FuzzyLexicon(dict.fromkeys(terms, edits))
    near = {w for w in clean_words if (hit := fuzzy.match(w)) and hit[0]}
    alone = {t: FuzzyLexicon({t: edits}) for t in fuzzy.terms}
    around = {t: {w for w in near if (hit := one.match(w)) and hit[0]} for t, one in alone.items()}
    misspelt = {t: words for t, words in around.items() if len(words) <= 3}
    ordinary = frozenset().union(*misspelt.values())
    model = ToxicityModel(FuzzyLexicon({t: edits if t in misspelt else 0 for t in terms}, ordinary), terms)

    without, quoted = Counter(), Counter()
    for text, label in zip(texts, labels, strict=True):
        hits = model.hits(text)
        without[bool(label)] += not hits
        quoted[bool(label)] += bool(hits) and all(hit[-1] for hit in hits)
    many = Counter(map(bool, labels))
    model.base = math.log((many[1] + 1) / (many[0] + 1)) - 1  # 1: terms were picked for their ratio
    model.without = min(-0.5, math.log((without[1] + 0.5) / (without[0] + 0.5)))
    model.quoted = (quoted[1] + 3) / (quoted.total() + 10)
    return model


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that the text is toxic; NULL and empty texts score as texts without a hit."""

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array([model.score(t) for t in batch.to_pylist()], pa.float64())

    return score.asNondeterministic()(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 4000, chars: int = 8192) -> ToxicityModel:
    """Trains on at most ``rows`` labelled texts (column ``toxic`` of ``labels``, 1 = toxic)."""
    sample = labelled_texts(docs, labels, "toxic", rows, chars)
    return fit_model(list(sample["text"]), [int(y) for y in sample["label"]])
