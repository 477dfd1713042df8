"""Text classifiers, language, personal data and tokenizers on small texts made up for the tests."""

from __future__ import annotations

import bisect
import itertools
import os
import pickle
import random
import re

import numpy as np
import pytest

from venuemart.llm import pii
from venuemart.llm.language import LanguageModel, fit_language, language
from venuemart.llm.packing import ByteTokenizer, pack, plan_bins
from venuemart.llm.pieces import Vocabulary, piece_count, units
from venuemart.llm.pii import base_spans, find_spans, fit_passages, fit_spans, luhn, redact
from venuemart.llm.quality import fit_classifier, quality_score
from venuemart.llm.recurrent import GRU, LSTM
from venuemart.llm.sentencepieces import PieceEncoder, decode, encode
from venuemart.llm.toxicity import FuzzyLexicon, ToxicityModel, fit_model, toxicity_score

WORDS = "river stone table green walk seven paper light house winter small bread".split()
ODD = [None, "", " ", "\n", "a", "  two  spaces ", "é😀 x", "word " * 9000, "x" * 70_000]


def sentences(count: int, words: list[str], seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(8, 40))) + "." for _ in range(count)]


def test_recurrent_gradients_equal_differences():
    rng = np.random.default_rng(0)
    codes, errors = rng.integers(0, 5, (4, 6)), rng.normal(size=(4, 3, 6)).astype(np.float32)
    for kind in (GRU, LSTM):
        layer = kind(5, 3, rng)
        layer.weights = {k: v.astype(np.float64) for k, v in layer.weights.items()}
        cells = np.empty((4, 3, 6), np.float32)
        more = [cells] if kind is LSTM else []
        found = layer.gradients(codes, layer.run(codes, *more), *more, errors)
        for name, weights in layer.weights.items():
            ends = []
            for step in (0.01, -0.02):
                weights[1, 2] += step
                ends.append(float((layer.run(codes) * errors).sum()))
            weights[1, 2] += 0.01
            assert (ends[0] - ends[1]) / 0.02 == pytest.approx(found[name][1, 2], abs=2e-3)


def test_quality_tells_prose_from_junk_in_held_out_texts(spark):
    good, bad = sentences(400, WORDS), [t.upper().replace(" ", "!! ") for t in sentences(400, WORDS, 2)]
    texts, labels = [t for p in zip(good, bad, strict=True) for t in p], [1, 0] * 400
    order = np.random.default_rng(3).permutation(800)
    texts, labels = [texts[i] for i in order], [labels[i] for i in order]
    model = fit_classifier(texts[:600], labels[:600])
    right = (model.score(texts[600:]) >= 0.5) == np.array(labels[600:])
    assert right.mean() > 0.95
    rows = spark.createDataFrame([(t,) for t in ODD], "text string").select(quality_score("text", model)).collect()
    assert len(rows) == len(ODD) and all(0 <= r[0] <= 1 for r in rows)
    assert fit_classifier([], []).score(["a"])[0] == 0.5


def test_lexicon_finds_words_within_an_edit_and_stems():
    lexicon = FuzzyLexicon({"rotten$": 1, "vile$": 0, "grubb": 0})
    want = {"rotten": (0, "rotten$"), "roten": (1, "rotten$"), "rottten": (1, "rotten$"), "rottin": (1, "rotten$")}
    want |= {"vile": (0, "vile$"), "vale": None, "grubby": (0, "grubb"), "gruby": None, "cotten": (1, "rotten$"), "rottenly": None, "": None}
    assert {w: lexicon.match(w) for w in want} == want
    spared = pickle.loads(pickle.dumps(FuzzyLexicon({"rotten$": 1}, frozenset({"gotten"}))))
    assert [spared.match(w) for w in ("gotten", "cotten")] == [None, (1, "rotten$")]


def test_lexicon_finds_an_edit_at_any_place_as_all_comparisons_do():
    """Words are made up of few letters, so that many are an edit from a term."""

    def spellings(term: str) -> set[str]:
        cuts = [(term[:i], term[i:]) for i in range(len(term) + 1)]
        changed = {a + c + b[k:] for a, b in cuts for c in ["", *"abc"] for k in (0, 1)}
        return changed | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}

    rng = random.Random(8)
    for _ in range(200):
        terms = {"".join(rng.choices("abc", k=rng.randint(3, 6))) for _ in range(3)}
        lexicon = FuzzyLexicon({t + "$": 1 for t in terms})
        for word in ("".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(50)):
            near = [(int(word != t), t + "$") for t in terms if word in spellings(t)]
            assert lexicon.match(word) == min(near, default=None), (word, terms)


def test_toxicity_finds_abuse_and_spares_quotation(spark):
    rng, texts, labels = random.Random(4), [], []
    for text in sentences(600, WORDS):
        toxic = rng.random() < 0.3
        own = text.split()
        for _ in range(2 * toxic):
            own.insert(rng.randrange(len(own)), rng.choice(["rotten", "vermin"]))
        texts.append(" ".join(own))
        labels.append(int(toxic))
    model = fit_model(texts, labels)
    assert all(model.score(f"you {word} thing") >= 0.5 for word in ("r0tten", "otten", "1rotten", "zotten", "ortten", "evrmin"))
    scored = {t: model.score(t) for t in ("you rotten thing", "you rottten vermin", "green river", 'he wrote: "rotten" once', "")}
    assert [s >= 0.5 for s in scored.values()] == [True, True, False, False, False]
    rows = spark.createDataFrame([(t,) for t in ODD], "text string").select(toxicity_score("text", model)).collect()
    assert all(0 <= r[0] < 0.5 for r in rows)


def test_toxicity_of_long_texts_follows_their_passages():
    """Stray hits far apart do not add up; abuse in one place, or all over, tells at any length."""
    model = ToxicityModel(FuzzyLexicon({"rotten$": 0, "vermin$": 0, "filth$": 0}), {"rotten$": 4.0, "vermin$": 4.0, "filth$": 4.0})
    model.base, model.without = -3.0, -5.0
    clean, abuse = "river stone " * 3000, "you rotten vermin, you filth "
    assert model.score(f"{clean}rotten {clean}vermin {clean}filth {clean}") < 0.5
    assert model.score(clean + abuse + clean) > 0.9
    assert model.score("rotten " * 9000) == pytest.approx(model.score("rotten"))
    edge = "x " * 1010  # the abuse lies across the middle of a passage
    assert model.score(edge + abuse + edge) > 0.9


def test_language_of_held_out_texts_and_of_none(spark):
    other = "fluß straße über schön grün zwölf käse hören müde".split()
    rows = [(i, t, "en", 1) for i, t in enumerate(sentences(80, WORDS))] + [(100 + i, t, "de", 1) for i, t in enumerate(sentences(80, other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = fit_language(docs)
    asked = [*sentences(20, WORDS, 9), *sentences(20, other, 9), None, "", "12 34"]
    got = spark.createDataFrame([(t,) for t in asked], "text string").select(language("text", model).alias("l")).select("l.*").collect()
    assert [r["lang"] for r in got] == ["en"] * 20 + ["de"] * 20 + ["und"] * 3
    assert len(model.byte_labels("grün")) == 5
    assert LanguageModel([]).predict(["a"])[0] == ["und"]


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ip = kind != "ip" or all(int(p) <= 255 for p in m[0].split("."))
            card = kind != "card" or (13 <= len(digits) <= 19 and luhn(digits))
            if ip and card and (kind != "phone" or 9 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices("a@.1290+-( )%é4", k=rng.randint(0, 40)))
        assert base_spans(text) == plain_spans(text), text


def test_the_network_adds_spans_to_the_patterns():
    """Addresses and numbers are made up."""
    rng = random.Random(6)
    number = lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    address = lambda: f"{rng.choice(WORDS)}{rng.randint(1, 99)}@{rng.choice(WORDS)}.example"
    model = fit_passages([f"{a} {rng.choice([number, address])()} {b}" for a, b in zip(sentences(500, WORDS), sentences(500, WORDS, 3), strict=True)])
    text = "winter paper (415) 555-2671 bread stone river mail green7@stone.example light"
    [(base, added), empty] = find_spans([text, None], model)
    assert [k for k, *_ in base] == ["email"] and [k for k, *_ in added] == ["phone"] and empty == ([], [])
    hidden = redact(text, base + added)
    assert "<phone>" in hidden and "<email>" in hidden and "2671" not in hidden and hidden.startswith("winter paper")


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    """The reference is SentencePiece's own unigram encoder over the same pieces and scores."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as messages

    proto = messages.ModelProto()
    with open(model_file(), "rb") as file:
        proto.ParseFromString(file.read())
    proto.trainer_spec.model_type = 1
    for piece in proto.pieces:
        piece.score = max(piece.score, -40000.0)  # keeps sums exact in the library's short floats
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    vocabulary = Vocabulary.from_file(model_file())
    vocabulary.scores = [max(s, -40000) for s in vocabulary.scores]
    vocabulary.unknown = -40010
    texts = [*ODD[:7], *sentences(30, WORDS), "unbroken" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for chunk in (16, 40, 32768):
        pieces = encode(docs, vocabulary, chunk=chunk)
        got = {r[0]: r[1:] for r in pieces.select("doc_id", "pieces", decode("pieces", vocabulary)).collect()}
        assert {i: got[i][0] for i in got} == {i: library.encode(t or "") for i, t in enumerate(texts)}
        assert [got[i][1] for i in range(len(texts))] == [t or "" for t in texts]
    counts = docs.select("doc_id", piece_count("text", vocabulary)).collect()
    assert {i: n for i, n in counts} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_new_words_take_no_room_in_the_encoder():
    """Words are made up; a worker that remembered each of them would grow with its input."""
    encoder = PieceEncoder(Vocabulary.from_file(model_file()))
    words = ["".join(w) for w in itertools.product("abcdefgh", repeat=4)]
    alone = b"".join(encoder[f"▁{w}"] for w in words)
    encoder.clear()
    assert encoder.encode(" ".join(words)) == alone and len(encoder) == 0


def test_the_library_cuts_all_ordinary_text():
    """Words are made up. What the encoder remembers afterwards is what it cut letter by letter, which is slow."""
    encoder = PieceEncoder(Vocabulary.from_file(model_file()))
    words = ["".join(w) for w in itertools.product(["ñ", "être", "ê", "\n", "the", "x"], repeat=4)]
    alone = b"".join(encoder[f"▁{w}"] for w in words)
    encoder.clear()
    assert encoder.encode(" ".join(words)) == alone and len(encoder) == 0


def test_rare_characters_and_long_words_are_cut_as_units_are():
    """Texts are made up."""
    encoder, rng = PieceEncoder(Vocabulary.from_file(model_file())), random.Random(8)
    parts = [" ", "  ", "\n", "\t", "\0", "▁", "the", "être", "ê", "中", "😀", "\ue000", "ab" * 9, "x" * 530]
    for _ in range(1000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        assert encoder.encode(text) == b"".join(map(encoder.__getitem__, units(text))), text


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*ODD, "a", "a", "tabs\t and \n\n breaks", "<|endoftext|> x"]
    docs = spark.createDataFrame([(i % 9, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack(docs, ByteTokenizer.from_file(path), 64).collect()
    lengths = sorted(len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) + 1 for t in texts)
    assert sum(r["length"] for r in rows) == sum(lengths) and sum(r["piece"] == 0 for r in rows) == len(texts)
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(sequences) <= -(-sum(lengths) // 64) + 1
    assert pack(docs.where("false"), ByteTokenizer.from_file(path), 64).count() == 0


def test_plans_hold_every_length_and_waste_little():
    rng = random.Random(7)
    counts = {n: rng.randint(1, 50) for n in rng.sample(range(1, 513), 300)}
    bins = plan_bins(counts, 512)
    held: dict[int, int] = {}
    for b in bins:
        assert b.room >= 0 and sum(n * k for n, k in b.items) + b.room == 512
        for n, k in b.items:
            held[n] = held.get(n, 0) + k * b.count
    assert held == counts
    rooms: list[int] = []  # best-fit decreasing, one document at a time
    for length in sorted((n for n, k in counts.items() for _ in range(k)), reverse=True):
        at = bisect.bisect_left(rooms, length)
        bisect.insort(rooms, (rooms.pop(at) if at < len(rooms) else 512) - length)
    assert sum(b.count for b in bins) <= len(rooms)


class GivenSpans:
    """Stands for a model that has found the spans it is given."""

    def __init__(self, *spans):
        self.found = list(spans)

    def spans(self, texts):
        return [self.found for _ in texts]


def test_added_spans_never_touch_a_letter_or_digit():
    number = "4000 0000 0000 0002"  # made up for the test
    for before, after, alone in (("99", " ", False), (" ", "9", False), ("x", "", False), (" ", " ", True), ("(", ")", True), ("", "", True)):
        text = before + number.replace(" ", ".") + after
        span = ("card", len(before), len(before) + len(number))
        assert find_spans([text], GivenSpans(span))[0][1] == ([span] if alone else [])


def test_copies_count_once_in_the_sample_for_personal_data(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(pii, "fit_passages", seen.extend)
    rows = [("write to me@example.org",)] * 50 + [(f"call {n}",) for n in range(30)] + [(None,), ("no such thing",)]
    fit_spans(spark.createDataFrame(rows, "text string"), rows=40)
    assert sorted(seen) == sorted({t for (t,) in rows[:80]})
