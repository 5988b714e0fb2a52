"""Scores and pseudonyms on rows made up for the tests, also the personal data in them."""

import datetime as dt
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from halfstar.llm import language_model
from halfstar.llm.language_model import score_texts
from halfstar.llm.neighbours import with_next
from halfstar.llm.private_data import Permuter, _luhn_digit, date, pseudonymise, replace_private_data
from halfstar.llm.quality import fit_quality, tree_rules


def test_base_scores_and_gain(spark, docs, odd_rows):
    rng = random.Random(1)
    rows = odd_rows + [(100 + k, " ".join(rng.choice(["red apple", "green pear", "blue plum"]) for _ in range(40))) for k in range(60)]
    learn = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    got = score_texts(docs(rows), learn).collect()
    tokens = [((t or "").lower().split() + ["\n"], i is not None and i % 3 != 0, i) for i, t in rows]
    counts = Counter(w for t, l, _ in tokens if l for w in t)
    n, v = sum(counts.values()), len(counts)
    want = sorted((str(i), len(t), sum(w in counts for w in t), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), 6)) for t, _, i in tokens)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {n}
    held = [r for r in got if not r.learned and (r.doc_id or 0) >= 100 and r.doc_id < 1000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(docs([]), learn).count() == 0
    assert {r.score for r in score_texts(docs(rows), F.lit(False)).collect()} == {0.0}


def brute_force_model(texts):
    """The probability of a token after the tokens before it, by dictionaries, from lists of tokens that end with None."""
    grams = {k: Counter(tuple(([None] + t)[i:i + k]) for t in texts for i in range(len(t) + 2 - k)) for k in (2, 3)}
    grams[1] = Counter((w,) for t in texts for w in t)
    total = sum(grams[1].values())
    once, twice = ({k: sum(c == n for c in g.values()) for k, g in grams.items()} for n in (1, 2))
    discount = {k: once[k] / (once[k] + 2 * twice[k]) if once[k] and twice[k] else 0.5 for k in grams}

    def growth(k):
        excess = lambda g: sum(c ** g for c in grams[k - 1].values()) - len(grams[k])
        return next((g / 1e5 for g in range(100_001) if excess(g / 1e5) >= 0), 1.0)

    power = {k: growth(k) for k in (2, 3)}

    def probability(token, history):
        if not history:
            c = grams[1][(token,)]
            return (c - discount[1] if c else discount[1] * len(grams[1])) / total
        k, shorter = len(history) + 1, probability(token, history[1:])
        seen = grams[k - 1][history]
        if not seen:
            return shorter
        back = discount[k] * seen ** (power[k] - 1)
        return (1 - back) * grams[k][(*history, token)] / seen + back * shorter

    return probability


def test_automaton_against_dictionaries(spark, docs, monkeypatch):
    rng = random.Random(3)
    names = [f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(3000)]
    rows = [(k, " ".join(names[k * 20:k * 20 + rng.randrange(20)]) + " New" * (k % 9 == 1)) for k in range(150)]
    tokens = {i: t.lower().split() + [None] for i, t in rows}
    probability = brute_force_model([t for i, t in tokens.items() if i % 4])
    vocabulary = {w for i, t in tokens.items() if i % 4 for w in t} | {"never seen"}
    for history in [(), ("w1",), ("w1", "w1"), ("w2", "w1"), (None,), (None, "w1"), ("never seen", "w1")]:
        assert sum(probability(w, history) for w in vocabulary) == pytest.approx(1)
    want = {i: sum(math.log10(probability(w, tuple(([None] + t)[max(0, k - 1):k + 1]))) for k, w in enumerate(t)) for i, t in tokens.items()}
    for block_bytes in (16 << 20, 1500):  # in one block and in several
        monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
        got = {r.doc_id: r.score for r in score_texts(docs(rows), F.col("doc_id") % 4 != 0).collect()}
        assert got == pytest.approx(want, rel=1e-4)


def test_keys_of_texts_in_any_order():
    texts = ["a b c", None, "c a", "b", "a b c d"]
    keys = [[set(keys) for _, keys, _ in language_model._keys(*language_model._tokens(order))] for order in (texts, texts[::-1])]
    assert keys[0] == keys[1]


def test_quality_on_held_out_rows(spark, docs, odd_rows):
    rng = random.Random(2)
    good = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(120))
    bad = lambda: " ".join(["BUY!!! NOW!!!"] * 60)
    rows = [(k, bad() if k % 3 == 0 else good()) for k in range(10, 310)]
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(10, 210)] + [(None, 1), (11, None)], "doc_id long, quality int")
    model = fit_quality(docs(rows).withColumn("label", F.lit("x")), labels, "quality", trees=5)
    scored = docs(rows + odd_rows).select("doc_id", model.score(F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.3) == (r.doc_id % 3 != 0) for r in scored if r.doc_id and 210 <= r.doc_id < 310)
    assert all(0 <= r.s <= 1 for r in scored)
    none = fit_quality(docs(rows), labels.limit(0), "quality")
    assert none.rules == {} and docs(rows).select(none.score(F.col("text"))).first()[0] == 0.5


def test_tree_rules():
    text = "Tree 0\n  If (feature 1 <= 0.5)\n   If (feature 2 <= 3.0)\n    Predict: 0.0\n   Else (feature 2 > 3.0)\n    Predict: 1.0\n  Else (feature 1 > 0.5)\n   Predict: 1.0\n"
    low, high = ("distinct_words", "<=", 0.5), ("distinct_words", ">", 0.5)
    assert tree_rules(text) == [(low,), (low, ("word_length", "<=", 3.0)), (low, ("word_length", ">", 3.0)), (high,)]


@pytest.mark.parametrize("size", [1, 2, 10, 1000])
def test_permutations(size):
    permute = Permuter(b"key")
    assert sorted(permute(i, size, "any") for i in range(size)) == list(range(size))


def test_pseudonyms(spark, docs, odd_rows):
    text = ("Write to ann.lee7@mail.example.com or +1 (988) 555-2485; card 4111 1111 1111 1111, host 10.20.30.140, "
            "born 1984-02-29, number 123-45-6789, GB82WEST12345698765432, version 2.0.1 of 4111111111111112.")
    new, counts = pseudonymise(text, Permuter(b"key"))
    assert counts == dict.fromkeys(["email", "phone", "card", "address", "date", "ssn", "iban"], 1)
    for value in ("ann.lee7", "555-2485", "4111 1111 1111 1111", "10.20.30.140", "1984-02-29", "123-45-6789", "WEST12345698765432"):
        assert value not in new
    assert "version 2.0.1 of 4111111111111112." in new and len(new) == len(text)
    digits = new.split("card ")[1][:19].replace(" ", "")
    assert _luhn_digit(digits[:-1]) == digits[-1]
    again = pseudonymise("4111111111111111", Permuter(b"key"))[0]
    assert again == digits != pseudonymise("4111111111111111", Permuter(b"other"))[0]
    got = {r.doc_id: r for r in replace_private_data(docs(odd_rows + [(70, text)]), "key").collect()}
    assert got[70].text == new and got[70].replaced == counts and got[1].text is None and got[4].text == dict(odd_rows)[4]
    assert replace_private_data(docs([]), "key").count() == 0


def test_no_two_dates_share_a_pseudonym():
    permute, day = Permuter(b"key"), dt.date(1900, 1, 1)
    layouts = ["%d/%m/%Y", "%m/%d/%Y", "{d.day}.{d.month}.%Y"]
    written = {(day + dt.timedelta(n)).strftime(w.format(d=day + dt.timedelta(n))) for n in range(0, 73_000, 5) for w in layouts}
    new = {t: date(t, permute) for t in written}
    assert len(set(new.values())) == len(written)
    assert all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in new.items())


@pytest.mark.parametrize("text, gone, kinds", [
    ("иван@mail.ru and Jürgen.Groß@web.de", ["иван", "Jürgen", "ü", "ß"], {"email": 2}),
    ("password=Tr0ub4dor!x&3horse", ["Tr0ub4dor", "!x&3horse"], {"secret": 1}),
    ("token='correcthorse'", ["correcthorse"], {"secret": 1}),
    ("born 3/4/1990 or 4.3.1990", ["3/4/1990", "4.3.1990"], {"date": 2}),
    ("host 2001:db8::8a2e:370:7334 up", ["2001:db8", "7334"], {"address": 1}),
    ("ghp_" + "a1B2" * 9, ["a1B2a1B2"], {"secret": 1}),
    ("ring 020 7946 0958.", ["7946"], {"phone": 1}),
    ("the secret: everything, at 12:30:45", [], {}),
])
def test_more_formats(text, gone, kinds):
    new, counts = pseudonymise(text, Permuter(b"key"))
    assert counts == kinds and len(new) == len(text) and not [g for g in gone if g in new]


@pytest.mark.parametrize("number", ["+1 (132) 555-1352", "(017) 555-7713", "212-155-0100", "000.000.0000"])
def test_phone_numbers_of_any_digits(number):
    new, counts = pseudonymise(f"call {number} now", Permuter(b"key"))
    assert counts == {"phone": 1} and number not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"call {number} now")


@pytest.mark.parametrize("kind, solid, grouped, after", [
    ("iban", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", ""),
    ("iban", "AT611904300234573201", "AT61 1904 3002 3457 3201", " BANK 2020 NOW"),
    ("phone", "+4915112345678", "+49 151 12345678", " or"),
    ("phone", "+19885552485", "+1 (988) 555-2485", " or"),
    ("phone", "9885552485", "(988) 555-2485", "."),
])
def test_numbers_in_one_piece_and_in_groups(kind, solid, grouped, after):
    permute = Permuter(b"key")
    new, counts = pseudonymise(f"Use {grouped}{after}", permute)
    assert counts == {kind: 1} and grouped not in new and new.endswith(after) and len(new) == len(f"Use {grouped}{after}")
    plain, counts = pseudonymise(solid, permute)
    assert counts == {kind: 1} and plain != solid
    assert re.sub(r"[^\w+]", "", new.removeprefix("Use ").removesuffix(after)) == plain
    both, counts = pseudonymise(f"{grouped} {grouped}", permute)
    assert counts == {kind: 2} and grouped not in both


@pytest.mark.parametrize("text", ["0.9885552485", "x9885552485", "98855524851234567", "DE88 3704 0044 0532 0130 00", "+123 and 12"])
def test_other_numbers_stay(text):
    assert pseudonymise(text, Permuter(b"key")) == (text, {})


def test_next_row(spark, docs):
    rows = [(k, f"t{k}") for k in random.Random(3).sample(range(1000), 50)]
    got = {r.doc_id: r.next_text for r in with_next(docs(rows), "doc_id", ["text"]).collect()}
    order = sorted(rows)
    assert got == {a: t for (a, _), (_, t) in zip(order, order[1:] + order[:1])}
