"""Text operators against brute force, exact round trips and held-out accuracy.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rewardlens.llm import language_model, mixture, near_duplicates, pieces, quality, repeats, winnowing
from rewardlens.llm.hashing import fold

DOCS = "doc_id long, text string, source string, copy int"
WORDS = ["river", "stone", "Cloud", "ember", "fox", "lamp", "Winter", "salt", "é", "grün", "of", "the", "a"]


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(50)) if rng.random() < 0.5 else "") for _ in range(n))


def made(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, 1) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " ", "\n\n", "a", "x" * 30_000, "word " * 5_000, "same text", "same text", "  你好 \U0001f600"]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.load_model()


def test_pieces_equal_the_library_and_decode(spark, model):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD, "  two  spaces\tand\r\nbreaks ", "-" * 500, *(words(i, 60) for i in range(30))]
    rows = pieces.encode_documents(made(spark, texts), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode(text) and row["n_tokens"] == len(row["token_ids"])
        assert row["decoded"] == text
    assert pieces.encode_documents(made(spark, []), model).count() == 0


def test_viterbi_finds_the_best_segmentation(model):
    machine = pieces.PieceModel(model, kind=pieces.UNIGRAM)
    score = {p: machine.scores[i] for p, i in machine.ids.items()}
    for text in ["lamplight", "thereafter", "underwater", "xqzj"]:
        word, best = pieces.SPACE + text, [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[s] + score.get(word[s:end], machine.worst if end - s == 1 else -math.inf) for s in range(end)))
        found = sum(machine.scores[i] for i in machine.encode([text])[0])
        assert found == pytest.approx(best[-1])


def test_winnowing_picks_rightmost_minimum():
    rng = random.Random(1)
    for _ in range(100):
        text, gram, window = "".join(rng.choice("ab你") for _ in range(rng.randrange(1, 50))), rng.randrange(1, 8), rng.randrange(1, 8)
        all_hashes = winnowing.winnow(text, gram, 1)[0].tolist()
        span = min(window, len(all_hashes))
        wanted = []
        for start in range(len(all_hashes) - span + 1):
            part = all_hashes[start:start + span]
            place = start + max(k for k, h in enumerate(part) if h == min(part))
            if not wanted or wanted[-1] != place:
                wanted.append(place)
        assert winnowing.winnow(text, gram, window)[1].tolist() == wanted


def test_edited_texts_use_the_next_document(spark):
    texts = [*ODD, *(words(i, 40) for i in range(20))]
    docs = made(spark, texts).union(spark.createDataFrame([(None, "no id", "s", 1)], DOCS))
    rows = {r["doc_id"]: r for r in winnowing.compare_with_edited(docs).collect()}
    order = [None, *range(len(texts))]
    text = {**{i: t or "" for i, t in enumerate(texts)}, None: "no id"}
    import hashlib
    for at, doc in enumerate(order):
        own, after = text[doc], text[order[at - 1]]
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert rows[doc]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[doc]["n_chars"] == len(own) and 0 <= rows[doc]["near_edited"] <= 1
    assert rows[7]["fingerprint"] == rows[8]["fingerprint"] and rows[8]["near_next"] == 1


def test_quality_generalises_to_unseen_words(spark):
    def text(i):
        return words(i, 80) if i % 3 else " ".join(w.upper() + "!!" for w in words(i, 80).split())
    docs = made(spark, [text(i) for i in range(300)])
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    weights = quality.train(docs, labels.where(fold(F.col("doc_id"), 4) != 2))
    rows = docs.union(made(spark, ODD)).select("doc_id", "text", quality.quality_score(F.col("text"), weights).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in rows)
    held = [(r["s"] >= 0.7) == (r["doc_id"] % 3 != 0) for r in rows[:300]]
    assert np.mean(held) > 0.97
    assert not quality.train(docs, labels.where("false")).any()


def test_repeats_keep_the_earliest_passage(spark):
    passage = "The " + " ".join(f"stone{i}" for i in range(60)) + "."
    texts = [f"{words(1, 30)} {passage} {words(2, 20).lower()}", f"{words(3, 10)}\n{passage}\n{words(4, 10)}",
             f"{words(5, 30).lower()} {passage} {words(6, 9).lower()}", "Short line.\n" + words(7, 30), "Short line.\n" + words(8, 30), *ODD]
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(made(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[0]["text"] == texts[0]
    for doc in (1, 2):
        spans = [texts[doc][s["start"]:s["end"]].strip() for s in rows[doc]["removed_spans"]]
        assert spans == [passage] and "stone30" not in rows[doc]["text"]
    assert [rows[d]["text"] for d in (3, 4, 5, 6)] == texts[3:7]


def test_repeats_may_begin_and_end_within_sentences(spark):
    passage = " ".join(f"stone{i}" + "." * (i in (20, 40)) for i in range(60))
    texts = [f"Here lies {passage} beside the river.", f"They saw {passage} under a bridge.", f"Only {' '.join(passage.split()[:49])} here."]
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(made(spark, texts)).collect()}
    assert [rows[d]["text"] for d in range(3)] == [texts[0], "They saw under a bridge.", texts[2]]


def test_repeats_match_brute_force(spark):
    rng, size = random.Random(12), 10
    source = [f"w{rng.randrange(400)}" for _ in range(300)]
    texts = [None, "", "same " * 45, "a b " * 30]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            begin = rng.randrange(280)
            parts += source[begin:begin + rng.randrange(4, 40)] + [f"own{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(6))]
        texts.append(" ".join(parts))
    texts += [texts[7], texts[8]]
    first, left = {}, {}
    for doc, text in enumerate(texts):
        found = (text or "").split()
        cut = set()
        for at in range(len(found) - size + 1):
            seen = first.setdefault(tuple(found[at:at + size]), (doc, at))
            if seen[0] < doc or seen[1] + size <= at:
                cut.update(range(at, at + size))
        left[doc] = [w for k, w in enumerate(found) if k not in cut]
    rows = repeats.remove_repeats(made(spark, texts).union(made(spark, texts[:9])), size).collect()     # nine rows stand twice
    assert len(rows) == len(texts) + 9
    for row in rows:
        assert (row["text"] or "").split() == left[row["doc_id"]]
    assert repeats.remove_repeats(made(spark, [])).count() == 0


def test_repeats_under_one_id_are_cut_once(spark):
    passage = " ".join(f"stone{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"Here {passage} one"), (1, f"There {passage} two"), (None, f"Where {passage}")], "doc_id long, text string")
    found = [r["text"] for r in repeats.remove_repeats(docs).collect()]
    assert sum("stone30" in t for t in found) == 2 and f"Where {passage}" in found


def test_known_words_in_a_new_order_stay(spark):
    names = [f"Name{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(120)]
    shuffled = random.Random(6).sample(names, len(names))
    texts = [" ".join(names), " ".join(shuffled), " ".join(["New", *names[30:100], "End"])]
    rows = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(made(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: texts[1], 2: "New End"}


def test_similar_documents_match_brute_force(spark):
    rng, texts = random.Random(4), [words(i, 120) for i in range(25)]
    for base in range(5):
        for _ in range(6):
            copy = texts[base].split()
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ODD

    def grams(text):
        found = re.findall(r"\w+", (text or "").lower()) or [text or ""]
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}

    sets = [grams(t) for t in texts]
    near = [[j for j in range(len(sets)) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(sets))]
    label = list(range(len(sets)))
    for _ in sets:
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(sets))]
    rows = near_duplicates.near_duplicate_classes(made(spark, texts)).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == {i: (label[i], len(near[i])) for i in range(len(sets))}


def test_bands_reach_the_wanted_recall():
    bands = near_duplicates.band_count(0.8, 0.999, 5)
    assert 1 - (1 - 0.8 ** 5) ** bands >= 0.999 > 1 - (1 - 0.8 ** 5) ** (bands - 1)


def test_language_model_counts_exactly_and_beats_word_frequencies(spark):
    rng = random.Random(3)

    def text():
        out = ["the"]
        for _ in range(60):
            out.append({"the": rng.choice(["river", "fox"]), "river": "of", "of": "the"}.get(out[-1], "The") if rng.random() < 0.9 else f"w{rng.randrange(400)}")
        return " ".join(out)

    texts = [*ODD, *(text() for _ in range(150))]
    rows = language_model.score_documents(made(spark, texts), F.col("doc_id") % 5 == 4, known=20, shipped=5).collect()
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(low)), ""] for t in texts]
    counts = Counter(w for i, ws in enumerate(split) if i % 5 != 4 for w in ws)
    size = sum(counts.values())
    for row in rows:
        ws = split[row["doc_id"]]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(ws), sum(w in counts for w in ws), size)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (size + len(counts) + 1)) for w in ws))
    held = [r for r in rows if r["held_out"] and r["doc_id"] >= len(ODD)]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def plain_scores(texts: list[list[str]], held: list[bool], sweeps: int = 150) -> list[float]:
    """The same model, sampled customer by customer: each leaves a table and sits down again."""
    d, strength, rng = language_model.DISCOUNT, language_model.STRENGTH, random.Random(1)
    size = len({w for ws, h in zip(texts, held) if not h for w in ws}) + 1
    rooms: dict[str | None, dict[str, list[int]]] = {None: {}}         # context -> word -> sizes of its tables

    def chance(context, word):
        room = rooms.get(context, {})
        tables, seated = sum(map(len, room.values())), sum(map(sum, room.values()))
        here = sum(room.get(word, [])) - d * len(room.get(word, []))
        above = 1 / size if context is None else chance(None, word)
        return (here + (strength + d * tables) * above) / (strength + seated)

    def sit(context, word):
        room = rooms.setdefault(context, {})
        tables = room.setdefault(word, [])
        fresh = (strength + d * sum(map(len, room.values()))) * (1 / size if context is None else chance(None, word))
        at = rng.choices(range(len(tables) + 1), [n - d for n in tables] + [fresh])[0]
        if at < len(tables):
            tables[at] += 1
        else:
            tables.append(1)
            if context is not None:
                sit(None, word)

    def leave(context, word):
        tables = rooms[context][word]
        at = rng.choices(range(len(tables)), tables)[0]
        tables[at] -= 1
        if not tables[at]:
            del tables[at]
            if context is not None:
                leave(None, word)

    customers = [pair for ws, h in zip(texts, held) if not h for pair in zip(["", *ws], ws)]
    for pair in customers:
        sit(*pair)
    asked, sums, taken = {pair for ws in texts for pair in zip(["", *ws], ws)}, Counter(), 0
    for sweep in range(sweeps):
        for pair in customers:
            leave(*pair)
            sit(*pair)
        if sweep >= sweeps // 3 and sweep % 5 == 0:
            taken += 1
            for pair in asked:
                sums[pair] += chance(*pair)
    return [sum(math.log10(sums[pair] / taken) for pair in zip(["", *ws], ws)) for ws in texts]


def test_language_model_agrees_with_a_plain_sampler(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["the river", "the fox", "of", "salt", f"w{rng.randrange(12)}"]) for _ in range(25)) for _ in range(30)]
    docs, held = made(spark, texts), F.col("doc_id") % 5 == 4
    found = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, held).collect()}
    joined = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, held, shipped=0).collect()}
    assert joined == pytest.approx(found, rel=1e-5)                    # pairs sent to the texts or joined to them
    plain = plain_scores([[*t.split(), ""] for t in texts], [i % 5 == 4 for i in range(len(texts))])
    for i, score in enumerate(plain):
        assert found[i] == pytest.approx(score, rel=0.03)


def test_language_model_of_nothing_and_of_repeated_rows(spark):
    docs = made(spark, ["a b c a b"] * 5).withColumn("doc_id", F.lit(None).cast("long"))
    rows = language_model.score_documents(docs, F.lit(False)).collect()
    assert len(rows) == 5 and len({r["score"] for r in rows}) == 1 and rows[0]["doc_id"] is None
    assert language_model.score_documents(docs.where("false"), F.lit(False)).count() == 0
    assert all(r["n_known"] == 0 and r["score"] < 0 for r in language_model.score_documents(docs, F.lit(True)).collect())


def test_table_counts_follow_their_distribution():
    rng, customers = np.random.default_rng(0), np.array([0, 1, 2, 64, 65, 4_000])
    tables = language_model.draw_tables(customers, np.full(6, 5.0), rng)
    assert ((tables > 0) == (customers > 0)).all() and (tables <= customers).all()
    exact, near = (language_model.draw_tables(np.full(20_000, n), np.full(20_000, 5.0), rng).mean() for n in (64, 65))
    assert near == pytest.approx(exact, rel=0.06)                      # exact draws up to 64 customers, then the saddle point
    pairs = language_model.draw_tables(np.full(20_000, 2), np.full(20_000, 0.5), rng)
    assert (pairs == 2).mean() == pytest.approx(0.5 / (0.5 + 1 - language_model.DISCOUNT), abs=0.02)


def test_mixture_reaches_rates_and_repeats(spark):
    docs = made(spark, [f"a{i}" for i in range(3_000)], "big").union(made(spark, [f"b{i}" for i in range(300)], None))
    mixed = mixture.mix_sources(docs, total=2.0)
    rates = {r["source"]: r["rate"] for r in mixture.repetition_rates(docs, total=2.0).collect()}
    found = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, size in (("big", 3_000), (None, 300)):
        assert abs(found[source] - size * rates[source]) < 5 * math.sqrt(size * rates[source])
    assert mixed.columns == ["doc_id", "text", "source", "copy"]      # the input has a column of that name
    assert mixture.mix_sources(docs, {"big": 1.0}).where("source is null").count() == 0
    large = mixture.mix_sources(docs.where("source is null"), total=500.0).count()
    assert abs(large - 150_000) < 5 * math.sqrt(150_000)
    assert mixture.mix_sources(docs.where("false")).count() == 0
